WITH monthly AS (SELECT * FROM fact_state_production_monthly JOIN dim_state USING (state_id))
SELECT * FROM (${last_twelve_months})
