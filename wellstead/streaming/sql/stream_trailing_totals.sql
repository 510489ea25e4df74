WITH monthly AS (SELECT * FROM (${upsert_production}) JOIN dim_state USING (state_id))
SELECT * FROM (${last_twelve_months})
