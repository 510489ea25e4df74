WITH monthly AS (SELECT * FROM (${production_snapshot}) JOIN dim_state USING (state_name))
SELECT * FROM (${last_twelve_months})
