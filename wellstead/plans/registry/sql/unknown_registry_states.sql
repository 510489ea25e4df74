SELECT state_code, count(*) AS record_count, min(record_id) AS first_record_id
FROM well_registry ANTI JOIN dim_state USING (state_code)
GROUP BY state_code
