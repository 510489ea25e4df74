SELECT * FROM dim_state
UNION ALL
SELECT
    (SELECT coalesce(max(state_id), 0) FROM dim_state) + row_number() OVER (ORDER BY state_name),
    state_code,
    state_name
FROM (${us_states}) ANTI JOIN dim_state USING (state_code)
