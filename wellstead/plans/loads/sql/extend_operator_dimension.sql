SELECT operator_id, operator_name FROM dim_operator
UNION ALL
SELECT
    (SELECT coalesce(max(operator_id), 0) FROM dim_operator)
        + row_number() OVER (ORDER BY min(record_id)),
    operator_name
FROM (${known_state_records}) ANTI JOIN dim_operator USING (operator_name)
WHERE operator_name <> ''
GROUP BY operator_name
