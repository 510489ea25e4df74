SELECT status_id, status_desc FROM dim_well_status
UNION ALL
SELECT
    (SELECT coalesce(max(status_id), 0) FROM dim_well_status)
        + row_number() OVER (ORDER BY min(record_id)),
    status_desc
FROM (${known_state_records}) ANTI JOIN dim_well_status USING (status_desc)
WHERE status_desc <> ''
GROUP BY status_desc
