WITH survivors AS (
    SELECT *, min(status_id) OVER (PARTITION BY status_desc) AS new_status_id
    FROM dim_well_status
    WHERE status_desc IS NOT NULL
)
SELECT well_id, status_id AS old_status_id, new_status_id, status_desc
FROM dim_well JOIN survivors USING (status_id)
WHERE status_id <> new_status_id
