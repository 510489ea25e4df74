WITH stored AS (
    SELECT source_well_id, status_desc AS stored_status
    FROM dim_well JOIN dim_well_status USING (status_id)
)
SELECT
    record_id,
    source_well_id,
    sent_at,
    coalesce(lag(status_desc) OVER well, stored_status) AS old_status,
    status_desc AS new_status
FROM (${cleaned_records}) LEFT JOIN stored USING (source_well_id)
WHERE source_well_id <> '' AND status_desc <> ''
WINDOW well AS (PARTITION BY source_well_id ORDER BY record_id)
QUALIFY old_status <> new_status
