WITH screened AS (
    SELECT
        record_id,
        source_well_id,
        CASE
            WHEN state_code NOT IN (SELECT state_code FROM dim_state) THEN 'unknown_state'
            WHEN coalesce(source_well_id, '') = '' THEN 'missing_key'
            WHEN NOT in_range THEN 'out_of_range'
            WHEN source_well_id IN (SELECT source_well_id FROM dim_well) THEN 'already_stored'
        END AS barred
    FROM (${cleaned_records})
)
SELECT
    record_id,
    source_well_id,
    coalesce(barred, 'repeated_key') AS reason,
    if(barred IS NULL, first_id, NULL) AS kept_record_id
FROM (SELECT *, min(record_id) OVER (PARTITION BY source_well_id, barred) AS first_id FROM screened)
WHERE barred IS NOT NULL OR record_id > first_id
