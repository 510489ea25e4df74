WITH candidates AS (
    SELECT * EXCLUDE (well_id) FROM (${well_directory})
    UNION ALL BY NAME
    SELECT * FROM (${known_state_records}) WHERE source_well_id <> '' AND in_range
),
winners AS (
    FROM candidates
    LEFT JOIN (SELECT source_well_id, well_id AS stored_id FROM dim_well) USING (source_well_id)
    QUALIFY row_number() OVER (
        PARTITION BY source_well_id ORDER BY last_updated DESC NULLS LAST, record_id DESC NULLS LAST
    ) = 1
)
SELECT
    coalesce(
        stored_id,
        (SELECT coalesce(max(well_id), 0) FROM dim_well)
            + row_number() OVER (PARTITION BY stored_id ORDER BY record_id)
    ) AS well_id,
    source_well_id,
    if(stored_id IS NULL, 'inserted', if(record_id IS NULL, 'kept', 'updated')) AS action,
    record_id, well_name, state_code, county_name, operator_name, status_desc,
    latitude, longitude, spud_date, last_updated
FROM winners
