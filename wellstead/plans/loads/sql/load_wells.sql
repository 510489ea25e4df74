WITH firsts AS (
    FROM (${resolved_records}) ANTI JOIN dim_well USING (source_well_id)
    WHERE in_range
    QUALIFY record_id = min(record_id) OVER (PARTITION BY source_well_id)
)
SELECT * FROM dim_well
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(well_id), 0) FROM dim_well)
        + row_number() OVER (ORDER BY record_id) AS well_id,
    source_well_id, well_name, state_id, county_id, operator_id, status_id,
    latitude, longitude, spud_date, last_updated
FROM firsts
