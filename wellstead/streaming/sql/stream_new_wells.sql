SELECT
    source_well_id, record_id, well_name, state_code, county_name, operator_name, status_desc,
    latitude, longitude, spud_date, last_updated
FROM (${known_state_records}) ANTI JOIN dim_well USING (source_well_id)
WHERE source_well_id <> '' AND in_range
QUALIFY record_id = min(record_id) OVER (PARTITION BY source_well_id)
