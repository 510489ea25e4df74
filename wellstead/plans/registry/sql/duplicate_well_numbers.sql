SELECT
    source_well_id,
    count(*) AS record_count,
    count(DISTINCT (
        well_name, county_name, operator_name, status_desc,
        latitude, longitude, spud_date, last_updated
    )) AS version_count,
    min(record_id) AS first_record_id,
    max(record_id) AS last_record_id
FROM (${cleaned_records})
WHERE source_well_id <> ''
GROUP BY source_well_id
HAVING count(*) > 1
