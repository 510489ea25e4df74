WITH wells AS (
    FROM (${cleaned_records})
    WHERE source_well_id <> ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY source_well_id)
)
SELECT
    state_code,
    county_name,
    count(*) AS well_count,
    count(*) FILTER (status_desc = 'Active') AS active_wells
FROM wells
WHERE county_name <> ''
GROUP BY state_code, county_name
