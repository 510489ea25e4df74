WITH judged AS (
    SELECT
        state_code,
        county_name,
        coord_valid AS reported,
        in_range
            AND record_id = min(record_id) OVER (PARTITION BY source_well_id, in_range) AS loaded
    FROM (${cleaned_records}) SEMI JOIN dim_state USING (state_code)
    WHERE source_well_id <> ''
)
SELECT
    state_code,
    county_name,
    count(*) FILTER (reported) AS report_count,
    count(*) FILTER (loaded) AS loaded_count,
    count(*) FILTER (reported AND NOT loaded) AS repeat_records,
    count(*) FILTER (loaded AND NOT reported) AS unlocated_wells
FROM judged
WHERE county_name <> '' AND (reported OR loaded)
GROUP BY state_code, county_name
