SELECT
    state_code,
    date_trunc('week', sent_at)::DATE AS week_start,
    count(*) AS record_count,
    count(*) FILTER (coalesce(source_well_id, '') = '') AS keyless,
    count(*) FILTER (coalesce(county_name, '') = '') AS no_county,
    count(*) FILTER (NOT coord_valid) AS invalid_coords,
    count(*) FILTER (spud_date IS NULL) AS no_spud_date
FROM (${cleaned_records})
GROUP BY state_code, week_start
