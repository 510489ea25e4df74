SELECT
    state_code,
    row_number() OVER (state ORDER BY well_count DESC, county_name)::INTEGER AS county_rank,
    county_name,
    well_count,
    100 * well_count / sum(well_count) OVER state AS share_pct
FROM (${wells_by_county_view})
WINDOW state AS (PARTITION BY state_code)
QUALIFY county_rank <= 3
