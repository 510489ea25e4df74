SELECT * EXCLUDE (county_id)
FROM (${wells_by_county_view})
ORDER BY well_count DESC, state_code, county_name
LIMIT 1
