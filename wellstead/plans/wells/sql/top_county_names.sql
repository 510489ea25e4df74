SELECT county_name, count(*) AS well_count
FROM dim_well JOIN dim_county USING (county_id)
GROUP BY ALL
ORDER BY well_count DESC, county_name
LIMIT 5
