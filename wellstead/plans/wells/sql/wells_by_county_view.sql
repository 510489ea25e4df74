SELECT county_id, state_code, county_name, count(*) AS well_count
FROM (${county_wells})
GROUP BY ALL
