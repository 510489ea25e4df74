SELECT county_name, count(*) AS well_count
FROM (${known_state_records})
WHERE source_well_id <> '' AND coord_valid AND county_name IS NOT NULL
GROUP BY county_name
