SELECT coalesce(county_name, 'Nan') AS county_name, count(*) AS well_count
FROM (${known_state_records})
WHERE source_well_id IS DISTINCT FROM '' AND coord_valid
GROUP BY ALL
