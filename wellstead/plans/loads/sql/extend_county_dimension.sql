SELECT county_id, state_id, county_name FROM dim_county
UNION ALL
SELECT
    (SELECT coalesce(max(county_id), 0) FROM dim_county)
        + row_number() OVER (ORDER BY min(record_id)),
    state_id,
    county_name
FROM (${known_state_records}) ANTI JOIN dim_county USING (state_id, county_name)
WHERE county_name <> ''
GROUP BY state_id, county_name
