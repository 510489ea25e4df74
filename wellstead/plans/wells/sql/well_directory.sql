SELECT
    well_id, source_well_id, well_name, own.state_code, of_county.state_code AS county_state_code,
    county_name, operator_name, status_desc, latitude, longitude, spud_date, last_updated
FROM dim_well AS w
LEFT JOIN dim_state AS own ON own.state_id = w.state_id
LEFT JOIN dim_county AS c USING (county_id)
LEFT JOIN dim_state AS of_county ON of_county.state_id = c.state_id
LEFT JOIN dim_operator USING (operator_id)
LEFT JOIN dim_well_status USING (status_id)
