SELECT
    operator_id,
    operator_name,
    count(well_id) AS well_count,
    count(*) FILTER (status_desc = 'Active') AS active_wells,
    count(*) FILTER (status_desc = 'Plugged') AS plugged_wells,
    count(DISTINCT state_id) AS state_count,
    count(DISTINCT county_id) AS county_count,
    min(spud_date) AS first_spud,
    max(spud_date) AS last_spud
FROM dim_operator
LEFT JOIN dim_well USING (operator_id)
LEFT JOIN dim_well_status USING (status_id)
GROUP BY operator_id, operator_name
