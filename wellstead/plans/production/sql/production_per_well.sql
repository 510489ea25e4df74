SELECT * EXCLUDE (last_month, located_wells)
FROM (SELECT 'NY' AS state_code) LEFT JOIN (${production_per_well_all_states}) USING (state_code)
