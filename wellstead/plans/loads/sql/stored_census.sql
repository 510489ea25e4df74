-- The size of each stored table.
SELECT
    'fact_state_production_monthly' AS table_name, count(*) AS row_count, max(prod_id) AS max_id,
    sum(oil_bbl) AS oil_bbl, sum(gas_mcf) AS gas_mcf
FROM fact_state_production_monthly
UNION ALL SELECT 'dim_state', count(*), max(state_id), NULL, NULL FROM dim_state
UNION ALL SELECT 'dim_county', count(*), max(county_id), NULL, NULL FROM dim_county
UNION ALL SELECT 'dim_operator', count(*), max(operator_id), NULL, NULL FROM dim_operator
UNION ALL SELECT 'dim_well_status', count(*), max(status_id), NULL, NULL FROM dim_well_status
UNION ALL SELECT 'dim_well', count(*), max(well_id), NULL, NULL FROM dim_well
