WITH seeded_states AS (${create_and_seed_warehouse}),
dim_state AS (FROM seeded_states),
no_facts AS (FROM fact_state_production_monthly WHERE false),
no_counties AS (FROM dim_county WHERE false),
no_operators AS (FROM dim_operator WHERE false),
no_statuses AS (FROM dim_well_status WHERE false),
no_wells AS (FROM dim_well WHERE false),
fact_state_production_monthly AS (FROM no_facts),
dim_county AS (FROM no_counties),
dim_operator AS (FROM no_operators),
dim_well_status AS (FROM no_statuses),
dim_well AS (FROM no_wells)
SELECT table_name AS output_name, * EXCLUDE (table_name) FROM (${loaded_census})
UNION ALL
SELECT 'production_monthly.parquet', count(*), NULL, sum(oil_bbl), sum(gas_mcf)
FROM (${production_snapshot})
UNION ALL SELECT 'wells.parquet', count(*), NULL, NULL, NULL FROM (${wells_snapshot})
UNION ALL SELECT 'wells_by_county.csv', count(*), NULL, NULL, NULL FROM (${wells_by_county_report})
UNION ALL SELECT 'wells.geojson', count(*), NULL, NULL, NULL FROM (${export_wells_geojson})
