-- The size of each table after a full load.
WITH facts AS (${load_production_fact}),
counties AS (${extend_county_dimension}),
operators AS (${extend_operator_dimension}),
statuses AS (${extend_status_dimension}),
wells AS (${load_wells}),
fact_state_production_monthly AS (FROM facts),
dim_county AS (FROM counties),
dim_operator AS (FROM operators),
dim_well_status AS (FROM statuses),
dim_well AS (FROM wells)
SELECT * FROM (${stored_census})
