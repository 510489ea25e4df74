SELECT table_name, row_count
FROM (${stored_census})
WHERE table_name IN ('dim_state', 'fact_state_production_monthly', 'dim_well')
