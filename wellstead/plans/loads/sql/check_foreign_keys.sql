WITH unresolved (constraint_name, row_id, missing_id) AS (
    SELECT 'fk_county_state', county_id, state_id
    FROM dim_county ANTI JOIN dim_state USING (state_id)
    UNION ALL
    SELECT 'fk_well_state', well_id, state_id FROM dim_well ANTI JOIN dim_state USING (state_id)
    UNION ALL
    SELECT 'fk_well_county', well_id, county_id FROM dim_well ANTI JOIN dim_county USING (county_id)
    UNION ALL
    SELECT 'fk_well_operator', well_id, operator_id
    FROM dim_well ANTI JOIN dim_operator USING (operator_id)
    UNION ALL
    SELECT 'fk_well_status', well_id, status_id
    FROM dim_well ANTI JOIN dim_well_status USING (status_id)
    UNION ALL
    SELECT 'fk_prod_state', prod_id, state_id
    FROM fact_state_production_monthly ANTI JOIN dim_state USING (state_id)
)
SELECT * FROM unresolved WHERE missing_id IS NOT NULL
