WITH states AS (SELECT state_id FROM dim_state),
stored (table_name, row_id, state_id, county, operator, status) AS (
    SELECT 'dim_well', well_id, state_id, county_id, operator_id, status_id FROM dim_well
    UNION ALL SELECT 'dim_county', county_id, state_id, NULL, NULL, NULL FROM dim_county
    UNION ALL SELECT 'fact_state_production_monthly', prod_id, state_id, NULL, NULL, NULL
    FROM fact_state_production_monthly
)
SELECT
    table_name,
    row_id,
    if([county, operator, status] IS DISTINCT FROM [county_id, operator_id, status_id],
        'cleared', 'kept') AS outcome,
    state_id, county_id, operator_id, status_id
FROM stored
SEMI JOIN states USING (state_id)
LEFT JOIN (SELECT county_id FROM dim_county SEMI JOIN states USING (state_id)) ON county = county_id
LEFT JOIN dim_operator ON operator = operator_id
LEFT JOIN dim_well_status ON status = status_id
UNION ALL
SELECT table_name, row_id, 'quarantined', state_id, county, operator, status
FROM stored ANTI JOIN states USING (state_id)
