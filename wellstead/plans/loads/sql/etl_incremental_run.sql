WITH overwritten AS (
    SELECT 'fact_state_production_monthly' AS table_name, count(*) AS row_count
    FROM fact_state_production_monthly
    JOIN dim_state USING (state_id)
    SEMI JOIN (${accepted_volumes}) USING (state_name, period_month)
)
SELECT
    table_name,
    stored.row_count AS rows_before,
    loaded.row_count - stored.row_count AS rows_inserted,
    coalesce(overwritten.row_count, 0) AS rows_updated,
    loaded.row_count AS rows_after,
    loaded.max_id
FROM (${stored_census}) AS stored
JOIN (${loaded_census}) AS loaded USING (table_name)
LEFT JOIN overwritten USING (table_name)
