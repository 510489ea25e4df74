WITH compared AS (
    SELECT
        state_code,
        period_month,
        unnest(['oil', 'gas']) AS product,
        unnest([stored.oil_bbl, stored.gas_mcf]) AS stored_volume,
        unnest([loaded.oil_bbl, loaded.gas_mcf]) AS new_volume
    FROM (${load_production_fact}) AS loaded
    LEFT JOIN fact_state_production_monthly AS stored USING (state_id, period_month)
    JOIN dim_state USING (state_id)
)
SELECT *, if(stored_volume IS NULL, 'added', if(new_volume IS NULL, 'erased', 'revised')) AS change
FROM compared
WHERE stored_volume IS DISTINCT FROM new_volume
