-- The fact after the rows of an enclosing batch are applied one by one, in the order of their step.
WITH final_rows AS (
    SELECT *, min(step) OVER key AS first_step
    FROM batch
    WINDOW key AS (PARTITION BY state_id, period_month)
    QUALIFY step = max(step) OVER key
)
SELECT
    coalesce(
        stored.prod_id,
        (SELECT coalesce(max(prod_id), 0) FROM fact_state_production_monthly)
            + row_number() OVER (PARTITION BY stored.prod_id ORDER BY first_step)
    ) AS prod_id,
    state_id, period_month, sent.oil_bbl, sent.gas_mcf, sent.source, sent.load_ts
FROM final_rows AS sent
LEFT JOIN fact_state_production_monthly AS stored USING (state_id, period_month)
UNION ALL BY NAME
SELECT * FROM fact_state_production_monthly ANTI JOIN batch USING (state_id, period_month)
