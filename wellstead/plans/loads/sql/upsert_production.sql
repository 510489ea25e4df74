WITH batch AS (
    SELECT
        state_id, period_month, oil_bbl, gas_mcf, source, load_ts,
        row_number() OVER (ORDER BY load_ts, revision_id, state_id) AS step
    FROM production_revisions JOIN dim_state USING (state_name)
    WHERE period_month IS NOT NULL
)
SELECT * FROM (${merged_fact})
