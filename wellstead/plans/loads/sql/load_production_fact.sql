WITH batch AS (
    SELECT
        state_id, period_month, oil_bbl, gas_mcf, 'EIA' AS source, received_at AS load_ts,
        row_number() OVER (
            ORDER BY received_at, delivery_id, state_name, period_month, state_id
        ) AS step
    FROM (${accepted_volumes}) JOIN dim_state USING (state_name)
)
SELECT * FROM (${merged_fact})
