WITH versions AS (
    SELECT state_code, period_month, oil_bbl, gas_mcf, load_ts, NULL AS revision_id
    FROM fact_state_production_monthly JOIN dim_state USING (state_id)
    UNION ALL
    SELECT state_code, period_month, oil_bbl, gas_mcf, load_ts, revision_id
    FROM production_revisions JOIN dim_state USING (state_name)
    WHERE period_month IS NOT NULL
),
aged AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY state_code, period_month
            ORDER BY revision_id IS NULL, load_ts DESC, revision_id DESC
        ) AS age
    FROM versions
),
past AS (
    FROM aged
    WHERE load_ts < TIMESTAMP '2025-07-01'
    QUALIFY age = min(age) OVER (PARTITION BY state_code, period_month)
)
SELECT
    state_code,
    year(period_month)::INTEGER AS year,
    sum(past.oil_bbl) AS oil_bbl_then,
    sum(aged.oil_bbl) AS oil_bbl_now,
    sum(past.gas_mcf) AS gas_mcf_then,
    sum(aged.gas_mcf) AS gas_mcf_now,
    count(*) FILTER (
        past.oil_bbl IS DISTINCT FROM aged.oil_bbl OR past.gas_mcf IS DISTINCT FROM aged.gas_mcf
    ) AS months_changed
FROM aged LEFT JOIN past USING (state_code, period_month)
WHERE aged.age = 1
GROUP BY ALL
