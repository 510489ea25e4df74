WITH pairs AS (
    SELECT
        state_id, a.period_month, b.oil_bbl, b.gas_mcf,
        date_diff('month', b.period_month, a.period_month) < 12 AS recent
    FROM fact_state_production_monthly AS a JOIN fact_state_production_monthly AS b USING (state_id)
    WHERE b.period_month <= a.period_month
)
SELECT
    state_code,
    period_month,
    count(*) FILTER (recent) AS months_present,
    sum(oil_bbl) FILTER (recent) AS oil_bbl_12mo,
    sum(gas_mcf) FILTER (recent) AS gas_mcf_12mo,
    sum(oil_bbl) AS oil_bbl_to_date,
    sum(gas_mcf) AS gas_mcf_to_date
FROM pairs JOIN dim_state USING (state_id)
GROUP BY state_code, period_month
