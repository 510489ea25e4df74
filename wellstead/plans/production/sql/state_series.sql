-- The fact rows of known states, once per product, null volumes included.
SELECT
    state_code, product, period_month, volume,
    year(period_month)::INTEGER AS year,
    volume / day(last_day(period_month)) AS daily_rate
FROM (SELECT * FROM fact_state_production_monthly JOIN dim_state USING (state_id))
UNPIVOT INCLUDE NULLS (volume FOR product IN (oil_bbl AS oil, gas_mcf AS gas))
