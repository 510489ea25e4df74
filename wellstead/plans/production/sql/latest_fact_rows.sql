SELECT prod_id, state_id, period_month, oil_bbl, gas_mcf, source, load_ts
FROM fact_state_production_monthly
ORDER BY period_month DESC, state_id
LIMIT 5
