SELECT
    'WV total last 12 months' AS metric,
    max(total_oil_bbl) AS total_oil_bbl,
    max(total_gas_mcf) AS total_gas_mcf
FROM (${stored_trailing_totals})
WHERE state_code = 'WV'
