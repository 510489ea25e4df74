-- The trailing totals of each state_code in an enclosing monthly.
SELECT
    state_code,
    last_month,
    count(*) AS months_present,
    sum(oil_bbl) AS total_oil_bbl,
    sum(gas_mcf) AS total_gas_mcf
FROM (SELECT *, max(period_month) OVER (PARTITION BY state_code) AS last_month FROM monthly)
WHERE date_diff('month', period_month, last_month) < 12
GROUP BY state_code, last_month
