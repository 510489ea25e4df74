WITH years AS (
    SELECT
        state_code,
        year,
        sum(volume) FILTER (product = 'oil') AS oil,
        sum(volume) FILTER (product = 'gas') AS gas
    FROM (${state_series})
    GROUP BY ALL
)
SELECT
    this.state_code,
    this.year,
    this.oil AS oil_bbl_year,
    earlier.oil AS prev_oil_bbl_year,
    this.oil - earlier.oil AS oil_bbl_yoy_delta,
    100 * oil_bbl_yoy_delta / nullif(earlier.oil, 0) AS oil_bbl_yoy_pct,
    this.gas AS gas_mcf_year,
    earlier.gas AS prev_gas_mcf_year,
    this.gas - earlier.gas AS gas_mcf_yoy_delta,
    100 * gas_mcf_yoy_delta / nullif(earlier.gas, 0) AS gas_mcf_yoy_pct
FROM years AS this
ASOF LEFT JOIN years AS earlier ON this.state_code = earlier.state_code AND this.year > earlier.year
ORDER BY ALL
