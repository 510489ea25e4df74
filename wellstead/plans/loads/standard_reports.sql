-- The reports that are published after a load, in Spark SQL. Copy this file to make your own.

-- report: trailing_totals
-- West Virginia's oil and gas over the 12 months up to its latest row.
SELECT
    'WV' AS state_code,
    'last 12 months' AS period,
    sum(oil_bbl) AS total_oil_bbl,
    sum(gas_mcf) AS total_gas_mcf
FROM (
    SELECT *, max(period_month) OVER (PARTITION BY state_id) AS last_month
    FROM fact_state_production_monthly
    WHERE state_id = (SELECT state_id FROM dim_state WHERE state_code = 'WV')
)
WHERE period_month > add_months(last_month, -12);

-- report: top_county
-- The county with the most wells; ties go by state code, then by name.
SELECT state_code, county_name, well_count
FROM vw_wells_by_county
ORDER BY well_count DESC, state_code, county_name
LIMIT 1;

-- report: production_per_well
-- New York's last 12 months over the wells in its counties; all null if it has no production rows.
WITH own_months AS (
    SELECT *, max(period_month) OVER (PARTITION BY state_id) AS last_month
    FROM fact_state_production_monthly
    WHERE state_id = (SELECT state_id FROM dim_state WHERE state_code = 'NY')
),
own_counties AS (
    SELECT county_id
    FROM dim_county
    WHERE state_id = (SELECT state_id FROM dim_state WHERE state_code = 'NY')
),
totals AS (
    SELECT count(*) AS months, sum(oil_bbl) AS oil, sum(gas_mcf) AS gas
    FROM own_months
    WHERE period_month > add_months(last_month, -12)
),
counted AS (
    SELECT *, (SELECT count(*) FROM dim_well SEMI JOIN own_counties USING (county_id)) AS wells
    FROM totals
)
SELECT
    'NY' AS state_code,
    'last 12 months' AS period,
    oil AS total_oil_bbl_12mo,
    gas AS total_gas_mcf_12mo,
    if(months > 0, wells, NULL) AS wells_in_state,
    try_divide(oil, wells) AS oil_bbl_per_well_12mo,
    try_divide(gas, wells) AS gas_mcf_per_well_12mo
FROM counted;

-- report: year_over_year
-- Each state's annual totals against those of its previous year with rows.
WITH paired AS (
    SELECT *, lag(oil) OVER by_year AS earlier_oil, lag(gas) OVER by_year AS earlier_gas
    FROM (
        SELECT state_id, year(period_month) AS year, sum(oil_bbl) AS oil, sum(gas_mcf) AS gas
        FROM fact_state_production_monthly
        GROUP BY ALL
    )
    WINDOW by_year AS (PARTITION BY state_id ORDER BY year)
)
SELECT
    state_code,
    year,
    oil AS oil_bbl_year,
    earlier_oil AS prev_oil_bbl_year,
    oil - earlier_oil AS oil_bbl_yoy_delta,
    try_divide(100 * oil_bbl_yoy_delta, earlier_oil) AS oil_bbl_yoy_pct,
    gas AS gas_mcf_year,
    earlier_gas AS prev_gas_mcf_year,
    gas - earlier_gas AS gas_mcf_yoy_delta,
    try_divide(100 * gas_mcf_yoy_delta, earlier_gas) AS gas_mcf_yoy_pct
FROM paired
JOIN dim_state USING (state_id)
ORDER BY state_code, year;
