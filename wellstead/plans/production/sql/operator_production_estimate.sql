WITH shares AS (
    SELECT
        operator_id,
        total_oil_bbl / count(*) OVER (PARTITION BY state_code) AS oil,
        total_gas_mcf / count(*) OVER (PARTITION BY state_code) AS gas
    FROM (${county_wells}) LEFT JOIN (${stored_trailing_totals}) USING (state_code)
)
SELECT
    operator_id, operator_name,
    count(*) AS well_count, sum(oil) AS oil_bbl_12mo, sum(gas) AS gas_mcf_12mo
FROM shares JOIN dim_operator USING (operator_id)
GROUP BY operator_id, operator_name
