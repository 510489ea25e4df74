SELECT
    state_code,
    last_month,
    total_oil_bbl AS total_oil_bbl_12mo,
    total_gas_mcf AS total_gas_mcf_12mo,
    count(well_id) AS wells_in_state,
    count(latitude + longitude) AS located_wells,
    total_oil_bbl / nullif(wells_in_state, 0) AS oil_bbl_per_well_12mo,
    total_gas_mcf / nullif(wells_in_state, 0) AS gas_mcf_per_well_12mo
FROM (${stored_trailing_totals}) LEFT JOIN (${county_wells}) USING (state_code)
GROUP BY state_code, last_month, total_oil_bbl, total_gas_mcf
