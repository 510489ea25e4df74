SELECT
    s.state_code,
    period_month,
    count(w.well_id) AS wells_drilled,
    oil_bbl / nullif(wells_drilled, 0) AS oil_bbl_per_well,
    gas_mcf / nullif(wells_drilled, 0) AS gas_mcf_per_well
FROM fact_state_production_monthly
JOIN dim_state AS s USING (state_id)
LEFT JOIN (${county_wells}) AS w
    ON w.state_code = s.state_code AND w.spud_date <= last_day(period_month)
GROUP BY s.state_code, period_month, oil_bbl, gas_mcf
