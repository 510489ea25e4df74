SELECT delivery_id, period_month, state_name, volume AS oil_bbl
FROM (${convertible_cells})
WHERE product = 'oil'
