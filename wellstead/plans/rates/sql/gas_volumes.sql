SELECT delivery_id, period_month, state_name, volume AS gas_mcf
FROM (${convertible_cells})
WHERE product = 'gas'
