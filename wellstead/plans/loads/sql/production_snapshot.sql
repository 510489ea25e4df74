SELECT period_month, state_name, oil_bbl, gas_mcf
FROM (${accepted_volumes}) SEMI JOIN dim_state USING (state_name)
QUALIFY row_number() OVER (
    PARTITION BY period_month, state_name ORDER BY received_at DESC, delivery_id DESC
) = 1
