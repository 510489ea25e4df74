-- Oil beside gas for the accepted deliveries, from the rate readings in an enclosing kept.
WITH sound AS (
    SELECT * FROM kept JOIN (${file_verdicts}) USING (delivery_id, product) WHERE delivery_accepted
)
SELECT
    delivery_id, received_at, period_month, area AS state_name,
    oil.volume AS oil_bbl, gas.volume AS gas_mcf
FROM (FROM sound WHERE product = 'oil') AS oil
FULL JOIN (FROM sound WHERE product = 'gas') AS gas
    USING (delivery_id, received_at, period_month, area)
