WITH kept AS (FROM (${rate_readings}) WHERE NOT is_aggregate)
SELECT delivery_id, product, period_month, area AS state_name, volume
FROM kept JOIN (${file_verdicts}) USING (delivery_id, product)
WHERE fault IN ('none', 'repeated_key')
