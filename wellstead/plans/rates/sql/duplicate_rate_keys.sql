SELECT delivery_id, product, period_month, state_name, count(*) AS occurrences
FROM (${convertible_cells})
GROUP BY ALL
HAVING count(*) > 1
