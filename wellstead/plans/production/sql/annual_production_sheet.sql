WITH cells AS (
    SELECT state_code, product, year, strftime(period_month, 'm%m') AS heading, volume
    FROM (${state_series})
    WHERE volume IS NOT NULL
),
sheet AS (
    FROM cells PIVOT (max(volume) FOR heading IN (
        'm01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12'
    ))
),
totals AS (SELECT state_code, product, year, sum(volume) AS year_total FROM cells GROUP BY ALL)
SELECT * FROM sheet JOIN totals USING (state_code, product, year)
