WITH reported AS (FROM (${state_series}) WHERE volume IS NOT NULL)
SELECT
    a.state_code,
    a.product,
    a.year,
    count(*) AS paired_months,
    sum(a.volume) AS volume,
    sum(b.volume) AS prev_volume,
    100 * (sum(a.volume) - sum(b.volume)) / nullif(sum(b.volume), 0) AS growth_pct
FROM reported AS a JOIN reported AS b USING (state_code, product)
WHERE a.period_month = b.period_month + INTERVAL 1 YEAR
GROUP BY a.state_code, a.product, a.year
