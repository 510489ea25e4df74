SELECT
    state_code,
    product,
    max(period_month) AS last_reported,
    date_diff('month', last_reported, max(last_reported) OVER peers)::INTEGER AS months_behind
FROM (${state_series})
WHERE volume IS NOT NULL
GROUP BY state_code, product
WINDOW peers AS (PARTITION BY product)
