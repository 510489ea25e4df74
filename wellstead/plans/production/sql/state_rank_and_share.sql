WITH annual AS (
    SELECT year, product, state_code, sum(volume) AS volume
    FROM (${state_series})
    WHERE volume IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY year, product ORDER BY volume DESC) AS volume_rank,
    100 * volume / nullif(sum(volume) OVER (PARTITION BY year, product), 0) AS share_pct
FROM annual
