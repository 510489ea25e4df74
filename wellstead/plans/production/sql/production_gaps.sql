WITH series AS (${state_series}),
spans AS (
    SELECT
        state_code,
        product,
        (period_month + INTERVAL 1 MONTH)::DATE AS gap_start,
        (lead(period_month) OVER timeline - INTERVAL 1 MONTH)::DATE AS gap_end
    FROM series
    WHERE volume IS NOT NULL
    WINDOW timeline AS (PARTITION BY state_code, product ORDER BY period_month)
)
SELECT
    *,
    (date_diff('month', gap_start, gap_end) + 1)::INTEGER AS gap_months,
    (
        SELECT count(*) FROM series AS s
        WHERE s.state_code = spans.state_code AND s.product = spans.product
            AND s.period_month BETWEEN gap_start AND gap_end
    ) AS null_rows
FROM spans
WHERE gap_start <= gap_end
