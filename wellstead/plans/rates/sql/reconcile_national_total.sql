WITH sums AS (
    SELECT
        delivery_id,
        product,
        line_no,
        period_month,
        max(rate) FILTER (area = 'U.S.') AS stated_rate,
        coalesce(sum(rate ORDER BY column_no) FILTER (area <> 'U.S.'), 0) AS summed_rate,
        stated_rate - summed_rate AS difference,
        count(*) FILTER (area <> 'U.S.' AND rate IS NULL) AS unread_cells
    FROM (${rate_readings})
    GROUP BY delivery_id, product, line_no, period_month
    HAVING count(*) FILTER (area = 'U.S.') = 1
)
SELECT * FROM sums WHERE abs(difference) > 1 AND NOT isnan(difference)
