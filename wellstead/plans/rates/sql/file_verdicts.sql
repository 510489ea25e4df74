-- Each file's fault, judged by the rate readings in an enclosing kept.
WITH tallies AS (
    SELECT
        delivery_id,
        product,
        count(*) AS cells,
        bool_or(period_month IS NULL) AS bad_month,
        bool_or(rate_text IS NOT NULL AND rate IS NULL) AS bad_rate,
        count(DISTINCT (area, period_month)) AS keys
    FROM kept
    GROUP BY delivery_id, product
),
faults AS (
    SELECT
        delivery_id,
        product,
        CASE
            WHEN content IS NULL THEN 'absent'
            WHEN coalesce(month_no, 0) = 0 THEN 'no_month_column'
            WHEN bad_month THEN 'bad_month'
            WHEN bad_rate THEN 'bad_rate'
            WHEN keys < cells THEN 'repeated_key'
            ELSE 'none'
        END AS fault,
        coalesce(cells, 0) AS kept_cells
    FROM (${rate_sheets}) LEFT JOIN tallies USING (delivery_id, product)
)
SELECT *, bool_and(fault = 'none') OVER (PARTITION BY delivery_id) AS delivery_accepted FROM faults
