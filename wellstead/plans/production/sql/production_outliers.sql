WITH rates AS (FROM (${state_series}) WHERE volume IS NOT NULL),
judged AS (
    SELECT state_code, product, a.period_month, a.daily_rate, median(b.daily_rate) AS usual_rate
    FROM rates AS a JOIN rates AS b USING (state_code, product)
    WHERE abs(date_diff('month', a.period_month, b.period_month)) BETWEEN 1 AND 3
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT *, if(daily_rate > usual_rate, 'spike', 'drop') AS kind
FROM judged
WHERE usual_rate > 0 AND daily_rate NOT BETWEEN usual_rate / 2 AND usual_rate * 2
