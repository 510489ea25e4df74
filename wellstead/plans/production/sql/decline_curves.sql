WITH points AS (
    SELECT *, max(period_month) OVER (PARTITION BY state_code, product) AS last_month
    FROM (${state_series})
    WHERE volume > 0
),
fits AS (
    SELECT
        state_code,
        product,
        count(*) AS months_used,
        last_month,
        regr_intercept(ln(daily_rate), date_diff('month', last_month, period_month)) AS a,
        regr_slope(ln(daily_rate), date_diff('month', last_month, period_month)) AS b
    FROM points
    GROUP BY state_code, product, last_month
    HAVING count(*) >= 12
)
SELECT
    * EXCLUDE (a, b),
    exp(a) AS fitted_daily_rate,
    exp(12 * b) AS annual_factor,
    list_sum([
        exp(a + b * t) * day(last_day(last_month + to_months(t::INTEGER))) FOR t IN range(1, 13)
    ]) AS next_12mo_volume
FROM fits
