"""Decline curves and forecasts of daily production rates, fitted for all states by aggregation."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expm1,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    pmod,
    regr_slope,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from wellstead.functions.dates import days_in_month, month_number
from wellstead.functions.numbers import array_median
from wellstead.plans.production.trends import SERIES_KEY, unpivot_products
from wellstead.plans.states import with_state_code

HORIZON_MONTHS = 12

# A series needs at least MIN_REPORTS observations in the preceding HISTORY_MONTHS to be forecast.
MIN_REPORTS, HISTORY_MONTHS = 24, 36
# Number of most recent observations whose median sets the starting level.
_LEVEL_OBSERVATIONS = 7
# Each seasonal effect is estimated from at most three observations, so it is shrunk and capped.
_SEASON_TRUST = 0.7
_STRONGEST_SEASON = math.log(1.25)
# Cap the trend so the rate can at most double or halve in a year.
_MAX_SLOPE = math.log(2) / 12


def fit_exponential_declines(
    fact: DataFrame, states: DataFrame, min_months: int = 12
) -> DataFrame:
    """Fit a log-linear least-squares regression to each series' positive daily rates.

    Returns the fitted rate in the last month, the annual change factor and the projected volume
    over the next twelve months.
    """
    log_rate = log(col("volume") / days_in_month("period_month"))
    month_index = month_number("period_month")
    regressions = (
        unpivot_products(fact)
        .filter("volume > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("months_used"),
            F.max("period_month").alias("last_month"),
            regr_slope(log_rate, month_index).alias("slope"),
            avg(log_rate).alias("mean_log_rate"),
            (F.max(month_index) - avg(month_index)).alias("months_past_mean"),
        )
        .filter(col("months_used") >= min_months)
        .withColumn("level", expr("mean_log_rate + slope * months_past_mean"))
    )

    def predict_volume(month_offset: Column) -> Column:
        rate = exp(col("level") + col("slope") * month_offset)
        return rate * days_in_month(add_months("last_month", month_offset))

    month_offsets = sequence(lit(1), lit(HORIZON_MONTHS))
    next_year_volume = aggregate(
        month_offsets, lit(0.0), lambda acc, offset: acc + predict_volume(offset)
    )
    curves = regressions.select(
        *SERIES_KEY,
        "months_used",
        "last_month",
        exp("level").alias("fitted_daily_rate"),
        exp(col("slope") * 12).alias("annual_factor"),
        next_year_volume.alias("next_12mo_volume"),
    )
    return with_state_code(curves, states)


def forecast_volumes(fact: DataFrame, cutoff_month: date) -> DataFrame:
    """Forecast each series' volumes for the twelve months after ``cutoff_month``.

    Only rows up to and including the cutoff are used. The log daily rate is modelled as a trend
    plus a seasonal effect. Every component is estimated with a median, so the model is robust to
    outages and unit errors.
    """
    history = (
        unpivot_products(fact)
        .withColumn("t", month_number("period_month") - month_number(lit(cutoff_month)))
        .filter(
            col("period_month").between(
                _subtract_months(cutoff_month, HISTORY_MONTHS - 1), cutoff_month
            )
        )
        .withColumn(
            "y", log1p(greatest("volume", lit(0.0)) / days_in_month("period_month"))
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    y, t = col("y"), col("t")
    # Year-over-year differencing removes seasonality.
    monthly_change = (
        y - first(y).over(series_window.orderBy(t).rangeBetween(-12, -12))
    ) / 12
    slope = zeroifnull(median("change").over(series_window))
    detrended = (
        history.withColumn("change", monthly_change)
        .withColumn("slope", _clamp(slope, _MAX_SLOPE))
        .groupBy(*SERIES_KEY, "slope")
        .agg(
            sort_array(
                collect_list(struct(t, (y - col("slope") * t).alias("level"))),
                asc=False,
            ).alias("reports")
        )
        .filter(size("reports") >= MIN_REPORTS)
    )

    def estimate_seasonal_effect(season_index: Column) -> Column:
        same_month_levels = F.filter(
            "reports", lambda obs: pmod(obs["t"], 12) == season_index
        )["level"]
        # Include the baseline in the median so one outlier in two observations cannot dominate it.
        baseline = col("usual_level")
        effect = array_median(array_append(same_month_levels, baseline)) - baseline
        return _clamp(effect * _SEASON_TRUST, _STRONGEST_SEASON)

    def get_seasonal_effect(month_offset: Column) -> Column:
        return get("seasons", pmod(month_offset, 12))

    recent_observations = F.slice("reports", 1, _LEVEL_OBSERVATIONS)
    adjusted_levels = transform(
        recent_observations, lambda obs: obs["level"] - get_seasonal_effect(obs["t"])
    )
    models = (
        detrended.withColumn("usual_level", array_median(col("reports.level")))
        .withColumn(
            "seasons", transform(sequence(lit(0), lit(11)), estimate_seasonal_effect)
        )
        .withColumn("level", array_median(adjusted_levels))
    )
    forecast_steps = models.withColumn(
        "t", explode(sequence(lit(1), lit(HORIZON_MONTHS)))
    )
    month = add_months(lit(cutoff_month), t)
    rate = greatest(
        expm1(col("level") + col("slope") * t + get_seasonal_effect(t)), lit(0.0)
    )
    return forecast_steps.select(
        *SERIES_KEY,
        month.alias("period_month"),
        (rate * days_in_month(month)).alias("forecast_volume"),
    )


def backtest(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Hold out the fact table's last twelve months and return their forecasts alongside actuals."""
    latest_month = fact.agg(F.max("period_month")).first()[0] or date.max
    cutoff_month = _subtract_months(latest_month, HORIZON_MONTHS)
    actuals = unpivot_products(fact.filter(col("period_month") > cutoff_month))
    comparison = forecast_volumes(fact, cutoff_month).join(
        actuals, [*SERIES_KEY, "period_month"], "left"
    )
    return with_state_code(comparison, states).selectExpr(
        "state_code",
        "product",
        "period_month",
        "volume AS actual_volume",
        "forecast_volume",
    )


def _subtract_months(month: date, num_months: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 - num_months, 12)
    return date(year, month_index + 1, 1)


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
