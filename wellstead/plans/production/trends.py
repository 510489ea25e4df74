"""Production trends. Each state has one row per month, so its window partitions stay small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    first,
    lag,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
    year,
)

from wellstead.functions.dates import days_in_month, month_number
from wellstead.functions.numbers import array_median, percent_change, percent_of
from wellstead.operators.joins import lookup_join
from wellstead.operators.sequences import with_sequence_position
from wellstead.plans.states import with_state_code
from wellstead.runtime import checkpoint
from wellstead.schema import PRODUCT_VOLUME_COLUMNS, VOLUME_COLUMNS

SERIES_KEY = ["state_id", "product"]


def unpivot_products(fact: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Unpivot the fact table to one ``volume`` per state, ``product`` and month; add ``year``."""
    measures = [
        col(volume).alias(product) for product, volume in PRODUCT_VOLUME_COLUMNS.items()
    ]
    series = fact.unpivot(["state_id", "period_month"], measures, "product", "volume")
    series = series.withColumn("year", year("period_month"))
    return series if keep_nulls else series.filter("volume IS NOT NULL")


def year_over_year_changes(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Compare annual totals with the state's previous year that has rows, even if partial."""
    annual = fact.groupBy("state_id", year("period_month").alias("year")).agg(
        *(F.sum(volume).alias(volume) for volume in VOLUME_COLUMNS)
    )
    year_window = Window.partitionBy("state_id").orderBy("year")
    metric_columns = []
    for volume in VOLUME_COLUMNS:
        current = col(volume)
        previous = lag(volume).over(year_window)
        metric_columns += [
            current.alias(f"{volume}_year"),
            previous.alias(f"prev_{volume}_year"),
            (current - previous).alias(f"{volume}_yoy_delta"),
            percent_change(current, previous).alias(f"{volume}_yoy_pct"),
        ]
    changes = with_state_code(
        annual.select("state_id", "year", *metric_columns), states
    )
    return changes.orderBy("state_code", "year")


def paired_month_growth(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Compute annual growth using only months that were also reported in the prior year."""
    prior_year_window = (
        Window.partitionBy("state_id")
        .orderBy(month_number("period_month"))
        .rangeBetween(-12, -12)
    )
    with_prior_year = fact.withColumns(
        {
            product: struct(
                col(volume).alias("now"),
                first(volume).over(prior_year_window).alias("before"),
            )
            for product, volume in PRODUCT_VOLUME_COLUMNS.items()
        }
    )
    pairs = with_prior_year.unpivot(
        ["state_id", "period_month"], list(PRODUCT_VOLUME_COLUMNS), "product", "pair"
    )
    annual = (
        pairs.filter("pair.now IS NOT NULL AND pair.before IS NOT NULL")
        .groupBy(*SERIES_KEY, year("period_month").alias("year"))
        .agg(
            count("*").alias("paired_months"),
            F.sum("pair.now").alias("volume"),
            F.sum("pair.before").alias("prev_volume"),
        )
        .withColumn("growth_pct", percent_change(col("volume"), col("prev_volume")))
    )
    return with_state_code(annual, states)


def rolling_totals(fact: DataFrame, states: DataFrame, months: int = 12) -> DataFrame:
    """Compute each month's rolling totals over ``months`` calendar months and cumulative totals."""
    cumulative_window = Window.partitionBy("state_id").orderBy("month_no")
    rolling_window = cumulative_window.rangeBetween(1 - months, 0)
    totals = fact.withColumn("month_no", month_number("period_month")).select(
        "state_id",
        "period_month",
        count("*").over(rolling_window).alias("months_present"),
        *(
            F.sum(volume).over(rolling_window).alias(f"{volume}_{months}mo")
            for volume in VOLUME_COLUMNS
        ),
        *(
            F.sum(volume).over(cumulative_window).alias(f"{volume}_to_date")
            for volume in VOLUME_COLUMNS
        ),
    )
    return with_state_code(totals, states)


def find_reporting_gaps(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Find gaps between reported months and count the null-volume rows in each gap."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("period_month")
    row_no = row_number().over(Window.partitionBy("state_id").orderBy("period_month"))
    measures = [
        col(volume).alias(product) for product, volume in PRODUCT_VOLUME_COLUMNS.items()
    ]
    reported = (
        fact.withColumns({"row_no": row_no, "month_no": month_number("period_month")})
        .unpivot(
            ["state_id", "period_month", "row_no", "month_no"],
            measures,
            "product",
            "volume",
        )
        .filter("volume IS NOT NULL")
    )
    gaps = reported.select(
        *SERIES_KEY,
        add_months(lag("period_month").over(series_window), 1).alias("gap_start"),
        add_months("period_month", -1).alias("gap_end"),
        (col("month_no") - lag("month_no").over(series_window) - 1).alias("gap_months"),
        (col("row_no") - lag("row_no").over(series_window) - 1)
        .cast("bigint")
        .alias("null_rows"),
    )
    return with_state_code(gaps.filter("gap_months > 0"), states)


def compute_freshness(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Return each series' last reported month and its lag behind the product's latest month."""
    last_reported = (
        unpivot_products(fact)
        .groupBy(*SERIES_KEY)
        .agg(F.max("period_month").alias("last_reported"))
    )
    latest_by_series = checkpoint(with_state_code(last_reported, states))
    latest_by_product = latest_by_series.groupBy("product").agg(
        F.max("last_reported").alias("newest")
    )
    lag_months = month_number("newest") - month_number("last_reported")
    # Safe to broadcast: there is one row for each of the two products.
    joined = latest_by_series.join(broadcast(latest_by_product), "product")
    return joined.select(*latest_by_series.columns, lag_months.alias("months_behind"))


def find_rate_outliers(
    fact: DataFrame,
    states: DataFrame,
    factor: float = 2.0,
    radius_months: int = 3,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find daily rates more than ``factor`` times above or below the median of nearby months."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_no")
    neighbours = concat(
        collect_list("daily_rate").over(series_window.rangeBetween(-radius_months, -1)),
        collect_list("daily_rate").over(series_window.rangeBetween(1, radius_months)),
    )
    rate = col("daily_rate")
    median_rate = col("usual_rate")
    outlier_kind = when(rate > median_rate * factor, "spike").when(
        rate < median_rate / factor, "drop"
    )
    outliers = (
        unpivot_products(fact)
        .withColumn("daily_rate", col("volume") / days_in_month("period_month"))
        .withColumn("month_no", month_number("period_month"))
        .withColumn("neighbours", neighbours)
        .filter(size("neighbours") >= min_neighbours)
        .withColumn("usual_rate", array_median(col("neighbours")))
        .select(
            *SERIES_KEY, "period_month", rate, median_rate, outlier_kind.alias("kind")
        )
        .filter("usual_rate > 0 AND kind IS NOT NULL")
    )
    return with_state_code(outliers, states)


def rank_states_by_year(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's rank and share per year and product. Ties share the minimum rank."""
    group_keys = ["year", "product"]
    annual = (
        unpivot_products(fact)
        .groupBy("state_id", *group_keys)
        .agg(F.sum("volume").alias("volume"))
    )
    annual = checkpoint(
        with_state_code(annual, states).withColumn("shortfall", -col("volume"))
    )
    # Avoid a plain ranking window: it would have only a few partitions, each holding every state.
    with_positions = with_sequence_position(
        annual, group_keys, ["shortfall", "state_code"]
    )
    ranks = with_positions.groupBy(*group_keys, "volume").agg(
        F.min("position").alias("volume_rank")
    )
    # Safe to broadcast: two rows per calendar year, regardless of the number of states.
    totals = broadcast(annual.groupBy(*group_keys).agg(F.sum("volume").alias("total")))
    return lookup_join(
        lookup_join(annual, ranks, [*group_keys, "volume"]), totals, group_keys
    ).select(
        *group_keys,
        "state_code",
        "volume",
        "volume_rank",
        percent_of(col("volume"), col("total")).alias("share_pct"),
    )


def pivot_by_month(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Pivot the fact table to one row per state, product and year, with a column per month."""
    month = F.month("period_month")
    pivoted = (
        unpivot_products(fact)
        .groupBy(*SERIES_KEY, "year")
        .agg(
            *(
                F.sum(when(month == m, col("volume"))).alias(f"m{m:02d}")
                for m in range(1, 13)
            ),
            F.sum("volume").alias("year_total"),
        )
    )
    return with_state_code(pivoted, states)


def volume_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10/p50/p90 monthly volumes per year and product (rank error 1 / ``accuracy``)."""
    quantiles = (
        unpivot_products(fact)
        .groupBy("year", "product")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("volume", [0.1, 0.5, 0.9], accuracy).alias("at"),
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )
