"""Trailing production totals per state, with per-well and per-operator metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    trunc,
    try_divide,
    zeroifnull,
)

from wellstead.functions.geo import has_coordinates
from wellstead.operators.joins import lookup_join, semi_join
from wellstead.operators.periods import filter_trailing_months
from wellstead.plans.states import state_filter, with_state_code
from wellstead.schema import VOLUME_COLUMNS


def trailing_totals_by_state(
    monthly: DataFrame, months: int = 12, key: str = "state_id"
) -> DataFrame:
    """Sum each state's volumes over its own trailing ``months`` calendar months.

    The window ends at the state's latest row, even if its volumes are null, not at today's date.
    A total with no non-null values is null, not 0.
    """
    trailing_rows = filter_trailing_months(monthly, [key], "period_month", months)
    return trailing_rows.groupBy(key, "last_month").agg(
        count("*").alias("months_present"),
        *(F.sum(v).alias(f"total_{v}") for v in VOLUME_COLUMNS),
    )


def state_trailing_totals(
    fact: DataFrame, states: DataFrame, state_code: str, months: int = 12
) -> DataFrame:
    """Return one row of a state's trailing totals, null if the state is unknown or has no rows."""
    totals = trailing_totals_by_state(
        fact.filter(state_filter(states, state_code)), months
    )
    return totals.select(
        lit(f"{state_code} total last {months} months").alias("metric"),
        *(F.sum(f"total_{v}").alias(f"total_{v}") for v in VOLUME_COLUMNS),
    )


def _count_wells_per_state(wells: DataFrame, counties: DataFrame) -> DataFrame:
    """Count wells by their county's state, excluding wells with an unknown county."""
    county_counts = wells.groupBy("county_id").agg(
        count("*").alias("wells"), count_if(has_coordinates()).alias("located")
    )
    return (
        county_counts.join(counties, "county_id")
        .groupBy("state_id")
        .agg(
            F.sum("wells").alias("wells_in_state"),
            F.sum("located").alias("located_wells"),
        )
    )


def _total_and_ratio_columns(months: int, *count_columns: str) -> list[Column | str]:
    return [
        *(col(f"total_{v}").alias(f"total_{v}_{months}mo") for v in VOLUME_COLUMNS),
        *count_columns,
        *(
            try_divide(f"total_{v}", "wells_in_state").alias(f"{v}_per_well_{months}mo")
            for v in VOLUME_COLUMNS
        ),
    ]


def _join_totals_with_well_counts(
    fact: DataFrame, wells: DataFrame, counties: DataFrame, months: int
) -> DataFrame:
    joined = trailing_totals_by_state(fact, months).join(
        _count_wells_per_state(wells, counties), "state_id", "left"
    )
    return joined.fillna(0, ["wells_in_state", "located_wells"])


def per_well_by_state(
    fact: DataFrame,
    wells: DataFrame,
    counties: DataFrame,
    states: DataFrame,
    months: int = 12,
) -> DataFrame:
    """Return trailing totals, well counts (any status) and ratios per state with production."""
    metrics = with_state_code(
        _join_totals_with_well_counts(fact, wells, counties, months), states
    )
    return metrics.select(
        "state_code",
        "last_month",
        *_total_and_ratio_columns(months, "wells_in_state", "located_wells"),
    )


def per_well_in_state(
    fact: DataFrame,
    wells: DataFrame,
    counties: DataFrame,
    states: DataFrame,
    state_code: str,
    months: int = 12,
) -> DataFrame:
    """Return one row of a state's trailing totals per well, all null if it has no fact rows."""
    in_state = state_filter(states, state_code)
    state_counties = counties.filter(in_state)
    state_wells = semi_join(wells, state_counties, "county_id")
    metrics = _join_totals_with_well_counts(
        fact.filter(in_state), state_wells, state_counties, months
    )
    single_row = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    return single_row.select(
        lit(state_code).alias("state_code"),
        *_total_and_ratio_columns(months, "wells_in_state"),
    )


def monthly_per_well(
    fact: DataFrame, wells: DataFrame, counties: DataFrame, states: DataFrame
) -> DataFrame:
    """Divide each month's volumes by the state's cumulative wells drilled as of month end.

    Drilling and production rows are unioned into one timeline per state to avoid a range join.
    """
    drilled_wells = lookup_join(
        wells.filter("spud_date IS NOT NULL").drop("state_id"), counties, "county_id"
    )
    by_spud_month = drilled_wells.groupBy(
        "state_id", trunc("spud_date", "month").alias("period_month")
    )
    timeline = fact.select("state_id", "period_month", *VOLUME_COLUMNS).unionByName(
        by_spud_month.agg(count("*").alias("spudded")), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("state_id").orderBy("period_month")
    with_well_counts = timeline.withColumn(
        "wells_drilled", zeroifnull(F.sum("spudded").over(cumulative_window))
    )
    return with_state_code(with_well_counts.filter("spudded IS NULL"), states).select(
        "state_code",
        "period_month",
        "wells_drilled",
        *(
            try_divide(v, "wells_drilled").alias(f"{v}_per_well")
            for v in VOLUME_COLUMNS
        ),
    )


def estimate_operator_production(
    fact: DataFrame,
    wells: DataFrame,
    counties: DataFrame,
    states: DataFrame,
    operators: DataFrame,
    months: int = 12,
) -> DataFrame:
    """Estimate operator production by allocating each state's trailing totals evenly per well."""
    county_counts = wells.groupBy("county_id", "operator_id").count()
    operator_well_counts = (
        lookup_join(county_counts, counties, "county_id", "inner")
        .groupBy("state_id", "operator_id")
        .agg(F.sum("count").alias("wells"))
    )
    state_totals = (
        _count_wells_per_state(wells, counties)
        .join(states, "state_id", "left_semi")
        .join(trailing_totals_by_state(fact, months), "state_id", "left")
    )
    share = col("wells") / col("wells_in_state")
    estimates = (
        lookup_join(operator_well_counts, state_totals, "state_id", "inner")
        .groupBy("operator_id")
        .agg(
            F.sum("wells").alias("well_count"),
            *(
                F.sum(share * col(f"total_{v}")).alias(f"{v}_{months}mo")
                for v in VOLUME_COLUMNS
            ),
        )
    )
    return operators.join(estimates, "operator_id")
