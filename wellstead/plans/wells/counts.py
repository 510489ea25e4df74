"""Counts of stored wells. Wells are aggregated by id before joining names, to keep joins small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, grouping, row_number, when, year

from wellstead.functions.numbers import percent_of
from wellstead.operators.joins import lookup_join
from wellstead.plans.states import with_state_code
from wellstead.plans.wells.directory import counties_with_state_code
from wellstead.sources.warehouse import Warehouse

COUNTY_VIEW = "vw_wells_by_county"
NO_STATUS = "(none)"


def count_wells_per_county(
    wells: DataFrame, counties: DataFrame, states: DataFrame
) -> DataFrame:
    """Count wells per county, omitting counties with no wells or an unknown state.

    The state comes from the county; the well's own ``state_id`` is ignored.
    """
    counts = wells.groupBy("county_id").agg(F.count("*").alias("well_count"))
    return counties_with_state_code(counties, states).join(counts, "county_id")


def register_county_view(warehouse: Warehouse) -> DataFrame:
    """Register the per-county well counts as a temporary view and return them."""
    counts = count_wells_per_county(
        warehouse.wells, warehouse.counties, warehouse.states
    )
    counts.createOrReplaceTempView(COUNTY_VIEW)
    return counts


def top_counties(county_counts: DataFrame, count: int = 1) -> DataFrame:
    """Return the counties with the most wells, breaking ties by state code, then by name."""
    ordered = county_counts.orderBy(desc("well_count"), "state_code", "county_name")
    return ordered.limit(count).drop("county_id")


def top_counties_by_name(
    wells: DataFrame, counties: DataFrame, count: int = 5
) -> DataFrame:
    """Return the county names with the most wells, summing same-named counties across states."""
    counts_by_name = (
        wells.groupBy("county_id")
        .count()
        .join(counties, "county_id")
        .groupBy("county_name")
        .agg(F.sum("count").alias("well_count"))
    )
    return counts_by_name.orderBy(desc("well_count"), "county_name").limit(count)


def largest_counties_per_state(county_counts: DataFrame, count: int = 3) -> DataFrame:
    """Return each state's top counties by well count, with their share of the state total."""
    rank_window = Window.partitionBy("state_code").orderBy(
        desc("well_count"), "county_name"
    )
    # Keep the rank as the only window function so Spark can apply the limit before the shuffle.
    ranked = county_counts.withColumn("county_rank", row_number().over(rank_window))
    totals = county_counts.groupBy("state_code").agg(
        F.sum("well_count").alias("state_wells")
    )
    return (
        ranked.filter(col("county_rank") <= count)
        .join(totals, "state_code")
        .select(
            "state_code",
            "county_rank",
            "county_name",
            "well_count",
            percent_of(col("well_count"), col("state_wells")).alias("share_pct"),
        )
    )


def rollup_status_counts(
    wells: DataFrame, counties: DataFrame, states: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Roll up well counts and shares by status description at county, state and overall level."""
    counts = wells.groupBy("county_id", "status_id").count()
    with_county = lookup_join(
        counts, counties_with_state_code(counties, states), "county_id", "inner"
    )
    with_status = lookup_join(with_county, statuses, "status_id").fillna(
        {"status_desc": NO_STATUS}
    )
    keys = ["status_desc", "state_code", "county_name"]
    level = (
        when(grouping("state_code") == 1, "all")
        .when(grouping("county_name") == 1, "state")
        .otherwise("county")
    )
    rollup = with_status.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("area_level"), F.sum("count").alias("well_count")
    )
    area_keys = ["area_level", "state_code", "county_name"]
    area_total = F.sum("well_count").over(Window.partitionBy(*area_keys))
    share = percent_of(col("well_count"), area_total).alias("share_pct")
    return rollup.select(*area_keys, "status_desc", "well_count", share)


def drilling_by_year(wells: DataFrame, states: DataFrame) -> DataFrame:
    """Count wells spudded per state and year, with a running total and active and new operators."""
    operator_counts = (
        wells.filter("spud_date IS NOT NULL")
        .groupBy("state_id", "operator_id", year("spud_date").alias("spud_year"))
        .count()
        .withColumn(
            "debut",
            F.min("spud_year").over(Window.partitionBy("state_id", "operator_id")),
        )
    )
    yearly_counts = operator_counts.groupBy("state_id", "spud_year").agg(
        F.sum("count").alias("wells_drilled"),
        F.count("operator_id").alias("operator_count"),
        expr(
            "count_if(operator_id IS NOT NULL AND spud_year = debut) AS new_operators"
        ),
    )
    cumulative_window = Window.partitionBy("state_id").orderBy("spud_year")
    activity = yearly_counts.select(
        "state_id",
        "spud_year",
        "wells_drilled",
        F.sum("wells_drilled").over(cumulative_window).alias("wells_to_date"),
        "operator_count",
        "new_operators",
    )
    return with_state_code(activity, states)
