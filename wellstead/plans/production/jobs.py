"""Job entry points for production analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wellstead.plans.production import forecasts, revisions, totals, trends
from wellstead.schema import REVISIONS
from wellstead.sources.exports import export_csv, get_processed_dir
from wellstead.sources.inputs import read_input
from wellstead.sources.warehouse import Warehouse


def trailing_totals(
    spark: SparkSession, data_dir: str, state_code: str = "WV", months: int = 12
) -> DataFrame:
    """Return one state's oil and gas totals over the trailing ``months`` months."""
    warehouse = Warehouse(spark, data_dir)
    fact = warehouse.fact_around(state_code)
    return totals.state_trailing_totals(fact, warehouse.states, state_code, months)


def production_per_well(
    spark: SparkSession, data_dir: str, state_code: str = "NY", months: int = 12
) -> DataFrame:
    """Return one state's oil and gas per well over the trailing ``months`` months."""
    warehouse = Warehouse(spark, data_dir)
    fact = warehouse.fact_around(state_code)
    return totals.per_well_in_state(
        fact, warehouse.wells, warehouse.counties, warehouse.states, state_code, months
    )


def production_per_well_all_states(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Return oil and gas per well for every state, each over its own trailing window."""
    warehouse = Warehouse(spark, data_dir)
    return totals.per_well_by_state(
        warehouse.fact, warehouse.wells, warehouse.counties, warehouse.states, months
    )


def monthly_production_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly production per well, using the cumulative count of wells drilled."""
    warehouse = Warehouse(spark, data_dir)
    return totals.monthly_per_well(
        warehouse.fact, warehouse.wells, warehouse.counties, warehouse.states
    )


def operator_production_estimate(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate each operator's production from its share of each state's wells."""
    warehouse = Warehouse(spark, data_dir)
    return totals.estimate_operator_production(
        warehouse.fact,
        warehouse.wells,
        warehouse.counties,
        warehouse.states,
        warehouse.operators,
        months,
    )


def latest_fact_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest fact rows as a post-load check, breaking ties by lowest state id."""
    return (
        Warehouse(spark, data_dir)
        .fact.orderBy(desc("period_month"), "state_id")
        .limit(count)
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual oil and gas totals per state with year-over-year changes."""
    warehouse = Warehouse(spark, data_dir)
    return trends.year_over_year_changes(warehouse.fact, warehouse.states)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual growth over matching months, so gaps and partial years do not distort it."""
    warehouse = Warehouse(spark, data_dir)
    return trends.paired_month_growth(warehouse.fact, warehouse.states)


def rolling_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month and cumulative totals for every state and month."""
    warehouse = Warehouse(spark, data_dir)
    return trends.rolling_totals(warehouse.fact, warehouse.states)


def production_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of unreported months, which cause totals to be understated."""
    warehouse = Warehouse(spark, data_dir)
    return trends.find_reporting_gaps(warehouse.fact, warehouse.states)


def production_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's reporting lag in months, showing how stale its trailing totals are."""
    warehouse = Warehouse(spark, data_dir)
    return trends.compute_freshness(warehouse.fact, warehouse.states)


def production_outliers(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find months whose daily rate spikes or drops, e.g. due to outages or unit errors."""
    warehouse = Warehouse(spark, data_dir)
    return trends.find_rate_outliers(warehouse.fact, warehouse.states, factor)


def state_rank_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's rank and share of production per year and product."""
    warehouse = Warehouse(spark, data_dir)
    return trends.rank_states_by_year(warehouse.fact, warehouse.states)


def annual_production_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``annual_production.csv``, pivoted to one column per month."""
    warehouse = Warehouse(spark, data_dir)
    pivoted = trends.pivot_by_month(warehouse.fact, warehouse.states)
    path = f"{get_processed_dir(spark, out_dir)}/annual_production.csv"
    exported = export_csv(
        pivoted.sortWithinPartitions("state_code", "product", "year"), path
    )
    return exported.fillna({"state_code": ""})


def approx_production_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of monthly volumes per year, for benchmarking states."""
    return trends.volume_quantiles(Warehouse(spark, data_dir).fact)


def decline_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline or growth curve for each state and product."""
    warehouse = Warehouse(spark, data_dir)
    return forecasts.fit_exponential_declines(warehouse.fact, warehouse.states)


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly forecasts over a one-year horizon against holdout volumes."""
    warehouse = Warehouse(spark, data_dir)
    return forecasts.backtest(warehouse.fact, warehouse.states)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that cannot be loaded because they lack a known state or a month."""
    revision_feed = read_input(spark, data_dir, REVISIONS)
    return revisions.find_invalid_revisions(
        revision_feed, Warehouse(spark, data_dir).states
    )


def production_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each month's volumes, which an upsert would overwrite."""
    return revisions.build_revision_history(read_input(spark, data_dir, REVISIONS))


def production_as_of(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Compare annual totals as of ``cutoff`` with the current totals."""
    warehouse = Warehouse(spark, data_dir)
    revision_feed = read_input(spark, data_dir, REVISIONS)
    return revisions.compute_annual_restatements(
        warehouse.fact, revision_feed, warehouse.states, cutoff
    )
