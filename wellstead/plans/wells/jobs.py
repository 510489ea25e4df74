"""Entry points for analytics jobs on stored wells."""

from pyspark.sql import DataFrame, SparkSession

from wellstead.plans.wells import companies, counts, directory, models
from wellstead.sources.exports import get_processed_dir
from wellstead.sources.warehouse import Warehouse


def _read_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return counts.count_wells_per_county(
        warehouse.wells, warehouse.counties, warehouse.states
    )


def wells_by_county_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored wells per county, also offered to SQL as ``vw_wells_by_county``."""
    return counts.register_county_view(Warehouse(spark, data_dir))


def top_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county with the most stored wells."""
    return counts.top_counties(_read_county_counts(spark, data_dir))


def top_county_names(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the county names with the most stored wells, summed across states."""
    warehouse = Warehouse(spark, data_dir)
    return counts.top_counties_by_name(warehouse.wells, warehouse.counties, count)


def top_counties_per_state(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each state's top counties by well count, with their share of the state total."""
    return counts.largest_counties_per_state(
        _read_county_counts(spark, data_dir), count
    )


def county_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells by status per county, with subtotals per state and a grand total."""
    warehouse = Warehouse(spark, data_dir)
    return counts.rollup_status_counts(
        warehouse.wells, warehouse.counties, warehouse.states, warehouse.statuses
    )


def drilling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells drilled and first-time operators per state and year."""
    warehouse = Warehouse(spark, data_dir)
    return counts.drilling_by_year(warehouse.wells, warehouse.states)


def well_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``well_directory.parquet``: the stored wells with names in the place of ids."""
    path = f"{get_processed_dir(spark, out_dir)}/well_directory.parquet"
    return directory.publish_directory(
        directory.build_well_directory(Warehouse(spark, data_dir)), path
    )


def operator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's wells."""
    warehouse = Warehouse(spark, data_dir)
    return companies.summarize_operator_portfolios(
        warehouse.wells, warehouse.operators, warehouse.statuses
    )


def operator_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operator name variants by company and count each group's wells."""
    warehouse = Warehouse(spark, data_dir)
    return companies.group_operator_name_variants(warehouse.operators, warehouse.wells)


def plugged_well_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the plugged probability for wells without a status and for the holdout set."""
    warehouse = Warehouse(spark, data_dir)
    return models.plugging_probabilities(warehouse.wells, warehouse.statuses)


def infer_missing_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the county for wells without one and for the holdout set."""
    warehouse = Warehouse(spark, data_dir)
    return models.county_predictions(warehouse.wells, warehouse.counties)
