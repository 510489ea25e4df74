"""The well directory: stored wells denormalized with their lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellstead.operators.joins import lookup_join
from wellstead.sources.exports import export_parquet
from wellstead.sources.warehouse import Warehouse

DIRECTORY_COLUMNS = [
    "well_id",
    "source_well_id",
    "well_name",
    "state_code",
    "county_state_code",
    "county_name",
    "operator_name",
    "status_desc",
    "latitude",
    "longitude",
    "spud_date",
    "last_updated",
]


def counties_with_state_code(
    counties: DataFrame, states: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return each county with its state code."""
    joined = lookup_join(counties, states, "state_id", how)
    return joined.select("county_id", "state_code", "county_name")


def build_well_directory(warehouse: Warehouse) -> DataFrame:
    """Return one denormalized row per well. Null or unmatched foreign keys give null names."""
    states = warehouse.states.select("state_id", "state_code")
    counties = counties_with_state_code(warehouse.counties, states, "left")
    counties = counties.withColumnRenamed("state_code", "county_state_code")
    wells = lookup_join(warehouse.wells, states, "state_id")
    wells = lookup_join(wells, counties, "county_id")
    wells = lookup_join(wells, warehouse.operators, "operator_id")
    return lookup_join(wells, warehouse.statuses, "status_id").select(
        *DIRECTORY_COLUMNS
    )


def publish_directory(directory: DataFrame, path: str) -> DataFrame:
    """Write the directory sorted by state to enable data skipping when filtering on state.

    Partitioning by state would also prune files, but partition sizes would be heavily skewed.
    """
    return export_parquet(directory.orderBy("state_code", "well_id"), path)


def read_directory(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = DIRECTORY_COLUMNS,
    state_code: str | None = None,
) -> DataFrame:
    """Read the given columns of a published directory, optionally filtered to one state."""
    directory = spark.read.parquet(path)
    if state_code is not None:
        directory = directory.filter(col("state_code") == state_code)
    return directory.select(*columns)
