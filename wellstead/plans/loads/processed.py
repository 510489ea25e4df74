"""Processed files that an ETL run exports for consumers outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc

from wellstead.functions.geo import geometry, has_valid_coordinates
from wellstead.functions.text import is_non_empty
from wellstead.operators.joins import semi_join
from wellstead.sources.exports import export_csv
from wellstead.sources.geojson import export_geojson

PRODUCTION_SNAPSHOT = "production_monthly.parquet"
WELL_SNAPSHOT = "wells.parquet"
COUNTY_REPORT = "wells_by_county.csv"
WELL_MAP = "wells.geojson"


def build_county_report(records: DataFrame, states: DataFrame) -> DataFrame:
    """Count the records with a known state, a well number and valid coordinates per county name.

    Wells are not deduplicated. Results are sorted by count in descending order.
    """
    valid_records = records.filter(col("coord_valid") & is_non_empty("source_well_id"))
    state_county_counts = valid_records.groupBy("state_code", "county_name").agg(
        count("county_name").alias("n")
    )
    known_state_counts = semi_join(
        state_county_counts.filter("n > 0"), states, "state_code"
    )
    county_counts = known_state_counts.groupBy("county_name").agg(
        F.sum("n").alias("well_count")
    )
    return county_counts.orderBy(desc("well_count"), "county_name")


def export_county_report(
    records: DataFrame, states: DataFrame, export_dir: str
) -> DataFrame:
    """Write the county report to CSV and read it back."""
    report = export_csv(
        build_county_report(records, states), f"{export_dir}/{COUNTY_REPORT}"
    )
    # County names in the report are never null, so an empty CSV cell is an empty string.
    return report.fillna({"county_name": ""})


def export_well_map(snapshot: DataFrame, export_dir: str) -> DataFrame:
    """Write the snapshot rows with valid coordinates as GeoJSON points and read them back."""
    return export_geojson(
        snapshot.filter(has_valid_coordinates()),
        f"{export_dir}/{WELL_MAP}",
        geometry("Point", array("longitude", "latitude")),
        snapshot.columns,
    )
