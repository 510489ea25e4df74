"""Entry points for the geospatial analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from wellstead.functions.geo import geometry
from wellstead.plans.maps import density, distances
from wellstead.sources.exports import get_processed_dir
from wellstead.sources.geojson import export_geojson
from wellstead.sources.warehouse import Warehouse


def well_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wells per grid cell at three zoom levels."""
    return density.build_density_grid(Warehouse(spark, data_dir).wells)


def map_preview_sample(
    spark: SparkSession, data_dir: str, per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of wells that covers every occupied grid cell."""
    return density.sample_wells_per_cell(
        Warehouse(spark, data_dir).wells, per_cell, seed
    )


def field_outlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cells_per_degree: int = 32,
    min_cell_wells: int = 3,
    min_field_wells: int = 10,
) -> DataFrame:
    """Write ``fields.geojson`` with one polygon per dense field of wells."""
    wells = Warehouse(spark, data_dir).wells
    features = export_geojson(
        density.detect_well_fields(
            wells, cells_per_degree, min_cell_wells, min_field_wells
        ),
        f"{get_processed_dir(spark, out_dir)}/fields.geojson",
        geometry("Polygon", col("rings")),
        ["field_id", "well_count", "area_km2"],
    )
    return features.select("properties.*", to_json("geometry").alias("geometry"))


def misplaced_wells(
    spark: SparkSession, data_dir: str, limit_km: float = 200.0
) -> DataFrame:
    """Return wells whose coordinates are in range but far from the other wells in their county."""
    outliers = distances.find_county_outliers(
        Warehouse(spark, data_dir).wells, limit_km
    )
    return outliers.drop("latitude", "longitude")


def suggest_coordinate_fixes(
    spark: SparkSession, data_dir: str, limit_km: float = 200.0
) -> DataFrame:
    """Suggest corrected coordinates for outliers explained by a sign error or swapped axes."""
    outliers = distances.find_county_outliers(
        Warehouse(spark, data_dir).wells, limit_km
    )
    return distances.detect_coordinate_typos(outliers, limit_km)


def nearest_well_spacing(
    spark: SparkSession, data_dir: str, within_m: float = 1000.0
) -> DataFrame:
    """Return the distance from each well to its nearest neighbour."""
    return distances.compute_well_spacing(Warehouse(spark, data_dir).wells, within_m)


def well_pad_clusters(
    spark: SparkSession, data_dir: str, link_m: float = 50.0
) -> DataFrame:
    """Group nearby wells into pads (surface sites) using single-linkage clustering."""
    return distances.cluster_well_pads(Warehouse(spark, data_dir).wells, link_m)


def well_service_areas(
    spark: SparkSession, data_dir: str, areas_per_state: int = 5
) -> DataFrame:
    """Cluster each state's wells into compact service areas for inspections and regional maps."""
    return distances.assign_service_areas(
        Warehouse(spark, data_dir).wells, areas_per_state
    )
