"""Aggregate and sample wells for maps: grid cell counts, weighted samples and field polygons."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    explode,
    least,
    lit,
    radians,
    row_number,
    transform,
    xxhash64,
)

from wellstead.functions.geo import (
    EARTH_RADIUS_M,
    has_non_placeholder_coordinates,
    has_coordinates,
    grid_cell_columns,
)
from wellstead.operators.outlines import polygonize_regions

_CELL_KEY = ["lat_cell", "lon_cell"]
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_M / 1000)


def build_density_grid(
    wells: DataFrame, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Return the well count, operator count and mean position per zoom level and occupied cell."""
    wells_by_zoom = wells.filter(has_coordinates()).withColumn(
        "cells_per_degree", explode(lit(list(cells_per_degree)))
    )
    return wells_by_zoom.groupBy(
        "cells_per_degree", *grid_cell_columns(col("cells_per_degree"))
    ).agg(
        count("*").alias("well_count"),
        count_distinct("operator_id").alias("operator_count"),
        avg("latitude").alias("mean_latitude"),
        avg("longitude").alias("mean_longitude"),
    )


def sample_wells_per_cell(
    wells: DataFrame, per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_cell`` wells per one-degree cell, with weights that sum to its well count.

    Wells are ranked by a hash of their id, so the sample is deterministic across runs and retries.
    """
    located = wells.filter(has_coordinates()).select(
        "well_id", *grid_cell_columns(1), "latitude", "longitude"
    )
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy(
        xxhash64("well_id", lit(seed)), "well_id"
    )
    ranked = located.withColumn("draw", row_number().over(cell_window))
    weight = count("*") / least(count("*"), lit(per_cell))
    weights = located.groupBy(*_CELL_KEY).agg(weight.alias("weight"))
    sample = ranked.filter(col("draw") <= per_cell).join(weights, _CELL_KEY)
    return sample.select(*located.columns, "weight")


def detect_well_fields(
    wells: DataFrame,
    cells_per_degree: int = 32,
    min_cell_wells: int = 3,
    min_field_wells: int = 10,
) -> DataFrame:
    """Group adjacent dense grid cells into fields and return each field's polygon as ``rings``.

    Polygons follow cell boundaries, including concavities and holes, in (longitude, latitude)
    order. A field's id is its lowest well id. Following the GeoJSON specification, a field that
    crosses the antimeridian is split there, and the parts count as two fields.
    """
    dense_cells = (
        wells.filter(has_non_placeholder_coordinates())
        .select("well_id", *grid_cell_columns(cells_per_degree))
        .groupBy(
            least("lat_cell", lit(90 * cells_per_degree - 1)).alias("lat_cell"),
            least("lon_cell", lit(180 * cells_per_degree - 1)).alias("lon_cell"),
        )
        .agg(F.min("well_id").alias("well_id"), count("*").alias("wells"))
        .filter(col("wells") >= min_cell_wells)
    )
    centre_lat_rad = radians((col("lat_cell") + 0.5) / cells_per_degree)
    cell_area = cos(centre_lat_rad) * (_KM_PER_DEGREE / cells_per_degree) ** 2
    fields = polygonize_regions(
        dense_cells,
        "well_id",
        "lon_cell",
        "lat_cell",
        F.sum("wells").alias("well_count"),
        F.sum(cell_area).alias("area_km2"),
    )
    rings_in_degrees = transform(
        "rings",
        lambda ring: transform(
            ring,
            lambda vertex: transform(
                vertex, lambda grid_coord: grid_coord / cells_per_degree
            ),
        ),
    )
    return fields.filter(col("well_count") >= min_field_wells).select(
        col("region_id").alias("field_id"),
        "well_count",
        "area_km2",
        rings_in_degrees.alias("rings"),
    )
