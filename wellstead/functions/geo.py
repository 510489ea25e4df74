"""Geospatial helpers for rows with ``latitude`` and ``longitude`` columns in degrees.

Spatial searches use Cartesian points, which have no discontinuity at the poles or the antimeridian.
"""

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    col,
    cos,
    degrees,
    floor,
    hypot,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from wellstead.schema import COORDINATE_RANGE_CHECKS

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def _coordinates_in_range() -> Column:
    return reduce(
        and_, (F.abs(rule.column) <= rule.high for rule in COORDINATE_RANGE_CHECKS)
    )


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are non-null and in range. Never null."""
    return coalesce(_coordinates_in_range(), lit(False))


def has_out_of_range_coordinate() -> Column:
    """Return whether either coordinate is non-null and out of range. Never null."""
    return coalesce(~_coordinates_in_range(), lit(False))


def has_coordinates() -> Column:
    """Return whether both coordinates are non-null."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def has_non_placeholder_coordinates() -> Column:
    """Return whether both coordinates are non-null and are not the placeholder (0, 0)."""
    return has_coordinates() & ((col("latitude") != 0) | (col("longitude") != 0))


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates to a struct of ``x``, ``y`` and ``z`` in metres from the Earth's centre.

    Equivalent coordinates map to the same point: longitude 180 and -180, or any longitude at a pole.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(when(col(longitude) == -180, 180.0).otherwise(col(longitude)))
    xy_radius = when(F.abs(latitude) == 90, 0.0).otherwise(
        cos(lat_rad) * EARTH_RADIUS_M
    )
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def cartesian_to_latitude(point: Column) -> Column:
    """Return the geocentric latitude of a Cartesian point, in degrees."""
    return degrees(atan2(point["z"], hypot(point["x"], point["y"])))


def cartesian_to_longitude(point: Column) -> Column:
    """Return the longitude of a Cartesian point, in degrees."""
    return degrees(atan2(point["y"], point["x"]))


def euclidean_norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, (component * component for component in components)))


def chord_distance_m(a: Column, b: Column) -> Column:
    """Return the straight-line distance in metres between two Cartesian points."""
    return euclidean_norm(*(a[axis] - b[axis] for axis in AXES))


def chord_to_arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(when(chord > diameter, 1.0).otherwise(chord / diameter)) * diameter


def haversine_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres between two positions given in degrees."""

    def haversine(a: str, b: str) -> Column:
        return F.pow(sin(radians(col(a) - col(b)) / 2), 2)

    lon_term = cos(radians(lat_a)) * cos(radians(lat_b)) * haversine(lon_a, lon_b)
    return chord_to_arc_m(sqrt(haversine(lat_a, lat_b) + lon_term) * 2 * EARTH_RADIUS_M)


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    if not 0 < arc_m <= math.pi * EARTH_RADIUS_M:
        raise ValueError(f"{arc_m} m is no distance between two places on the globe.")
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(arc_m / diameter)


def grid_cell_columns(cells_per_degree: Column | float) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` indices on a regular latitude/longitude grid."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("lon_cell"),
    ]


def geometry(geometry_type: str, coordinates: Column) -> Column:
    """Build a GeoJSON geometry struct. Positions are in longitude, latitude order."""
    return struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
