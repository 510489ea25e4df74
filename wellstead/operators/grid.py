"""Cubic grids over Cartesian points, used to turn distance joins into equi-joins."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from wellstead.functions.geo import AXES
from wellstead.operators.joins import lookup_join
from wellstead.runtime import checkpoint

# Side lengths of the nested cubes, as multiples of the search radius.
_NESTED_CUBE_SIDE_RATIOS = (2, 1 / 4, 1 / 32)


def xyz_struct(axis_fn: Callable[[str], Column]) -> Column:
    """Build a struct with ``axis_fn(axis)`` for each of ``x``, ``y`` and ``z``."""
    return struct(*(axis_fn(axis).alias(axis) for axis in AXES))


def cube_index(point_col: str, cube_size: Column | float) -> Column:
    """Return the grid index of the cube that contains a point."""
    return xyz_struct(lambda axis: floor(col(f"{point_col}.{axis}") / cube_size))


def explode_neighbouring_cubes(
    df: DataFrame, point_col: str, radius: Column | float, cube_size: Column | float
) -> DataFrame:
    """Explode each row into one row per ``cube`` within ``radius`` of its point on all axes."""
    columns = df.columns
    for axis in AXES:
        centre = col(f"{point_col}.{axis}")
        indices = sequence(
            floor((centre - radius) / cube_size), floor((centre + radius) / cube_size)
        )
        df = df.withColumn(f"_{axis}", explode(indices))
    return df.select(*columns, xyz_struct(lambda axis: col(f"_{axis}")).alias("cube"))


def hierarchical_cell_keys(point_col: str, radius: float) -> list[Column]:
    """Return a point's hashed cell keys from coarse to fine: nested cubes, then the point itself."""
    cubes = [
        cube_index(point_col, radius * ratio) for ratio in _NESTED_CUBE_SIDE_RATIOS
    ]
    return [
        xxhash64(lit(depth), cell)
        for depth, cell in enumerate([*cubes, col(point_col)])
    ]


def find_covering_cells(
    origins: DataFrame, targets: DataFrame, point_col: str, radius: float
) -> DataFrame:
    """For each distinct origin, return cells (``place``) covering exactly the targets in ``radius``.

    A cube whose targets are all in range is returned as one cell, however many it contains. Only
    cubes that cross the search boundary are subdivided. See ``hierarchical_cell_keys`` for a
    target's cell keys.
    """
    target_points = checkpoint(targets.select(point_col).dropna().distinct())
    origins = origins.select(point_col).dropna().distinct()
    nearby_cubes = explode_neighbouring_cubes(
        origins, point_col, radius, radius * _NESTED_CUBE_SIDE_RATIOS[0]
    )
    frontier = nearby_cubes.select(point_col, xxhash64(lit(0), "cube").alias("parent"))

    def squared_distance(gap_fn: Callable[[Column, Column], Column]) -> Column:
        """Compute a squared distance to a box from the point's offsets below and above its bounds."""
        low = col("low")
        high = col("high")
        point = col(point_col)
        return sum(
            gap_fn(low[axis] - point[axis], point[axis] - high[axis]) ** 2
            for axis in AXES
        )

    intersects = (
        sqrt(squared_distance(lambda below, above: greatest(below, above, lit(0))))
        <= radius
    )
    is_inside = sqrt(squared_distance(least)) <= radius
    cell_keys = hierarchical_cell_keys(point_col, radius)
    covering_cells = []
    for parent_key, cell_key in zip([cell_keys[0], *cell_keys], cell_keys):
        boxes = target_points.groupBy(
            parent_key.alias("parent"), cell_key.alias("place")
        ).agg(
            xyz_struct(lambda axis: F.min(f"{point_col}.{axis}")).alias("low"),
            xyz_struct(lambda axis: F.max(f"{point_col}.{axis}")).alias("high"),
        )
        candidates = checkpoint(
            lookup_join(frontier, boxes, "parent", "inner").filter(intersects)
        )
        covering_cells.append(candidates.filter(is_inside).select(point_col, "place"))
        frontier = candidates.filter(~is_inside).select(
            point_col, col("place").alias("parent")
        )
    return reduce(DataFrame.union, covering_cells)
