"""Single-linkage clustering of points with a distance threshold.

Points are bucketed into cubes whose diagonal equals the threshold, so the points in a cube share a
cluster without being compared. Two nearby cubes are linked if any pair of their points is within
the threshold. Bounding boxes and one representative point per cube resolve most cube pairs. Points
are compared by brute force only when one cube is sparse; pairs of dense cubes are subdivided and
pruned again.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from wellstead.functions.geo import AXES, chord_distance_m, euclidean_norm
from wellstead.operators.graphs import connected_components, replace_with_component_ids
from wellstead.operators.grid import cube_index, xyz_struct, explode_neighbouring_cubes
from wellstead.operators.joins import lookup_join, semi_join
from wellstead.operators.merge import first_per_key
from wellstead.runtime import checkpoint, checkpoint_with_metrics

MAX_BRUTE_FORCE_POINTS = 32
_SPLITS_PER_AXIS = 4
# Subdivision stops at this size, so an edge within a millimetre of the threshold may be missed.
_SMALLEST_SIDE_M = 0.00025
# Nearby cubes are joined within blocks whose side is this multiple of the distance threshold.
_BLOCK_RATIO = 8


def single_linkage_clusters(points: DataFrame, id_col: str, radius: float) -> DataFrame:
    """Return each row's ``cluster_id`` (the cluster's lowest row id) and ``cluster_size``.

    ``points`` has a Cartesian struct ``point``; ``radius`` is the straight-line distance threshold.
    """
    cube_size = radius / math.sqrt(3)
    points = points.select(col(id_col).alias("id"), "point")
    cubes = checkpoint(_compute_bounding_boxes(points, cube_size))
    edges = reduce(
        DataFrame.unionByName, _generate_edges(points, cubes, cube_size, radius)
    )
    labelled = replace_with_component_ids(
        cubes.select("cube", "size", col("id").alias("cluster_id")),
        "cluster_id",
        connected_components(edges, locality=["block"]),
    )
    sizes = labelled.groupBy("cluster_id").agg(F.sum("size").alias("cluster_size"))
    members = points.select(
        col("id").alias(id_col), cube_index("point", cube_size).alias("cube")
    )
    clusters = lookup_join(labelled, sizes, "cluster_id")
    return lookup_join(members, clusters, "cube").select(
        id_col, "cluster_id", "cluster_size"
    )


def _compute_bounding_boxes(points: DataFrame, cube_size: float) -> DataFrame:
    """Return the first point, point count and bounding box of each non-empty cube."""
    return first_per_key(
        points.select(cube_index("point", cube_size).alias("cube"), "id", "point"),
        ["cube"],
        ["id"],
        count("*").alias("size"),
        xyz_struct(lambda axis: F.min(f"point.{axis}")).alias("low"),
        xyz_struct(lambda axis: F.max(f"point.{axis}")).alias("high"),
    )


def _generate_edges(
    points: DataFrame, cubes: DataFrame, cube_size: float, radius: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of edges ``(a, b, block)`` between the first points of linked cubes."""
    edge_cols = ["a", "b", "block"]
    needs_split = ~col("linked") & (
        least("one.size", "other.size") > MAX_BRUTE_FORCE_POINTS
    )
    pairs = _find_candidate_pairs(cubes, cube_size, radius)
    while True:
        pairs, split_count = checkpoint_with_metrics(
            _prune_pairs(pairs, radius), count_if(needs_split)
        )
        edges = pairs.filter("linked").select(*edge_cols)
        yield edges
        sparse_pairs = pairs.filter(~col("linked") & ~needs_split)
        yield _filter_pairs_by_point_distance(
            sparse_pairs, points, cube_size, radius
        ).select(*edge_cols)
        if not split_count or cube_size <= _SMALLEST_SIDE_M:
            return
        pairs, points = _subdivide_pairs(
            pairs.filter(needs_split).join(edges, edge_cols, "left_anti"),
            points,
            cube_size,
        )
        cube_size /= _SPLITS_PER_AXIS


def _find_candidate_pairs(
    cubes: DataFrame, cube_size: float, radius: float
) -> DataFrame:
    """Return candidate box pairs (``one``, ``other``). The number of cubes per block is bounded."""
    block_size = radius * _BLOCK_RATIO
    boxes = cubes.select("id", struct(*cubes.columns))
    left = explode_neighbouring_cubes(
        boxes.toDF("a", "one"), "one.point", radius + 2 * cube_size, block_size
    )
    right = boxes.toDF("b", "other").withColumn(
        "cube", cube_index("other.point", block_size)
    )
    return left.join(right, "cube").filter("a < b").withColumnRenamed("cube", "block")


def _prune_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Drop pairs whose boxes are too far apart, and flag those whose first points are in range."""
    gap_sql = "greatest(one.low.{0} - other.high.{0}, other.low.{0} - one.high.{0}, 0)"
    nearby_pairs = pairs.filter(
        euclidean_norm(*(expr(gap_sql.format(axis)) for axis in AXES)) <= radius
    )
    return nearby_pairs.withColumns(
        {"linked": chord_distance_m(col("one.point"), col("other.point")) <= radius}
        | {box: struct(f"{box}.size", f"{box}.cube") for box in ("one", "other")}
    )


def _filter_pairs_by_point_distance(
    pairs: DataFrame, points: DataFrame, cube_size: float, radius: float
) -> DataFrame:
    """Keep cube pairs with two points within ``radius``. The sparser cube is joined first."""
    ordered = pairs.withColumns(
        {"few": least("one", "other")["cube"], "many": greatest("one", "other")["cube"]}
    )
    cube_points = points.select(cube_index("point", cube_size), "point")
    return (
        ordered.join(cube_points.toDF("few", "here"), "few")
        .join(cube_points.toDF("many", "there"), "many")
        .filter(chord_distance_m(col("here"), col("there")) <= radius)
    )


def _subdivide_pairs(
    pairs: DataFrame, points: DataFrame, cube_size: float
) -> tuple[DataFrame, DataFrame]:
    """Split each cube pair into subcube pairs, and return them with the points they contain."""
    unresolved_cubes = pairs.select(
        explode(array("one.cube", "other.cube")).alias("cube")
    )
    cube_points = points.withColumn("cube", cube_index("point", cube_size))
    points = checkpoint(
        semi_join(cube_points, unresolved_cubes.distinct(), "cube").drop("cube")
    )
    subcubes = _compute_bounding_boxes(points, cube_size / _SPLITS_PER_AXIS)
    children = subcubes.select(
        cube_index("point", cube_size), struct(*subcubes.columns)
    )
    parent_pairs = pairs.selectExpr(
        "a", "b", "block", "one.cube AS first", "other.cube AS second"
    )
    expanded = parent_pairs.join(children.toDF("first", "one"), "first")
    return (
        expanded.join(children.toDF("second", "other"), "second").drop(
            "first", "second"
        ),
        points,
    )
