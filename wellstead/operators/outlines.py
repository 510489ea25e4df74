"""Regions of adjacent grid cells and their exact boundary polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
)

from wellstead.operators.graphs import (
    connected_components,
    replace_with_component_ids,
    label_cycles,
)
from wellstead.runtime import checkpoint

# Cell corners in counter-clockwise order, as offsets from the south-west corner.
_CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))


def polygonize_regions(
    cells: DataFrame, id_col: str, x_col: str, y_col: str, *aggs: Column
) -> DataFrame:
    """Merge grid cells that share an edge into regions, and trace each region's boundary.

    Returns one row per region: its lowest cell id as ``region_id``, the ``aggs`` computed over its
    cells, and ``rings``, closed lists of ``[x, y]`` vertices. The first ring is the
    counter-clockwise exterior and the others are clockwise holes. Boundaries are traced with joins,
    so only the vertices of the final polygon are collected in a single task.
    """
    cells = checkpoint(cells.withColumn("region_id", col(id_col)))
    corners = [array(col(x_col) + dx, col(y_col) + dy) for dx, dy in _CORNER_OFFSETS]
    cell_edges = array(
        *(array(a, b) for a, b in zip(corners, corners[1:] + corners[:1]))
    )
    edges = checkpoint(
        cells.select(id_col, explode(cell_edges).alias("side"))
        .groupBy(sort_array("side").alias("ends"))
        .agg(
            F.min(id_col).alias("a"),
            F.max(id_col).alias("b"),
            F.min("side").alias("side"),
        )
    )
    regions = connected_components(edges.filter("a != b"), locality=["ends"])
    boundary = edges.filter("a = b").select(col("a").alias("region_id"), "side")
    polygons = _trace_rings(replace_with_component_ids(boundary, "region_id", regions))
    aggregated = (
        replace_with_component_ids(cells, "region_id", regions)
        .groupBy("region_id")
        .agg(*aggs)
    )
    return aggregated.join(polygons, "region_id")


def _trace_rings(boundary: DataFrame) -> DataFrame:
    """Assemble each region's rings from directed unit edges that have the region on their left."""

    def direction(edge_col: str, axis: int) -> Column:
        return col(edge_col)[1][axis] - col(edge_col)[0][axis]

    # Where cells touch only at a corner, turning right prevents a ring from self-intersecting.
    cross_product = direction("side", 0) * direction("next", 1) - direction(
        "side", 1
    ) * direction("next", 0)
    outgoing_edges = boundary.selectExpr(
        "region_id", "side[0] AS corner", "side AS next"
    )
    successors = (
        boundary.withColumn("corner", col("side")[1])
        .join(outgoing_edges, ["region_id", "corner"])
        .groupBy("region_id", "corner", "side")
        .agg(F.min(struct(cross_product.alias("turn"), "next")).alias("step"))
        .select("region_id", "corner", "side", "step.*")
    )
    vertices = sort_array(collect_list(struct("place", "corner"))).corner
    rings = (
        label_cycles(successors, "side", "next")
        .filter("turn != 0")
        .groupBy("region_id", "lowest")
        .agg(array_prepend(vertices, col("lowest")[0]).alias("ring"))
    )
    # The lowest vertex is on the exterior ring, so that ring sorts first.
    sorted_rings = sort_array(collect_list(struct("lowest", "ring"))).ring
    return rings.groupBy("region_id").agg(sorted_rings.alias("rings"))
