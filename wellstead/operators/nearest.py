"""Exact nearest-neighbour search that stays near-linear regardless of point density.

A single grid would compare all pairs in a dense cube. Instead, each point first gets an upper bound
on its search radius from its neighbours on a Z-order curve, then searches a grid whose cube size
matches that bound. A point with a large bound has no close neighbours, so few such points share a
cube.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    conv,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    pmod,
    shiftright,
    when,
)

from wellstead.functions.geo import AXES, chord_distance_m
from wellstead.operators.grid import cube_index, explode_neighbouring_cubes
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import first_per_key
from wellstead.operators.sequences import with_sequence_position
from wellstead.runtime import checkpoint, checkpoint_with_metrics

# Points in the same cube of this size, about a micrometre, are treated as one site.
_SITE_RESOLUTION_M = 2.0**-20
_Z_ORDER_BITS = 16
# The cube size shrinks by this factor at each level of the search grid.
_GRID_RATIO = 8.0


def nearest_neighbours(points: DataFrame, id_col: str, radius: float) -> DataFrame:
    """Return each row's nearest neighbour (``nearest_id``) and its straight-line ``distance``.

    ``points`` has a Cartesian struct ``point``. Both results are null if no other point lies
    within ``radius``.
    """
    points = points.select(
        id_col, "point", cube_index("point", _SITE_RESOLUTION_M).alias("site")
    )
    sites = checkpoint(
        first_per_key(
            points.withColumnRenamed(id_col, "id"),
            ["site"],
            ["id"],
            F.max("id").alias("last_id"),
        )
    )
    neighbours = sites.join(
        _find_nearest_sites(_with_search_bounds(sites, radius), radius), "id", "left"
    )
    joined = lookup_join(
        points.select(id_col, "site"),
        neighbours.withColumnRenamed("id", "first_id"),
        "site",
    )
    is_colocated = col("first_id") != col("last_id")
    colocated_id = coalesce(nullif("first_id", id_col), "last_id")
    return joined.select(
        id_col,
        when(is_colocated, colocated_id)
        .otherwise(col("nearest_id"))
        .alias("nearest_id"),
        when(is_colocated, 0.0).otherwise(col("distance")).alias("distance"),
    )


def _z_order(bit_offset: int) -> Column:
    """Interleave a range of bits, starting at ``bit_offset``, from a site's three coordinates."""
    code = lit(0)
    for axis in AXES:
        bits = pmod(shiftright(f"site.{axis}", bit_offset), 1 << _Z_ORDER_BITS)
        # Parsing binary digits as octal spaces them three bits apart.
        code = code * 2 + conv(F.bin(bits), 8, 10).cast("bigint")
    return code


def _with_search_bounds(sites: DataFrame, radius: float) -> DataFrame:
    """Add ``bound``: the distance to the nearer Z-order neighbour, capped at ``radius``."""
    curve = sites.select(
        "id",
        "point",
        cube_index("point", _SITE_RESOLUTION_M * (1 << 2 * _Z_ORDER_BITS)).alias(
            "block"
        ),
        _z_order(_Z_ORDER_BITS).alias("coarse"),
        _z_order(0).alias("fine"),
    )
    sequenced = with_sequence_position(curve, ["block"], ["coarse", "fine"], ["point"])
    distances = (
        chord_distance_m(col("point"), col(f"{side}.point"))
        for side in ("previous", "next")
    )
    return sequenced.select(
        "id", "point", least(*distances, lit(radius)).alias("bound")
    )


def _find_nearest_sites(sites: DataFrame, radius: float) -> DataFrame:
    """Return the nearest neighbour of each site that has one within its search bound."""
    level = floor(log(_GRID_RATIO, radius / greatest("bound", lit(_SITE_RESOLUTION_M))))
    sites, level_mask = checkpoint_with_metrics(
        sites.withColumn("level", level.cast("int")),
        bit_or(expr("shiftleft(1L, level)")),
    )
    levels = [level for level in range(64) if level_mask >> level & 1] or [0]
    cube_size = 2 * radius / F.pow(_GRID_RATIO, "level")

    queries = explode_neighbouring_cubes(
        sites, "point", col("bound") + _SITE_RESOLUTION_M, cube_size
    )
    candidates = sites.select(
        col("id").alias("nearest_id"),
        col("point").alias("other"),
        explode(lit(levels)).alias("level"),
    ).withColumn("cube", cube_index("other", cube_size))
    matches = (
        queries.join(candidates, ["level", "cube"])
        .withColumn("distance", chord_distance_m(col("point"), col("other")))
        .filter("distance <= bound AND nearest_id != id")
    )
    return first_per_key(
        matches.select("id", "distance", "nearest_id"), ["id"], ["distance"]
    )
