"""Per-group k-means, fitted for all groups at once. MLlib would need one fit per group.

The model is a DataFrame with one row per group. ``used`` holds the clusters used to assign points,
and ``found`` holds the clusters recomputed from that assignment. Each cluster has a ``centre`` and
an ``anchor``: its point with the largest assignment margin, which is pinned to it for the next
iteration so that no cluster becomes empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    ln,
    max_by,
    nullifzero,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wellstead.functions.geo import AXES
from wellstead.operators.grid import xyz_struct
from wellstead.operators.joins import lookup_join
from wellstead.runtime import (
    CheckpointFn,
    checkpoint_as_table,
    checkpoint_with_metrics,
    scratch_tables,
)


def kmeans_per_group(
    points: DataFrame,
    group_col: str,
    id_col: str,
    k: int,
    settled_share: float = 0.995,
    max_passes: int = 1000,
) -> DataFrame:
    """Split each group into ``k`` non-empty clusters, or one per distinct ``point`` if fewer.

    Adds ``cluster_no``, numbered from 1 by each cluster's lowest row id, and ``centre``, the
    cluster's centroid. Initial centroids are sampled from all rows, and Lloyd's algorithm runs
    until at least ``settled_share`` of the rows are nearest to their assigned centroid. Raises
    ``RuntimeError`` if it has not converged after ``max_passes`` iterations.
    """
    if k < 1:
        raise ValueError(f"A group needs at least one cluster, not {k}.")
    with scratch_tables(points.sparkSession) as save:
        sites = points.groupBy(group_col, "point")
        sites = save(sites.agg(count("*").alias("weight"), F.min(id_col).alias("id")))
        model = save(
            _run_lloyd_iteration(
                sites, _init_centroids(sites, group_col, k, save), group_col
            )
        )
        for _ in range(max_passes):
            next_model, misassigned_weight, total_weight = checkpoint_with_metrics(
                _run_lloyd_iteration(sites, model, group_col),
                F.sum("strays"),
                F.sum("weight"),
                save=save,
            )
            if misassigned_weight <= (1 - settled_share) * total_weight:
                break
            model = next_model
        else:
            raise RuntimeError(f"k-means has not settled after {max_passes} passes.")
        model = checkpoint_as_table(model)

    assigned = lookup_join(points, model, group_col).withColumn(
        "_cluster", _assign_cluster("used")
    )
    first_id = get("found.first_id", "_cluster")
    return assigned.select(
        *points.columns,
        array_position(sort_array("found.first_id"), first_id)
        .cast("int")
        .alias("cluster_no"),
        get("found.centre", "_cluster").alias("centre"),
    )


def _squared_distances(clusters_col: str) -> Column:
    """Return the squared distance from a point to each centroid."""
    distance_sql = " + ".join(
        f"pow(point.{axis} - cluster.centre.{axis}, 2)" for axis in AXES
    )
    return expr(f"transform({clusters_col}, cluster -> {distance_sql})")


def _assign_cluster(clusters_col: str) -> Column:
    """Return the index of the cluster that a point anchors, or else of its nearest cluster."""
    nearest = array_position(
        _squared_distances(clusters_col), array_min(_squared_distances(clusters_col))
    )
    anchored = nullifzero(array_position(f"{clusters_col}.anchor", col("point")))
    return (coalesce(anchored, nearest) - 1).cast("int")


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in (0, 1) that depends only on the site id and the seed."""
    return (pmod(xxhash64("id", lit(seed)), lit(1 << 52)) + 0.5) / (1 << 52)


def _argmax_point(score: Column) -> Column:
    return xyz_struct(lambda axis: max_by(f"point.{axis}", score))


def _run_lloyd_iteration(
    sites: DataFrame, model: DataFrame, group_col: str
) -> DataFrame:
    """Return the next model. ``strays`` is the weight of points misassigned by the input model."""
    assigned = lookup_join(
        sites, model.select(group_col, "used", "found"), group_col
    ).withColumns(
        {
            "cluster": _assign_cluster("found"),
            "before": _assign_cluster("used"),
            "distances": _squared_distances("found"),
        }
    )
    weight = col("weight")
    sorted_distances = sort_array("distances")
    # A small jitter on the margin breaks ties deterministically, regardless of row order.
    margin = coalesce(get(sorted_distances, 1), lit(9.0)) - get("distances", "cluster")
    clusters = assigned.groupBy(group_col, "cluster").agg(
        xyz_struct(
            lambda axis: F.sum(weight * col(f"point.{axis}")) / F.sum(weight)
        ).alias("mean"),
        _argmax_point(margin * (1 + 1e-6 * _deterministic_uniform(-1))).alias("anchor"),
        F.min("id").alias("first_id"),
        F.sum(weight).alias("weight"),
        F.sum(when(get("distances", "before") > sorted_distances[0], weight)).alias(
            "strays"
        ),
    )
    cluster_struct = struct(
        "cluster", col("mean").alias("centre"), "anchor", "first_id"
    )
    groups = clusters.groupBy(group_col).agg(
        sort_array(collect_list(cluster_struct)).alias("found"),
        F.sum("weight").alias("weight"),
        F.sum("strays").alias("strays"),
    )
    return groups.join(model.select(group_col, col("found").alias("used")), group_col)


def _init_centroids(
    sites: DataFrame, group_col: str, k: int, save: CheckpointFn
) -> DataFrame:
    """Run k-means++ over all sites, sampling each centroid by weight times squared distance."""
    candidates = sites.withColumn("odds", col("weight"))
    centroids = None
    for i in range(k):
        # Taking the minimum exponential variate selects each site in proportion to its rate.
        centroid = _argmax_point(ln(_deterministic_uniform(i)) / col("odds")).alias(
            "centre"
        )
        sampled = save(candidates.filter("odds > 0").groupBy(group_col).agg(centroid))
        centroids = centroids.union(sampled) if centroids else sampled
        clusters = sort_array(
            collect_list(struct("centre", col("centre").alias("anchor")))
        )
        model = centroids.groupBy(group_col).agg(clusters.alias("found"))
        min_sq_dist = array_min(_squared_distances("found"))
        candidates = lookup_join(sites, model, group_col).withColumn(
            "odds", col("weight") * min_sq_dist
        )
    return model.withColumn("used", col("found"))
