"""Clique detection within clusters of near-duplicate token sets, without pairwise comparisons.

Let the core ``C`` be any token set. If two sets lack ``m1`` and ``m2`` of its tokens and have
``e1`` and ``e2`` extra tokens, they share at least ``|C| - m1 - m2`` of at most ``|C| + e1 + e2``
tokens. So all sets with ``m + t * e <= (1 - t) * |C| / 2`` have a pairwise Jaccard similarity of at
least ``t``. The choice of core affects only how many sets pass this test, not its correctness.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellstead.llm.arrays import segment_sums
from wellstead.llm.corpus import MaterializedTable
from wellstead.llm.shingle_sets import unpack_binary_column
from wellstead.operators.joins import lookup_join
from wellstead.runtime import CheckpointFn


def find_clique_members(
    nodes: DataFrame, threshold: Fraction, save: CheckpointFn
) -> DataFrame:
    """Return ``node``, ``crowd`` and ``copies`` for the nodes close to their cluster's core.

    Each cluster (``crowd``) must already be randomly partitioned into buckets (``bundle``) of
    bounded size. Its core is the set of ``tokens`` found in a majority of one bucket's nodes.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def filter_near_core(bundle: pa.Table, cores: pa.Table) -> pa.Table:
        tokens, offsets = unpack_binary_column(bundle["tokens"], np.int64)
        core, _ = unpack_binary_column(cores["core"], np.int64)
        n_shared = segment_sums(np.isin(tokens, core), offsets)
        n_missing = len(core) - n_shared
        n_extra = np.asarray(bundle["size"]) - n_shared
        is_near = 2 * (denominator * n_missing + numerator * n_extra) <= (
            denominator - numerator
        ) * len(core)
        return bundle.select(["node", "crowd", "copies"]).filter(is_near)

    buckets = save(nodes.select("crowd", "bundle").distinct())
    first_buckets = (
        buckets.groupBy("crowd").agg(F.min("bundle").alias("bundle")).select("bundle")
    )
    sampled_nodes = MaterializedTable.store(first_buckets, save=save).onto(
        nodes, "left_semi", "bundle"
    )
    cores = sampled_nodes.groupBy("crowd").applyInArrow(
        _compute_majority_core, "crowd bigint, core binary"
    )
    cores = lookup_join(buckets, cores, "crowd", "inner").select("bundle", "core")
    cogrouped = nodes.groupBy("bundle").cogroup(cores.groupBy("bundle"))
    return save(
        cogrouped.applyInArrow(
            filter_near_core, "node bigint, crowd bigint, copies bigint"
        )
    )


def _compute_majority_core(bundle: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        unpack_binary_column(bundle["tokens"], np.int64)[0], return_counts=True
    )
    core = tokens[2 * counts > len(bundle)].tobytes()
    return pa.table(
        {"crowd": bundle["crowd"][:1], "core": pa.array([core], pa.binary())}
    )
