"""Gradient-boosted trees for binary classification, using built-in Spark functions.

Features are small integer bin indices. Spark aggregates the logistic loss gradients over all
examples by tree node, feature and bin; only that bounded-size histogram is collected to the driver
to choose splits. A fitted tree compiles to a SQL CASE expression.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from wellstead.runtime import checkpoint_with_metrics, scratch_tables

N_BINS = 64

# Gradients are summed as fixed-point integers so that splits do not depend on row order.
_FIXED_POINT_SCALE = 1 << 20
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.01


def binned(value: Column) -> Column:
    """Floor ``value`` and clamp it to a bin index in ``[0, N_BINS)``. Null maps to 0."""
    return least(greatest(floor(value), lit(0)), lit(N_BINS - 1)).cast("int")


class Tree(NamedTuple):
    """A decision tree. Node ``n`` has children ``2n`` (feature <= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[int, int]]
    leaves: dict[int, float]

    def as_sql(self, node: int = 1, outcomes: bool = True) -> str:
        """Return SQL mapping ``features`` to a leaf value, or to a leaf id if ``outcomes`` is false."""
        if node not in self.splits:
            return f"{self.leaves[node]:.17e}" if outcomes else str(node)
        feature, threshold = self.splits[node]
        left, right = (
            self.as_sql(child, outcomes) for child in (2 * node, 2 * node + 1)
        )
        return (
            f"CASE WHEN features[{feature}] <= {threshold} THEN {left} ELSE {right} END"
        )


class TreeEnsemble(NamedTuple):
    """An additive model: the base log-odds plus the output of each tree."""

    base: float
    trees: tuple[Tree, ...] = ()

    @property
    def chance(self) -> Column:
        """The predicted probability of the positive class, given the ``features`` column."""
        margin = " + ".join(
            [f"{self.base:.17e}", *(tree.as_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def train_boosted_trees(
    examples: DataFrame, n_trees: int, depth: int, learning_rate: float
) -> TreeEnsemble:
    """Train a model to predict the boolean ``label`` from ``features``, an array of ``binned`` values.

    With no examples, the model predicts a probability of 1/3.
    """
    count_aggs = count("*").alias("n"), count_if("label").alias("yes")
    with scratch_tables(examples.sparkSession) as save:
        grouped = examples.groupBy("features").agg(*count_aggs)
        grouped, n_total, n_positive = checkpoint_with_metrics(
            grouped, F.sum("n"), F.sum("yes"), save=save
        )
        ensemble = TreeEnsemble(math.log((n_positive + 1) / (n_total - n_positive + 2)))
        for _ in range(n_trees if n_total else 0):
            tree = _fit_tree(
                grouped.withColumn("chance", ensemble.chance), depth, learning_rate
            )
            ensemble = TreeEnsemble(ensemble.base, (*ensemble.trees, tree))
    return ensemble


def _fit_tree(examples: DataFrame, depth: int, learning_rate: float) -> Tree:
    """Fit one tree with Newton-step leaf values, making one pass over the examples per level."""
    tree = Tree({}, {})

    def compute_leaf_value(neg_gradient: float, hessian: float) -> float:
        return learning_rate * neg_gradient / (hessian + _L2_REGULARIZATION)

    for level in range(depth):
        candidates = defaultdict(list)
        for (node, feature), bins in _build_histograms(examples, tree, level).items():
            totals = sum(row[1] for row in bins), sum(row[2] for row in bins)
            tree.leaves[node] = compute_leaf_value(*totals)
            candidates[node] += (
                (gain, -feature, *rest)
                for gain, *rest in _candidate_splits(bins, totals)
            )
        best_splits = {
            node: max(splits) for node, splits in candidates.items() if splits
        }
        for node, (_, feature, threshold, left, right) in best_splits.items():
            tree.splits[node] = -feature, threshold
            tree.leaves.update(
                {
                    2 * node: compute_leaf_value(*left),
                    2 * node + 1: compute_leaf_value(*right),
                }
            )
        if not best_splits:
            break
    return tree


def _build_histograms(
    examples: DataFrame, tree: Tree, level: int
) -> dict[tuple, list[tuple]]:
    """Return sorted (bin, negative gradient, Hessian) tuples per node and feature at ``level``."""
    gradients = examples.selectExpr(
        f"{tree.as_sql(outcomes=False)} AS node",
        f"bigint(rint({_FIXED_POINT_SCALE} * (yes - n * chance))) AS slope",
        f"bigint(rint({_FIXED_POINT_SCALE} * chance * (1 - chance) * n)) AS curvature",
        "features",
    ).filter(col("node") >= 1 << level)
    exploded = gradients.select("*", posexplode("features").alias("feature", "value"))
    # Map-side aggregation bounds the input size, so one partition is enough for the final step.
    sums = (
        exploded.groupBy("node", "feature", "value")
        .sum("slope", "curvature")
        .coalesce(1)
    )
    histograms = defaultdict(list)
    for node, feature, value, neg_gradient, hessian in sorted(sums.collect()):
        histograms[node, feature].append(
            (value, neg_gradient / _FIXED_POINT_SCALE, hessian / _FIXED_POINT_SCALE)
        )
    return histograms


def _candidate_splits(
    bins: list[tuple], totals: tuple[float, float]
) -> Iterator[tuple]:
    """Yield (gain, threshold, left sums, right sums) for each split with gain above ``_MIN_GAIN``."""

    def score_node(neg_gradient: float, hessian: float) -> float:
        return neg_gradient * neg_gradient / (hessian + _L2_REGULARIZATION)

    values, neg_gradients, hessians = zip(*bins)
    for value, next_value, *left in zip(
        values, values[1:], accumulate(neg_gradients), accumulate(hessians)
    ):
        right = [totals[0] - left[0], totals[1] - left[1]]
        if (
            gain := score_node(*left) + score_node(*right) - score_node(*totals)
        ) > _MIN_GAIN:
            yield gain, (value + next_value) // 2, left, right
