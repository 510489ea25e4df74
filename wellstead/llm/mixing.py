"""Sample a corpus to hierarchical target weights using only built-in Spark functions.

Each node splits its token budget among its children by weight. A child's shortfall is redistributed
to its siblings, and to other branches only once all siblings are exhausted. Each leaf then samples
its documents epoch by epoch, in a seeded order per epoch, until its token budget is met exactly.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wellstead.llm.corpus import (
    WORD_PATTERN,
    MaterializedTable,
    pack_row_struct,
    row_key,
)
from wellstead.operators.joins import lookup_join
from wellstead.runtime import checkpoint_with_metrics, scratch_tables

# Weights are scaled to integers, with the largest at this value, so budget arithmetic is exact.
_WEIGHT_SCALE = 10**9
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


class MixtureLevel(NamedTuple):
    """One level of the hierarchy: the ``node`` column to group by and the sibling weights.

    Nodes missing from ``weights``, including the null node, use the ``default`` weight.
    """

    name: str
    node: Column | str
    weights: Mapping[str, float] = {}
    default: float = 1.0

    def weight(self, node: Column) -> Column:
        values = [self.default, *self.weights.values()]
        if min(values) < 0:
            raise ValueError(f"The weights of {self.name} must not be negative.")
        scale = _WEIGHT_SCALE / (max(values) or 1)
        weight = when(lit(False), 0)
        for name, value in self.weights.items():
            weight = weight.when(node == name, round(value * scale))
        return weight.otherwise(round(self.default * scale)).cast(_EXACT_DECIMAL_TYPE)


class Mixture(NamedTuple):
    """The sampled documents, and each leaf's ``path``, available tokens (``supply``) and ``budget``."""

    draws: DataFrame
    budgets: DataFrame


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | str | None = None,
) -> Mixture:
    """Sample ``total_tokens`` tokens (default: the total in ``docs``) in at most ``max_epochs``.

    Each sample has the document as the struct ``row``, its leaf's ``path``, a zero-based ``epoch``,
    ``place`` (the sort key within the epoch), ``n_tokens`` and ``n_taken``. ``n_taken`` is less than
    ``n_tokens`` only at a leaf's budget cutoff, and sums to exactly the requested total, or to all
    available tokens if there are fewer.

    ``tokens`` is the per-document token count and defaults to the word count. Documents without
    tokens and zero-weight nodes are never sampled, and null is treated as a regular node. Rows with
    the same id and text share a sort key; at a cutoff, each takes an equal part, rounded down.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, an epoch and a total that is not negative."
        )
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    path = array(*(_to_column(level.node).cast("string") for level in levels))
    n_tokens = _to_column(tokens).cast("bigint").alias("n_tokens")
    rows = pack_row_struct(docs, row_key(), path.alias("path"), n_tokens)

    def sort_key(epoch_column: str) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(seed), col(epoch_column).cast("int"), "row_key"), 1
        )

    with scratch_tables(docs.sparkSession) as save:
        token_counts = save(rows.drop("row")).filter("n_tokens > 0")
        leaves = token_counts.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        )
        leaves, available_tokens = checkpoint_with_metrics(
            leaves, F.sum("supply"), save=save
        )
        total_budget = available_tokens if total_tokens is None else total_tokens
        budgets = leaves.join(
            _budgets(leaves, levels, total_budget, max_epochs), "path", "left"
        )
        budgets = budgets.fillna({"budget": 0}).selectExpr(
            "*",
            "CAST(budget DIV supply AS int) AS last_epoch",
            "budget % supply AS remainder",
        )
        path_bytes = octet_length(concat_ws("", "path"))
        budgets = MaterializedTable.store(budgets, path_bytes, save)
        last_epoch = budgets.onto(token_counts, "inner", "path").withColumn(
            "place", sort_key("last_epoch")
        )
        plan = MaterializedTable.store(
            budgets.rows.join(_compute_cutoffs(last_epoch), "path", "left"), path_bytes
        )

    # Compare each sort key with the leaf's cutoff to avoid shuffling or sorting the documents.
    epochs = plan.onto(rows, "inner", "path").withColumn(
        "epoch", explode(sequence(lit(0), "last_epoch"))
    )
    prorated_tokens = (
        f"CAST(n_tokens AS {_EXACT_DECIMAL_TYPE}) * cut_taken DIV cut_tokens"
    )
    samples = (
        epochs.withColumn("place", sort_key("epoch"))
        .filter("epoch < last_epoch OR place <= cut")
        .withColumn(
            "n_taken",
            expr(
                f"IF(epoch = last_epoch AND place = cut, {prorated_tokens}, n_tokens)"
            ),
        )
        .filter("n_taken > 0")
    )
    path_struct = struct(
        *(col("path")[depth].alias(level.name) for depth, level in enumerate(levels))
    )
    return Mixture(
        samples.select(
            "row", path_struct.alias("path"), "epoch", "place", "n_tokens", "n_taken"
        ),
        plan.rows.select(path_struct.alias("path"), "supply", "budget"),
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_budget: int,
    max_epochs: int,
) -> DataFrame:
    """Allocate a ``budget`` to each ``path`` with nonzero weight, top-down by level."""
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    eligible_leaves = leaves.filter(least(*weights, lit(1)) > 0)
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets is None:
            nodes = nodes.withColumn("shared", lit(total_budget))
        else:
            nodes = lookup_join(
                nodes, budgets.toDF("parent", "shared"), "parent", "inner"
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: siblings saturate in order of capacity/weight."""
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(
        col("capacity") / col("weight").cast("double"), "path"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capacity = col("capacity")
    weight = col("weight")
    parent_budget = col("shared")

    remaining_budget = parent_budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "is_dry", capacity * remaining_weight <= weight * remaining_budget
    )
    unsaturated_weight = when(~col("is_dry"), weight)
    nodes = nodes.withColumns(
        {
            "pool": parent_budget
            - F.sum(when(col("is_dry"), capacity).otherwise(0)).over(sibling_window),
            "reached": F.sum(unsaturated_weight).over(running_window),
            "whole": F.sum(unsaturated_weight).over(sibling_window),
        }
    )
    # Round the running total instead of each share so that no tokens are lost to rounding.
    share_expr = "pool * reached DIV whole - pool * (reached - weight) DIV whole"
    return nodes.selectExpr("path", f"IF(is_dry, capacity, {share_expr}) AS budget")


def _compute_cutoffs(last_epoch: DataFrame) -> DataFrame:
    """Find the sort key where each leaf's ``remainder`` runs out, and the tokens available and taken.

    Each leaf's sort keys are split into about sqrt(n_docs) range buckets (``stretch``). Cumulative
    bucket totals identify the one containing the cutoff, so only its documents need to be sorted.
    """
    bucket_width = expr(f"{(1 << 63) - 1} DIV ceil(sqrt(n_docs))")
    docs = last_epoch.filter("remainder > 0").withColumn("width", bucket_width)
    docs = docs.withColumn("stretch", expr("place DIV width"))

    def find_cutoff(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("path", "remainder", order_column).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("path").orderBy(order_column)
        )
        totals = totals.withColumn(
            "remainder", col("remainder") - running_total + col("n_tokens")
        )
        return totals.filter("remainder BETWEEN 1 AND n_tokens")

    cutoff_bucket = find_cutoff(docs, "stretch").drop("n_tokens")
    bucket_docs = lookup_join(
        docs.drop("remainder"), cutoff_bucket, ["path", "stretch"], "inner"
    )
    return find_cutoff(bucket_docs, "place").selectExpr(
        "path", "place AS cut", "n_tokens AS cut_tokens", "remainder AS cut_taken"
    )
