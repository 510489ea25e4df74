"""Connected components, chains and cycles, computed in a logarithmic number of iterations."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wellstead.operators.joins import lookup_join
from wellstead.runtime import (
    checkpoint,
    checkpoint_as_table,
    checkpoint_with_count,
    checkpoint_with_metrics,
    rows_per_task,
    scratch_tables,
)


def connected_components(edges: DataFrame, locality: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``: its lowest reachable node.

    Each iteration splits the edges into task-sized partitions and contracts each local component
    to a single node. Edges between the contracted nodes go into the next iteration. If ``locality``
    names columns that sort nearby edges together, the first iteration resolves almost everything.
    """
    edges_per_task = rows_per_task(edges.sparkSession)
    with scratch_tables(edges.sparkSession) as save:
        edges, edge_count = checkpoint_with_count(
            edges.select("a", "b", *locality).distinct()
        )
        label_history = []
        while edge_count > edges_per_task:
            # Partition by the lower endpoint hash, reseeded so that chains shrink every iteration.
            seed = lit(len(label_history))
            min_hash = least(xxhash64("a", seed), xxhash64("b", seed))
            sort_keys = (*locality, min_hash, "a", "b")
            partitioned = edges.repartitionByRange(
                math.ceil(edge_count / edges_per_task), *sort_keys
            )
            labels = checkpoint(_label_within_partitions(partitioned))
            min_labels = checkpoint(
                labels.groupBy("node").agg(F.min("component").alias("component"))
            )
            label_history.append(min_labels)
            label_pairs = lookup_join(
                labels.toDF("node", "a"), min_labels.toDF("node", "b"), "node", "inner"
            )
            contracted_edges = label_pairs.filter("a != b").select("a", "b").distinct()
            edges, edge_count = checkpoint_with_count(contracted_edges, save)
            locality = ()

        # coalesce(1) is safe: the count shows that the remaining edges fit in one task.
        components = checkpoint(
            _label_within_partitions(edges.select("a", "b").coalesce(1))
        )
    for prev_labels in reversed(label_history):
        components = checkpoint(
            replace_with_component_ids(prev_labels, "component", components)
        )
    return components


def replace_with_component_ids(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with component ids. Isolated nodes keep their own id."""
    labelled = lookup_join(df, components.toDF(column, "_component"), column)
    return labelled.withColumn(column, coalesce("_component", column)).drop(
        "_component"
    )


def _label_within_partitions(edges: DataFrame) -> DataFrame:
    """Label each partition's nodes with the lowest node reachable via that partition's edges."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not pairs:
            return
        nodes, endpoints = np.unique(np.concatenate(pairs).ravel(), return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        parent = np.arange(len(nodes))
        # Union-find: attach each edge's higher endpoint to the lower one, then compress paths.
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch([nodes, nodes[parent]], names=["node", "component"])

    return edges.select("a", "b").mapInArrow(
        label_partition, "node bigint, component bigint"
    )


def resolve_successor_chains(edges: DataFrame, node: str, successor: str) -> DataFrame:
    """Add the ``final`` node of each node's successor chain and the number of ``hops`` to it.

    Each node has at most one successor. Both columns are null if the chain enters a cycle. Pointer
    jumping doubles the distance covered in each iteration; if an iteration resolves no new chain,
    only cyclic ones remain.
    """
    non_terminal = edges.select(col(node).alias("final"), lit(False).alias("ended"))
    first_hop = edges.withColumns(
        {"final": col(successor), "hops": lit(1).cast("bigint")}
    )
    paths = lookup_join(first_hop, non_terminal, "final").fillna({"ended": True})
    unresolved_metric = count_if(~col("ended"))
    prev_unresolved_count = None
    with scratch_tables(edges.sparkSession) as save:
        while True:
            paths, unresolved_count = checkpoint_with_metrics(
                paths, unresolved_metric, save=save
            )
            if unresolved_count in (0, prev_unresolved_count):
                break
            prev_unresolved_count = unresolved_count
            jumps = paths.select(node, struct("final", "hops", "ended")).toDF(
                "final", "beyond"
            )
            extended_paths = lookup_join(
                paths.filter(~col("ended")), jumps, "final"
            ).select(
                *edges.columns,
                "beyond.final",
                (col("hops") + col("beyond.hops")).alias("hops"),
                "beyond.ended",
            )
            paths = paths.filter("ended").unionByName(extended_paths)
        result_cols = {
            name: when(col("ended"), col(name)) for name in ("final", "hops")
        }
        return checkpoint_as_table(paths.withColumns(result_cols).drop("ended"))


def label_cycles(edges: DataFrame, node: str, successor: str) -> DataFrame:
    """Add the ``lowest`` node of each node's cycle and ``place``, a sort key starting at that node.

    Every node must have exactly one predecessor. Pointer jumping doubles each node's lookahead in
    each iteration; once no node finds a lower one, all have found their cycle's minimum.
    """
    lookahead, updated = 1, True
    with scratch_tables(edges.sparkSession) as save:
        edges = save(edges)
        paths = edges.selectExpr(
            node, f"{successor} AS horizon", f"{node} AS lowest", "0L AS hops"
        )
        while updated:
            jumps = paths.select(node, struct("horizon", "lowest", "hops"))
            paths = paths.join(jumps.toDF("horizon", "beyond"), "horizon").selectExpr(
                node,
                "beyond.horizon",
                "least(lowest, beyond.lowest) AS lowest",
                f"if(beyond.lowest < lowest, {lookahead} + beyond.hops, hops) AS hops",
            )
            paths, updated = checkpoint_with_metrics(
                paths, count_if(col("hops") >= lookahead), save=save
            )
            lookahead *= 2
        positions = paths.selectExpr(
            node, "lowest", f"pmod(-hops, {lookahead}) AS place"
        )
        return checkpoint_as_table(edges.join(positions, node))
