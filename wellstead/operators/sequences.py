"""Skew-tolerant row numbering, lag and lead within groups.

A window function processes each group in a single task. That is fine for nearly every key, but a
placeholder well number can account for a third of a table. Such hot keys are detected first; their
rows are range-partitioned, windowed separately and combined using one summary row per range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from wellstead.runtime import (
    checkpoint,
    checkpoint_as_table,
    checkpoint_with_count,
    rows_per_task,
)

_SAMPLED_ROWS_PER_HOT_KEY = 100

PositionFn = Callable[
    [DataFrame, Sequence[str], Sequence[str], Sequence[str]], DataFrame
]


def with_sequence_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number the rows within each key. ``order`` must be unique within a key.

    Adds ``position`` (1-based), the key's ``group_size``, and the ``carry`` columns of the adjacent
    rows as the structs ``previous`` and ``next``, which are null at group boundaries.

    ``rows`` is read more than once, so checkpoint it if it is expensive to compute.
    """
    return _apply_with_skew_handling(
        rows,
        keys,
        lambda df, add_positions: add_positions(df, keys, order, carry or order),
    )


def runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``values`` (null-safe).

    Adds ``run_no`` (1-based), ``run_length``, and the ``order`` and ``values`` columns of the
    adjacent runs' first rows as the structs ``previous`` and ``next``.
    """

    def collapse_runs(df: DataFrame, add_positions: PositionFn) -> DataFrame:
        run_starts = (
            add_positions(df, keys, order, values)
            .filter(~col("previous").eqNullSafe(struct(*values)))
            .select(
                *rows.columns,
                col("position").alias("_start"),
                (col("group_size") + 1).alias("_end"),
            )
        )
        return add_positions(
            run_starts, keys, order, [*order, *values, "_start"]
        ).select(
            *rows.columns,
            col("position").alias("run_no"),
            (coalesce("next._start", "_end") - col("_start")).alias("run_length"),
            "previous",
            "next",
        )

    return _apply_with_skew_handling(rows, keys, collapse_runs)


def exact_median_per_key(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return the exact ``median`` of a non-null column and the ``group_size`` for each key.

    Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.
    """
    ranked = with_sequence_position(
        rows.select(*keys, value_col, id_col), keys, [value_col, id_col]
    )
    middle_rows = ranked.filter(F.abs(col("position") * 2 - col("group_size") - 1) <= 1)
    return middle_rows.groupBy(*keys, "group_size").agg(avg(value_col).alias("median"))


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, PositionFn], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to regular and hot keys separately, each with its own position function.

    Hot keys are detected by sampling. This only affects the strategy used, not the result.
    """
    max_rows = rows_per_task(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    sampled = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(struct(*keys).alias("_hot"))
    )
    oversized_groups = sampled.count().filter(col("count") > max_rows * fraction)
    hot_keys, hot_key_count = checkpoint_with_count(
        oversized_groups, save=checkpoint_as_table
    )
    if not hot_key_count:
        return transform(rows, _add_positions_by_window)
    is_hot_key = struct(*keys) == col("_hot")
    regular_result = transform(
        rows.join(hot_keys, is_hot_key, "left_anti"), _add_positions_by_window
    )
    skewed_result = transform(
        rows.join(hot_keys, is_hot_key, "left_semi"), _add_positions_by_range_partition
    )
    return regular_result.unionByName(skewed_result)


def _add_positions_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": row_number().over(ordered_window).cast("bigint"),
            "group_size": count("*").over(unbounded_window),
            "previous": lag(struct(*carry)).over(ordered_window),
            "next": lead(struct(*carry)).over(ordered_window),
        }
    )


def _add_positions_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    partitioned = rows.repartitionByRange(*keys, *order)
    slice_id = struct(struct(*keys).alias("key"), spark_partition_id().alias("number"))
    sliced = checkpoint(partitioned.withColumn("_slice", slice_id))

    # At most one row per partition plus one per hot key, regardless of data size.
    slice_summaries = sliced.groupBy("_slice").agg(
        count("*").alias("size"),
        min_by(struct(*carry), struct(*order)).alias("first"),
        max_by(struct(*carry), struct(*order)).alias("last"),
    )
    key_window = Window.partitionBy("_slice.key")
    ordered_window = key_window.orderBy("_slice.number")
    slice_boundaries = slice_summaries.select(
        "_slice",
        (F.sum("size").over(ordered_window) - col("size")).alias("_rows_before"),
        F.sum("size").over(key_window).alias("_rows_in_all"),
        lag("last").over(ordered_window).alias("_row_before"),
        lead("first").over(ordered_window).alias("_row_after"),
    )
    return (
        _add_positions_by_window(sliced, ["_slice"], order, carry)
        .join(broadcast(slice_boundaries), "_slice")
        .select(
            *rows.columns,
            (col("position") + col("_rows_before")).alias("position"),
            col("_rows_in_all").alias("group_size"),
            coalesce("previous", "_row_before").alias("previous"),
            coalesce("next", "_row_after").alias("next"),
        )
    )
