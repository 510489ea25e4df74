"""Consecutive row numbers and surrogate keys without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from wellstead.runtime import (
    CheckpointFn,
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
)

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above.
_PARTITION_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    save: CheckpointFn = checkpoint,
) -> DataFrame:
    """Add row numbers 1 to n as ``output_col``, sorted by ``order_by``, which must be unique.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of those
    before it. Range bounds are sampled, so the sorted rows are checkpointed: a retried task could
    otherwise receive different rows from the ones that were counted.
    """
    indexed = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    indexed, max_id = checkpoint_with_metrics(indexed, F.max(output_col), save=save)
    if max_id >> _PARTITION_OFFSET_BITS == 0:
        return indexed.withColumn(output_col, col(output_col) + 1)
    partition_id = shiftright(output_col, _PARTITION_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    offsets = ",".join(
        str(start - (p << _PARTITION_OFFSET_BITS)) for p, start in enumerate(starts)
    )
    offset = split(lit(offsets), ",").cast("array<bigint>")[partition_id]
    return indexed.withColumn(output_col, col(output_col) + offset)


def assign_surrogate_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    save: CheckpointFn = checkpoint,
) -> DataFrame:
    """Assign consecutive ids to ``new_rows`` by ``order_by``, after the max existing id or from 1."""
    numbered, max_id = run_concurrently(
        existing.sparkSession,
        lambda: add_row_numbers(new_rows, order_by, id_col, save),
        lambda: existing.agg(F.max(id_col)).first()[0],
    )
    return numbered.withColumn(id_col, col(id_col) + (max_id or 0))
