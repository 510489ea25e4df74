"""Key-based loading: deduplication, insert-only loads and upserts with stable ids.

Deduplication uses aggregation, so hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    octet_length,
    struct,
)

from wellstead.operators.numbering import assign_surrogate_keys, add_row_numbers
from wellstead.runtime import (
    CheckpointFn,
    checkpoint,
    checkpoint_with_metrics,
    max_broadcast_key_bytes,
)
from wellstead.schema import Table

_BYTES_PER_BROADCAST_ROW = 48


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with ``extra_aggs`` over all its rows."""
    return _select_row_per_key(df, keys, order_by, F.min, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), with any ``extra_aggs``."""
    return _select_row_per_key(df, keys, order_by, F.max, extra_aggs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    fields = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if len(fields) == 1:
        # Spark hash-aggregates a plain numeric column, but needs a sort aggregate for a struct.
        return df.groupBy(*keys).agg(
            agg_fn(col(fields[0])).alias(fields[0]), *extra_aggs
        )
    aggregated = df.groupBy(*keys).agg(
        agg_fn(struct(*fields)).alias("_row"), *extra_aggs
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def checkpoint_with_keys(
    batch: DataFrame,
    keys: Sequence[str],
    save: CheckpointFn = checkpoint,
    only_small: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Checkpoint a batch and return it with its distinct keys, for filtering another table.

    Key size is estimated while checkpointing. Small key sets are broadcast, so a small batch needs
    only a scan of a huge table, not a shuffle. Large key sets use a regular join, or are returned
    as None if ``only_small`` is set.
    """
    batch, size_bytes = checkpoint_with_metrics(
        batch, _estimate_broadcast_bytes(keys), save=save
    )
    distinct_keys = batch.select(*keys).distinct()
    if size_bytes <= max_broadcast_key_bytes(batch.sparkSession):
        return batch, broadcast(distinct_keys)
    return batch, None if only_small else distinct_keys


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast limit."""
    size_bytes = df.agg(_estimate_broadcast_bytes(df.columns)).first()[0] or 0
    return size_bytes <= max_broadcast_key_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    return F.sum(octet_length(concat_ws("", *columns)) + _BYTES_PER_BROADCAST_ROW)


def filter_superseding_rows(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    earliest_wins: bool = False,
) -> DataFrame:
    """Return the ``batch`` rows that are new or supersede their ``existing`` row by ``order_by``.

    Keys must be unique on both sides. Adds the replaced row, or null, as the struct ``superseded``.
    """
    previous = existing.select(*keys, struct(*existing.columns).alias("superseded"))
    new_order = struct(*order_by)
    old_order = struct(*(f"superseded.{name}" for name in order_by))
    supersedes = new_order < old_order if earliest_wins else new_order > old_order
    return batch.join(previous, list(keys), "left").filter(
        col("superseded").isNull() | supersedes
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``."""
    return df.join(keys_df, keys_df.columns, "left_semi")


def get_rows_to_insert(
    existing: DataFrame,
    batch: DataFrame,
    table: Table,
    order_by: Sequence[str],
    batch_keys: DataFrame | None = None,
    save: CheckpointFn = checkpoint,
) -> DataFrame:
    """Return the rows to add to an insert-only table: the first row for each new natural key.

    The rows keep all columns of ``batch`` and are assigned ids by ``order_by``. For a large table,
    pass the ``batch_keys`` returned by ``checkpoint_with_keys``.
    """
    keys = list(table.natural_key)
    candidates = (
        existing if batch_keys is None else filter_by_keys(existing, batch_keys)
    )
    new_rows = first_per_key(batch, keys, order_by).join(candidates, keys, "left_anti")
    return assign_surrogate_keys(new_rows, existing, table.id, order_by, save)


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    table: Table,
    order_by: Sequence[str],
    max_id: int | None = None,
    save: CheckpointFn = checkpoint,
) -> tuple[DataFrame, int]:
    """Upsert ``batch``, which must be unique by natural key, into ``existing`` with a single join.

    A batch row overwrites all values for its key, even with nulls, but the id is preserved. New keys
    are assigned ids by ``order_by``; pass the table's ``max_id`` if ``existing`` is only a subset
    of it. Unmatched existing rows are kept. Returns the merged rows and the new maximum id.
    """
    keys = list(table.natural_key)
    value_cols = [name for name in table.columns if name not in (table.id, *keys)]
    incoming = batch.select(
        *keys, struct(*value_cols).alias("_new"), struct(*order_by).alias("_order")
    )
    joined = existing.join(incoming, keys, "full").select(
        *keys,
        table.id,
        coalesce("_new", struct(*value_cols)).alias("_values"),
        "_order",
    )
    is_new = isnull(table.id)
    joined, insert_count, max_existing_id = checkpoint_with_metrics(
        joined, count_if(is_new), F.max(table.id), save=save
    )
    max_id = max_existing_id if max_id is None else max_id
    if insert_count:
        inserts = add_row_numbers(
            joined.filter(is_new),
            [f"_order.{name}" for name in order_by],
            table.id,
            save,
        )
        joined = joined.filter(~is_new).union(
            inserts.withColumn(table.id, col(table.id) + max_id)
        )
    return joined.select(table.id, *keys, "_values.*"), max_id + insert_count
