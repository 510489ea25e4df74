"""Helpers for keying and sampling documents and joining results back to the source rows."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from wellstead.operators.joins import lookup_join
from wellstead.runtime import (
    CheckpointFn,
    checkpoint_as_table,
    checkpoint_with_metrics,
    max_broadcast_key_bytes,
)

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

_BYTES_PER_BROADCAST_ROW = 128

# Keep Arrow batches small: several off-heap copies of each are held during transfer to Python.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "2m"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc_id`` and ``text`` columns.

    Also sets a small Arrow batch size on the session, unless one is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_SETTING, conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES))
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def row_key() -> Column:
    """Return a 16-byte hash key that identifies a row by its ``doc_id`` and ``text``. Never null."""
    composite_key = concat_ws(":", col("doc_id"), xxhash64(col("text").cast("string")))
    return unhex(md5(composite_key)).alias("row_key")


def pack_row_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns``, nesting the original row in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


class MaterializedTable(NamedTuple):
    """A materialized lookup table of document or group attributes, with its estimated byte size."""

    rows: DataFrame
    size: int

    @classmethod
    def store(
        cls,
        df: DataFrame,
        extra_bytes: Column | int = 0,
        save: CheckpointFn = checkpoint_as_table,
    ) -> Self:
        """Materialize ``df``. ``extra_bytes`` is the per-row size beyond a few numeric columns."""
        size = F.sum(lit(_BYTES_PER_BROADCAST_ROW) + extra_bytes)
        return cls(*checkpoint_with_metrics(df, size, save=save))

    def onto(
        self, docs: DataFrame, how: str, on: str | Sequence[str] = "row_key"
    ) -> DataFrame:
        """Join this table to ``docs``, broadcasting it if small to avoid shuffling the texts."""
        can_broadcast = self.size <= max_broadcast_key_bytes(docs.sparkSession)
        return lookup_join(
            docs, broadcast(self.rows) if can_broadcast else self.rows, on, how
        )


def exclude_by_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``row_key``, preserving all columns."""
    keys = MaterializedTable.store(excluded.select("row_key").distinct())
    return keys.onto(pack_row_struct(docs, row_key()), "left_anti").select("row.*")


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows, taking those with the lowest ``key`` hash.

    Rows are pre-filtered on the hash so that only slightly more than ``max_rows`` reach the sort.
    """
    uniform_hash = pmod(xxhash64(lit("sample"), key), lit(1 << 53)) / (1 << 53)
    fraction = (1.1 * max_rows + 100) / max(total_rows, 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring labels other than 0 or 1. Conflicts resolve to 1."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
