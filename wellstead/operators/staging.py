"""Temporary staging tables for a load, bucketed so wide rows are written once and never shuffled.

A large batch is split into blocks of consecutive rows, with one bucket per block. Spark groups and
joins by block without a shuffle, so a lookup only shuffles each block's distinct join keys and the
matching lookup rows.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    split,
)

from wellstead.operators.joins import lookup_join
from wellstead.runtime import (
    PARQUET_CODEC,
    rows_per_task,
    scratch_folder,
    write_and_reread,
)

BLOCK_COLUMN = "_block"

_STAGING_SETTINGS = {
    # Avoid a shuffle when the data is already partitioned by a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Let each task write its few blocks without first sorting its rows, which could spill.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


@contextmanager
def staging(spark: SparkSession) -> Iterator["Staging"]:
    """Yield a staging area, then remove its tables and any Spark settings it applied on exit."""
    unset_conf_keys = [
        key for key in _STAGING_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_conf_keys:
            spark.conf.set(key, _STAGING_SETTINGS[key])
        with scratch_folder(spark) as staging_dir:
            yield Staging(staging_dir)
    finally:
        for key in unset_conf_keys:
            spark.conf.unset(key)


class Staging:
    """Writes the temporary staging tables for a load."""

    def __init__(self, staging_dir: str):
        self._folder = staging_dir

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a compressed table."""
        return write_and_reread(df, f"{self._folder}/{uuid.uuid4().hex}", PARQUET_CODEC)

    def save_bucketed(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Like ``save``, but bucketed by block. The catalog entry is dropped once it is resolved."""
        spark = df.sparkSession
        table_name = f"wellstead_{uuid.uuid4().hex}"
        writer = df.write.options(
            path=f"{self._folder}/{table_name}", compression=PARQUET_CODEC
        )
        try:
            writer.bucketBy(n_buckets, BLOCK_COLUMN).saveAsTable(table_name, "parquet")
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BlockPartitioning:
    """Partitions ``source`` into task-sized blocks, unless it already fits in a single task.

    ``weight`` is the expected number of output rows per ``source`` row.
    """

    def __init__(self, stage: Staging, source: DataFrame, weight: int = 1):
        self._stage, self._n_buckets = stage, 0
        spark = source.sparkSession
        partition_ids = source.select(spark_partition_id().alias("split"))
        partition_sizes = dict(partition_ids.groupBy("split").count().collect())
        if weight * sum(partition_sizes.values()) <= rows_per_task(spark):
            return
        blocks_per_partition = math.ceil(
            weight * max(partition_sizes.values()) / rows_per_task(spark)
        )
        self._n_buckets = (max(partition_sizes) + 1) * blocks_per_partition
        # Buckets are assigned by hash, so choose block ids that are known not to collide.
        bucket_id = pmod(F.hash("id"), lit(self._n_buckets))
        block_ids = [
            block_id
            for _, block_id in spark.range(20 * self._n_buckets)
            .groupBy(bucket_id)
            .min()
            .collect()
        ]
        chunk_index = floor(
            monotonically_increasing_id()
            / math.ceil(max(partition_sizes.values()) / blocks_per_partition)
        )
        block_index = (
            spark_partition_id() * blocks_per_partition
            + chunk_index % blocks_per_partition
        ) % len(block_ids)
        self._block = split(lit(",".join(map(str, block_ids))), ",").cast(
            "array<bigint>"
        )[block_index]

    def save(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, bucketed by block if needed. It must derive row by row from the source."""
        if not self._n_buckets:
            return self._stage.save(df)
        return self._stage.save_bucketed(
            df.withColumn(BLOCK_COLUMN, self._block), self._n_buckets
        )

    def fetch(
        self, staged_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Stage the lookup rows matching each block of ``staged_df``, for ``colocated_lookup``."""
        if not self._n_buckets:
            return lookup_df
        matched = (
            staged_df.select(BLOCK_COLUMN, *join_keys)
            .distinct()
            .join(lookup_df, list(join_keys))
        )
        return self._stage.save_bucketed(
            matched.repartition(self._n_buckets, BLOCK_COLUMN), self._n_buckets
        )


def colocated_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Like ``lookup_join``, but avoids shuffling ``df`` if ``lookup_df`` is bucketed by its blocks."""
    if BLOCK_COLUMN in lookup_df.columns:
        return df.join(lookup_df, [BLOCK_COLUMN, *join_keys], "left")
    return lookup_join(df, lookup_df, join_keys)


def get_block_columns(df: DataFrame) -> list[str]:
    """Return a list containing the block column, or an empty list if ``df`` has none."""
    return [BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else []
