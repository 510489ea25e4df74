"""Spark session setup, checkpointing to shared storage and concurrent job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

ROWS_PER_TASK_SETTING = "spark.wellstead.rowsPerTask"
PARTITIONS_SETTING = "spark.wellstead.tablePartitions"
PARTITION_BYTES_SETTING = "spark.wellstead.partitionBytes"
BROADCAST_KEYS_SETTING = "spark.wellstead.maxBroadcastKeyBytes"

# Used for exports and a load's scratch tables: about a third smaller than Spark's default codec.
PARQUET_CODEC = "zstd"

# A function that materializes a DataFrame in the shared directory and reads it back.
CheckpointFn = Callable[[DataFrame], DataFrame]

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates several times the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark renders every plan and every AQE update, even if the output is never viewed.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("wellstead")
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a single key or graph is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "250000"))


def table_partitions(spark: SparkSession, stored_bytes: int) -> int:
    """Return the partition count that keeps each partition of a keyed table cheap to rewrite."""
    min_partitions = int(spark.conf.get(PARTITIONS_SETTING, "8"))
    partition_bytes = int(spark.conf.get(PARTITION_BYTES_SETTING, str(256 << 20)))
    return max(min_partitions, math.ceil(stored_bytes / partition_bytes))


def max_broadcast_key_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for the measured size of a batch's keys, in bytes."""
    return int(spark.conf.get(BROADCAST_KEYS_SETTING, str(64 << 20)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wellstead-")
    if not current_dir or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir``, defaulting to a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/wellstead-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, which gives Spark accurate size statistics.

    A plain checkpoint keeps the planner's estimate. In a loop with a self-join that estimate is
    squared on every iteration, until planning stalls on numbers with millions of digits.
    """
    return write_and_reread(rows, resolve_output_dir(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like ``checkpoint_as_table`` for tables used only inside the block.

    The tables are written to a temporary directory that is deleted on exit.
    """
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: write_and_reread(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    scratch_dir = resolve_output_dir(spark)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_reread(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column, save: CheckpointFn = checkpoint
) -> tuple:
    """Checkpoint ``rows`` and collect metrics such as counts or sums in the same pass.

    Returns the checkpointed DataFrame followed by one value per metric, 0 for empty input.
    """
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    saved_df = save(
        rows.observe(observation, *(m.alias(name) for name, m in named_metrics.items()))
    )
    return saved_df, *(observation.get.get(name) or 0 for name in named_metrics)


def checkpoint_with_count(
    rows: DataFrame, save: CheckpointFn = checkpoint
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    return checkpoint_with_metrics(rows, count("*"), save=save)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Submit independent steps to the cluster concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
