"""Exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellstead.plans.loads.setup import commit_load
from wellstead.schema import Table
from wellstead.sources.files import HadoopFileSystem
from wellstead.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, Warehouse], None]

# Use RocksDB to keep unbounded state on disk. Spark's default store keeps all state on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ensure_tables(warehouse: Warehouse, *tables: Table) -> None:
    """Create and commit any missing tables so they can be queried before the first batch."""
    txn = warehouse.reopen()
    if any(table not in txn for table in tables):
        for table in tables:
            txn.create(table)
        txn.commit()


def build_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that runs ``handler`` on each micro-batch and commits. Supports any trigger.

    The batch ID is committed with the data, which makes writes idempotent. If the stream stops
    after the commit but before Spark marks the batch complete, the replayed batch is skipped.

    Applies ``STATE_STORE_CONFIG`` to the session without overriding values that are already set.
    """
    conf = stream_df.sparkSession.conf
    for key, value in STATE_STORE_CONFIG.items():
        conf.set(key, conf.get(key, value))
    checkpoint_dir = f"{warehouse.root}/_streams/{stream_name}"
    has_run = stream_name in warehouse.reopen().last_batches
    if has_run and not HadoopFileSystem(warehouse.spark, checkpoint_dir).exists(
        checkpoint_dir
    ):
        raise LookupError(
            f"{checkpoint_dir} is gone, so the stream cannot resume; use a new folder."
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.reopen()
        if batch_id <= txn.last_batches.get(stream_name, -1):
            # Force evaluation: streaming aggregations only save state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        handler(batch_df, txn)
        txn.last_batches[stream_name] = batch_id
        commit_load(txn)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(apply_batch)
    return writer.option("checkpointLocation", checkpoint_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
