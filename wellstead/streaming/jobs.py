"""Streaming job entry points that process all available input and return the output table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wellstead.schema import DELIVERIES, FACT, REGISTRY, REVISIONS, Table
from wellstead.sources.inputs import read_input_stream
from wellstead.sources.warehouse import Warehouse, open_writable_warehouse
from wellstead.streaming import production, registry
from wellstead.streaming.batches import run_available_now


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    source: Table,
    keep: Callable[[DataFrame, Warehouse], DataStreamWriter],
    result: Table,
) -> DataFrame:
    warehouse = open_writable_warehouse(spark, data_dir, out_dir)
    run_available_now(keep(read_input_stream(spark, data_dir, source), warehouse))
    return warehouse.reopen().read(result)


def stream_rate_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into the production fact table, handling out-of-order arrivals."""
    return _run_streaming_job(
        spark, data_dir, out_dir, DELIVERIES, production.keep_fact, FACT
    )


def stream_trailing_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every state's totals over its last 12 months, kept up to date as revisions arrive."""
    build_writer = production.keep_trailing_totals
    output_table = production.TRAILING_TOTALS
    return _run_streaming_job(
        spark, data_dir, out_dir, REVISIONS, build_writer, output_table
    )


def stream_revision_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate revision activity over sliding 7-day windows."""
    build_writer = production.keep_revision_activity
    output_table = production.REVISION_ACTIVITY
    return _run_streaming_job(
        spark, data_dir, out_dir, REVISIONS, build_writer, output_table
    )


def stream_new_wells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated registry wells that are not yet in the warehouse."""
    build_writer = registry.keep_new_wells
    output_table = registry.NEW_WELLS
    return _run_streaming_job(
        spark, data_dir, out_dir, REGISTRY, build_writer, output_table
    )


def stream_county_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the total and active well counts per county."""
    build_writer = registry.keep_county_counts
    output_table = registry.COUNTY_COUNTS
    return _run_streaming_job(
        spark, data_dir, out_dir, REGISTRY, build_writer, output_table
    )


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log each well's status changes, using its stored status as the initial value."""
    build_writer = registry.keep_status_changes
    output_table = registry.STATUS_CHANGES
    return _run_streaming_job(
        spark, data_dir, out_dir, REGISTRY, build_writer, output_table
    )


def stream_registry_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count records missing a key, county, valid coordinates or spud date, by state and week."""
    build_writer = registry.keep_registry_quality
    output_table = registry.REGISTRY_QUALITY
    return _run_streaming_job(
        spark, data_dir, out_dir, REGISTRY, build_writer, output_table
    )
