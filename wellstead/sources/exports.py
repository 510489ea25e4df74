"""Exports to fixed paths: Parquet snapshots, CSV reports and rejected rows."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wellstead.runtime import PARQUET_CODEC, resolve_output_dir
from wellstead.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# RFC 4180 quoting. Spark's defaults would trim fields and escape with a backslash.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_LOGGED_EXAMPLES = 3


def get_processed_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's export directory: ``processed`` under its output directory."""
    return f"{resolve_output_dir(spark, out_dir)}/processed"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` once the write completes.

    A failed write or swap leaves the previous export intact. On success, the previous export is
    archived in the sibling ``_replaced`` directory.
    """
    fs = HadoopFileSystem(spark, path)
    parent, name = fs.absolute(path).rsplit("/", 1)
    write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/_pending-{write_id}-{name}"
    yield staging_path
    backup_path = f"{parent}/_replaced/{write_id}-{name}"
    if fs.exists(path):
        fs.rename(path, backup_path)
    try:
        fs.rename(staging_path, path)
    finally:
        if not fs.exists(path) and fs.exists(backup_path):
            fs.rename(backup_path, path)


def export_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet snapshot, replacing any previous export, and read it back."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.parquet(staging_path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header, replacing any previous export, and read them back.

    Sort order is preserved across files in filename order. Null is written as an empty field and
    an empty string as ``""``; both read back as null.
    """
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.options(**CSV_WRITE_OPTIONS).csv(staging_path)
    return (
        spark.read.schema(rows.schema)
        .options(**CSV_WRITE_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_rejects(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write rejected rows to ``rejects/<name>.parquet`` and log a warning if there are any."""
    path = f"{out_dir}/rejects/{name}.parquet"
    rejects_df = export_parquet(rows, path)
    examples = [row.asDict() for row in rejects_df.take(MAX_LOGGED_EXAMPLES)]
    if examples:
        log.warning(
            "Set aside %s in %s, such as %.500s", name.replace("_", " "), path, examples
        )
    return rejects_df
