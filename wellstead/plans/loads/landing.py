"""Ingest CSV files into the raw input tables read by the audit, history and streaming jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wellstead.functions.dates import timestamp_ntz_literal
from wellstead.schema import DELIVERIES, REGISTRY, Table
from wellstead.sources.files import HadoopFileSystem
from wellstead.sources.inputs import get_table_path
from wellstead.sources.rate_files import read_rate_files
from wellstead.sources.registry_csv import read_registry_csv


def read_registry_files(
    spark: SparkSession, path: str, state_code: str, sent_at: datetime | None = None
) -> DataFrame:
    """Read one state's registry files into the registry schema. ``sent_at`` defaults to now."""
    return read_registry_csv(spark, path).withColumns(
        {
            REGISTRY.id: col("source_order"),
            "sent_at": timestamp_ntz_literal(sent_at),
            "state_code": lit(state_code),
        }
    )


def land_registry_files(
    spark: SparkSession,
    data_dir: str,
    path: str,
    state_code: str,
    sent_at: datetime | None = None,
) -> DataFrame:
    """Append one state's registry files to the registry table, and return the full table."""
    return _append_with_id_offset(
        read_registry_files(spark, path, state_code, sent_at), data_dir, REGISTRY
    )


def land_rate_files(
    spark: SparkSession,
    data_dir: str,
    oil_path: str,
    gas_path: str,
    received_at: datetime | None = None,
) -> DataFrame:
    """Append rate files to the deliveries table, and return the full table."""
    return _append_with_id_offset(
        read_rate_files(spark, oil_path, gas_path, received_at), data_dir, DELIVERIES
    )


def _append_with_id_offset(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Append ``df``, offsetting its 1-based ids by the table's current maximum id."""
    spark = df.sparkSession
    path = get_table_path(data_dir, table)
    fs = HadoopFileSystem(spark, path)
    reader = spark.read.schema(table.ddl)
    if fs.is_file(path):
        raise ValueError(f"{path} is a single file; only a folder can be appended to.")
    max_id = fs.exists(path) and reader.parquet(path).agg(F.max(table.id)).first()[0]
    offset_df = df.withColumn(table.id, col(table.id) + (max_id or 0))
    offset_df.select(*table.columns).write.mode("append").parquet(path)
    return reader.parquet(path)
