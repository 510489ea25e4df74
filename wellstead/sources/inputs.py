"""Batch and streaming readers for raw Parquet input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wellstead.schema import REGISTRY, Table
from wellstead.sources.files import HadoopFileSystem


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_parquet_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table's declared columns, ignoring extra columns and failing on missing ones."""
    df = spark.read.parquet(path)
    require_columns(df.columns, table.columns, path)
    return df.select(*table.columns)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table from ``<data_dir>/<table>.parquet``."""
    return read_parquet_input(spark, get_table_path(data_dir, table), table)


def repartition_small_input(
    df: DataFrame, unique_column: str, splits_per_core: int = 1
) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    An input with at least ``splits_per_core`` partitions per core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions >= splits_per_core * n_cores:
        return df
    return df.repartition(max(n_partitions, n_cores), unique_column)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw registry records from ``data_dir``, repartitioned for cleaning if needed."""
    return repartition_small_input(read_input(spark, data_dir, REGISTRY), REGISTRY.id)


def read_input_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that processes each new Parquet file once."""
    path = get_table_path(data_dir, table)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
