"""Readers that load wide-format rate files into the deliveries schema."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    when,
)

from wellstead.functions.dates import timestamp_ntz_literal
from wellstead.operators.numbering import add_row_numbers

_QUOTED_FIELD_PATTERN = r'"[^"\n]*+(?:""[^"\n]*+)*+"'


def read_rate_files(
    spark: SparkSession,
    oil_path: str,
    gas_path: str,
    received_at: datetime | None = None,
) -> DataFrame:
    """Read wide oil and gas CSV files as deliveries, timestamped ``received_at`` (default: now).

    A single pair of files produces one delivery. Globs such as ``drops/*/oil.csv`` and
    ``drops/*/gas.csv`` produce one per directory, numbered in directory name order. If a directory
    has only one of the two files, the other column is null.
    """
    oil_df, gas_df = (
        spark.read.text(path, wholetext=True) for path in (oil_path, gas_path)
    )
    is_single_pair = len(oil_df.inputFiles()) == len(gas_df.inputFiles()) == 1
    directory_col = (
        lit("") if is_single_pair else regexp_replace("file_path", "[^/]*$", "")
    )

    def key_by_directory(files_df: DataFrame, column: str) -> DataFrame:
        directories = [file.rsplit("/", 1)[0] for file in files_df.inputFiles()]
        if len(set(directories)) < len(directories):
            raise ValueError(
                f"A delivery's folder may hold only one file for {column}."
            )
        return _read_file_contents(files_df, column).select(
            directory_col.alias("folder"), column
        )

    contents_df = key_by_directory(oil_df, "oil_csv").unionByName(
        key_by_directory(gas_df, "gas_csv"), allowMissingColumns=True
    )
    paired_df = contents_df.groupBy("folder").agg(
        *(F.max(c).alias(c) for c in ("oil_csv", "gas_csv"))
    )
    return add_row_numbers(paired_df, ["folder"], "delivery_id").select(
        "delivery_id",
        timestamp_ntz_literal(received_at).alias("received_at"),
        "oil_csv",
        "gas_csv",
    )


def read_product_files(spark: SparkSession, path: str, product: str) -> DataFrame:
    """Read each of a product's files as a separate delivery, numbered in path order."""
    files_df = _read_file_contents(
        spark.read.text(path, wholetext=True), f"{product}_csv"
    )
    return add_row_numbers(files_df, ["file_path"], "delivery_id")


def _read_file_contents(files_df: DataFrame, column: str) -> DataFrame:
    """Return each file's ``file_path`` and unquoted text, including empty files Spark skips."""
    listing = pa.table({"file_path": pa.array(files_df.inputFiles(), pa.string())})
    defaults_df = files_df.sparkSession.createDataFrame(listing).select(
        "file_path", lit("").alias(column)
    )
    contents_df = defaults_df.union(
        files_df.select("_metadata.file_path", _strip_bom_and_quotes(col("value")))
    )
    # Normalize URIs without a host, which the listing and the reader format differently.
    path = regexp_replace("file_path", r"\A(\w+:)///", "$1/").alias("file_path")
    return contents_df.groupBy(path).agg(F.max(column).alias(column))


def _strip_bom_and_quotes(text: Column) -> Column:
    """Strip the byte order mark and field quotes that a spreadsheet may have added.

    Only fully quoted, single-line fields are unquoted; other quotes are preserved. A comma inside
    quotes is replaced with a space, since no month, rate or state name contains one.
    """

    def unquote(token: Column) -> Column:
        unescaped = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
        is_quoted = token.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return when(is_quoted, translate(unescaped, ",", " ")).otherwise(token)

    token_pattern = lit(rf"{_QUOTED_FIELD_PATTERN}(?=,|\r?\n|\z)|[^,\n]++|[,\n]")
    tokens = regexp_extract_all(regexp_replace(text, r"\A\ufeff", ""), token_pattern, 0)
    return array_join(transform(tokens, unquote), "")
