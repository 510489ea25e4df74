"""File-level and cell-level data quality checks for rate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    size,
    struct,
    transform,
    zeroifnull,
)

from wellstead.functions.dates import month_start
from wellstead.functions.numbers import try_double
from wellstead.functions.text import normalize_missing
from wellstead.operators.constraints import check_unique
from wellstead.plans.rates.sheets import NATIONAL_TOTAL, DUPLICATE_KEY, split_sheet
from wellstead.plans.rates.volumes import explode_file_volumes, is_valid_delivery
from wellstead.schema import PRODUCT_VOLUME_COLUMNS


def _split_files(files: DataFrame) -> DataFrame:
    return files.select(
        "delivery_id", "product", inline(array(split_sheet(col("text"))))
    )


def _explode_data_lines(sheets: DataFrame) -> DataFrame:
    lines = sheets.select("*", posexplode("lines").alias("line_at", "cells"))
    return lines.withColumns(
        {
            "line_no": col("line_at") + 1,
            "month_text": normalize_missing(get("cells", "month_at")),
        }
    )


def explode_rate_cells(files: DataFrame) -> DataFrame:
    """Return one row per area cell, with its raw text and source line and column numbers."""
    cells = _explode_data_lines(_split_files(files)).select("*", inline("columns"))
    return cells.select(
        "delivery_id",
        "product",
        "line_no",
        (col("at") + 1).alias("column_no"),
        "area",
        "month_text",
        normalize_missing(get("cells", "at")).alias("rate_text"),
    )


def summarize_file_errors(parsed: DataFrame) -> DataFrame:
    """Return each file's error code, retained cell count and whether its delivery is valid."""

    def build_file_summary(product: str) -> Column:
        cell_count = array_size(f"{product}.months").cast("bigint") * array_size(
            f"{product}.areas"
        )
        return struct(
            lit(product).alias("product"),
            f"{product}.fault",
            zeroifnull(cell_count).alias("kept_cells"),
        )

    return parsed.select(
        "delivery_id",
        inline(array(*map(build_file_summary, PRODUCT_VOLUME_COLUMNS))),
        is_valid_delivery().alias("delivery_accepted"),
    )


def find_duplicate_keys(parsed_files: DataFrame) -> DataFrame:
    """Find (area, month) keys that occur more than once within a file."""
    cells = explode_file_volumes(parsed_files.filter(col("fault") == DUPLICATE_KEY))
    return check_unique(cells, ["delivery_id", "product", "period_month", "state_name"])


def find_unmatched_labels(paired_volumes: DataFrame, states: DataFrame) -> DataFrame:
    """Find area labels that match no state name, with their row and delivery counts."""
    label_counts = paired_volumes.groupBy("state_name").agg(
        count("*").alias("row_count"),
        count_distinct("delivery_id").alias("delivery_count"),
    )
    return label_counts.join(states, "state_name", "left_anti")


def find_total_mismatches(files: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Find lines whose national total differs from the other areas' sum by over ``tolerance``.

    Checks every file with exactly one total column, including invalid files. Missing or
    non-numeric cells are excluded from the sum and counted in ``unread_cells``.
    """
    total_indices = F.filter(
        "columns", lambda column: column["area"] == NATIONAL_TOTAL
    )["at"]
    area_indices = F.filter("columns", lambda column: column["area"] != NATIONAL_TOTAL)[
        "at"
    ]
    sheets = (
        _split_files(files)
        .filter(size(total_indices) == 1)
        .withColumns({"total_at": get(total_indices, 0), "parts_at": area_indices})
    )
    area_rates = transform("parts_at", lambda index: try_double(get("cells", index)))
    rates = struct(
        try_double(get("cells", "total_at")).alias("stated_rate"),
        array_compact(area_rates).alias("numbers"),
    )
    lines = (
        _explode_data_lines(sheets)
        .select("*", inline(array(rates)))
        .withColumn(
            "summed_rate", aggregate("numbers", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("difference", col("stated_rate") - col("summed_rate"))
    )
    return lines.filter(
        ~isnan("difference") & (F.abs("difference") > tolerance)
    ).select(
        "delivery_id",
        "product",
        "line_no",
        month_start(col("month_text")).alias("period_month"),
        "stated_rate",
        "summed_rate",
        "difference",
        (size("parts_at") - size("numbers")).cast("bigint").alias("unread_cells"),
    )
