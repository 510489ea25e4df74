"""Column expressions for parsing the text of a wide-format rate file.

A file is unquoted CSV with a ``Month`` column and one column of daily rates per area, in any number
and order. Each file is stored as a single column value, so it is split, converted and validated
within its row, without a shuffle.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    exists,
    flatten,
    get,
    isnan,
    isnull,
    least,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from wellstead.functions.dates import month_start
from wellstead.functions.numbers import try_double
from wellstead.functions.text import normalize_missing, strip_text

MONTH_HEADER = "Month"
# Metric names that follow the area label in a column header.
METRIC_NAMES = ("Crude Oil", "Natural Gas")

NATIONAL_TOTAL = "U.S."
# Areas that aggregate other areas or belong to no state. They are never loaded.
AGGREGATE_AREAS = (
    NATIONAL_TOTAL,
    "Federal Offshore Gulf of America",
    "Federal Offshore Pacific",
    "Other States",
)

# File validation error codes, in order of precedence.
MISSING_FILE = "absent"
NO_MONTH_COLUMN = "no_month_column"
BAD_MONTH = "bad_month"
BAD_RATE = "bad_rate"
DUPLICATE_KEY = "repeated_key"
NO_ERROR = "none"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every cell."""
    return get(transform(array(value), func), 0)


def area_label(header: Column) -> Column:
    """Extract the area label from a column header: the text before the metric name."""
    for metric in METRIC_NAMES:
        header = substring_index(header, metric, 1)
    return strip_text(header)


def split_sheet(text: Column) -> Column:
    """Split a file into a struct of raw cells; null if the file is null or has no Month column.

    ``lines`` holds the cells of each data line, ``month_at`` the index of the month column,
    and ``columns`` the index ``at`` and the ``area`` of every other column.
    """

    def build_sheet_struct(rows: Column) -> Column:
        headers = get(rows, 0)
        columns = transform(
            headers,
            lambda header, index: struct(
                index.alias("at"), area_label(header).alias("area")
            ),
        )
        return _evaluate_once(
            array_position(transform(headers, strip_text), MONTH_HEADER).cast("int")
            - 1,
            lambda month_index: when(
                month_index >= 0,
                struct(
                    month_index.alias("month_at"),
                    F.filter(columns, lambda column: column["at"] != month_index).alias(
                        "columns"
                    ),
                    F.slice(rows, 2, size(rows)).alias("lines"),
                ),
            ),
        )

    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    return _evaluate_once(
        transform(lines, lambda line: split(line, ",")), build_sheet_struct
    )


def parse_rates(text: Column, include: Collection[str] = ()) -> Column:
    """Parse a file into a non-null struct of its rates and error code (``fault``).

    ``months`` has one entry per data line and ``areas`` one per retained column; ``rates`` holds a
    series per area, with null for missing cells. Aggregate areas are dropped, and a non-empty
    ``include`` acts as an allowlist of areas. Only retained columns are validated.
    """

    def is_included(column: Column) -> Column:
        is_not_aggregate = ~column["area"].isin(*AGGREGATE_AREAS)
        return (
            is_not_aggregate & column["area"].isin(*include)
            if include
            else is_not_aggregate
        )

    def parse_sheet(sheet: Column) -> Column:
        def parse_column(
            index: Column, parse_cell: Callable[[Column], Column]
        ) -> Column:
            return transform(sheet["lines"], lambda line: parse_cell(get(line, index)))

        included_columns = F.filter(sheet["columns"], is_included)
        return struct(
            parse_column(sheet["month_at"], month_start).alias("months"),
            included_columns["area"].alias("areas"),
            transform(
                included_columns,
                lambda column: parse_column(column["at"], _parse_rate_or_nan),
            ).alias("rates"),
        )

    def with_error_code(parsed_file: Column) -> Column:
        months = parsed_file["months"]
        areas = parsed_file["areas"]
        error_code = (
            when(text.isNull(), MISSING_FILE)
            .when(months.isNull(), NO_MONTH_COLUMN)
            .when(least(size(months), size(areas)) == 0, NO_ERROR)
            .when(exists(months, isnull), BAD_MONTH)
            .when(exists(flatten(parsed_file["rates"]), isnan), BAD_RATE)
            .when(_has_duplicates(months) | _has_duplicates(areas), DUPLICATE_KEY)
            .otherwise(NO_ERROR)
        )
        return parsed_file.withField("fault", error_code)

    return _evaluate_once(
        _evaluate_once(split_sheet(text), parse_sheet), with_error_code
    )


def _parse_rate_or_nan(cell: Column) -> Column:
    """Parse a rate, returning null if missing and NaN if malformed. Valid rates are never NaN."""
    return coalesce(
        try_double(cell), when(normalize_missing(cell).isNotNull(), math.nan)
    )


def _has_duplicates(values: Column) -> Column:
    return size(array_distinct(values)) < size(values)
