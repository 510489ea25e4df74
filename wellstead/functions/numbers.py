"""Numeric parsing, unit conversion and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, sort_array, try_divide, when

from wellstead.functions.dates import days_in_month
from wellstead.functions.text import PADDING_PATTERN, strip_text

# Rates are in thousand barrels or million cubic feet; volumes are barrels or thousand cubic feet.
VOLUME_UNITS_PER_RATE_UNIT = 1000.0

_NUMBER_PATTERN = (
    r"[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))"
)


def try_double(cell: Column) -> Column:
    """Parse a decimal string as a double, or return null. For speed, only padded cells are stripped.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``nan``.
    """
    unpadded = when(cell.rlike(rf"\A{_NUMBER_PATTERN}\z"), cell)
    text = unpadded.when(
        cell.rlike(rf"\A{PADDING_PATTERN}{_NUMBER_PATTERN}{PADDING_PATTERN}\z"),
        strip_text(cell),
    )
    return text.cast("double")


def rate_to_volume(rate: Column, month: Column | str) -> Column:
    """Convert a mean daily rate to a monthly volume."""
    return rate * VOLUME_UNITS_PER_RATE_UNIT * days_in_month(month)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if either is null or ``total`` is 0."""
    return try_divide(part * 100.0, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change; null if either value is null or ``previous`` is 0."""
    return percent_of(current - previous, previous)


def array_median(values: Column) -> Column:
    """Return the median of a small array that contains no nulls; null if the array is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2
