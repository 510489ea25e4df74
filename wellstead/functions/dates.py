"""Date parsing and calendar arithmetic, independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    dayofmonth,
    find_in_set,
    instr,
    last_day,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    to_date,
    trunc,
    try_to_date,
    when,
)

from wellstead.functions.text import PADDING_PATTERN, strip_text

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTH_NAMES = [name[:3] for name in MONTH_NAMES]

# Numeric date formats in order of precedence, and the regex for each format field.
NUMERIC_DATE_FORMATS = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "yyyy-M",
    "yyyyMMdd",
)
_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": "0?[1-9]|1[0-2]",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_TIME_OR_END_PATTERN = rf"(?:[ T]\d\d?:\d\d(?s:.*)|{PADDING_PATTERN}\z)"


def _build_numeric_date_regex() -> tuple[str, str]:
    """Build a regex and replacement that normalize any numeric format to ``year-month-day``.

    The replacement references the capture groups of every format, since unmatched groups are
    empty. Text that matches no format is replaced with dashes only.
    """
    field_regex = re.compile("|".join(_DATE_FIELD_PATTERNS))
    formats_pattern = field_regex.sub(
        lambda match: f"({_DATE_FIELD_PATTERNS[match[0]]})",
        "|".join(NUMERIC_DATE_FORMATS),
    )
    groups = list(enumerate(field_regex.findall("|".join(NUMERIC_DATE_FORMATS)), 1))
    group_refs = (
        "".join(f"${group}" for group, name in groups if name[0] == unit)
        for unit in "yMd"
    )
    return (
        rf"\A(?:{PADDING_PATTERN}(?:{formats_pattern}){_TIME_OR_END_PATTERN}|(?s:.+))",
        "-".join(group_refs),
    )


def try_date(cell: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a string as a date, or return null. Padding and a trailing time and zone are ignored.

    Supports ``2001-3-4``, ``2001-03``, ``Mar 2001``, ``March 2001``, ``3/4/2001``, ``2001/3/4`` and
    ``20010304``. Day-first order applies only when the first field is not a valid month.
    ``extra_formats`` are Spark datetime patterns to try as fallbacks.

    A single regex handles all numeric formats. Trying them one by one would throw an exception
    per failed parse and generate a method too large for the JVM to compile.
    """
    numeric_date = btrim(regexp_replace(cell, *_build_numeric_date_regex()), lit("-"))
    month_pattern = "|".join(_SHORT_MONTH_NAMES + MONTH_NAMES)
    has_month_name = cell.rlike(
        rf"\A{PADDING_PATTERN}(?=\D)(?i:{month_pattern}) {_DATE_FIELD_PATTERNS['yyyy']}{_TIME_OR_END_PATTERN}"
    )
    text = strip_text(cell)
    year = substring(text, instr(text, " ") + 1, 4)
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(_SHORT_MONTH_NAMES)))
    month_name_date = when(has_month_name, concat_ws("-", year, month))
    parsed_date = coalesce(nullif(numeric_date, lit("")), month_name_date).try_cast(
        "date"
    )
    return coalesce(parsed_date, *(try_to_date(text, fmt) for fmt in extra_formats))


def month_start(cell: Column) -> Column:
    """Parse a string as a date and truncate it to the month, or return null if parsing fails."""
    return trunc(try_date(cell), "month")


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the date's month, accounting for leap years."""
    return dayofmonth(last_day(date_col))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so subtracting two values gives the months between them."""
    return F.year(date_col) * 12 + F.month(date_col)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or ``timestamp_ntz`` value."""
    return trunc(to_date(date_col), "week")


def timestamp_ntz_literal(timestamp: datetime | str | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal, defaulting to the current local time in whole seconds."""
    return lit(str(timestamp or datetime.now().replace(microsecond=0))).cast(
        "timestamp_ntz"
    )
