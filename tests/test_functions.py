"""Tests for the text, number, date and coordinate column functions."""

import math
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import settings
from wellstead.functions import dates, geo, numbers, text
from wellstead.plans.rates.sheets import area_label


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_outputs(column_fn, expected: dict):
        df = spark.createDataFrame([(value,) for value in expected], "cell string")
        assert dict(df.select("cell", column_fn(F.col("cell"))).collect()) == expected

    return assert_outputs


def test_missing_tokens_are_matched_before_stripping(check):
    check(
        text.normalize_missing,
        {"NA": None, "": None, None: None, " NA": " NA", "na": "na"},
    )
    check(
        lambda col: text.normalize_missing(col, "?"), {"NULL": "?", None: "?", "x": "x"}
    )


def test_strip_text_trims_unicode_whitespace(check):
    check(
        text.strip_text,
        {"\t\xa0a  b\u2003\r\n": "a  b", " \u3000": "", "\u200ba": "\u200ba"},
    )


def test_title_case_matches_python(check):
    names = [
        "o'BRIEN",
        "wilkes-barre",
        "ST.  LAWRENCE",
        "étang d'or",
        "a1b_c",
        " x ",
        "",
        "ΟΔΟΣ",
    ]
    check(text.title_case, {name: name.title() for name in names})


def test_company_core_drops_legal_forms_only_as_whole_words(check):
    check(
        text.company_core,
        {"Acme Oil, Inc.": "acmeoil", "Coco Co.": "coco", "LP_Ltd": ""},
    )


def test_area_label_ends_at_first_metric(check):
    headers = {
        "U.S. Crude Oil (Thousand Barrels per Day)": "U.S.",
        " Ohio\tNatural Gas and Crude Oil": "Ohio",
        "Ohio crude oil": "Ohio crude oil",
    }
    check(area_label, headers)


@pytest.mark.parametrize("ansi", [True, False])
def test_try_double_parses_only_decimal_notation(spark, check, ansi):
    valid = {
        "-7.5": -7.5,
        "\xa0.5\n": 0.5,
        "+5.": 5.0,
        "4.2E+01": 42.0,
        "-INF": -math.inf,
    }
    invalid = ["12d", "1f", "0x1p3", "4,5", "NAN", "1e", ".", "", "1 2", " "]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(numbers.try_double, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("ansi", [True, False])
def test_try_date_parses_supported_formats(spark, check, ansi):
    expected = {
        **dict.fromkeys(
            ["Feb 2024", "FEBRUARY 2024", "2024-02", "2024-2 0:00"], date(2024, 2, 1)
        ),
        **dict.fromkeys(
            ["3/4/2001 12:00:00 AM", "2001/3/4", "20010304"], date(2001, 3, 4)
        ),
        "13/4/2001": date(2001, 4, 13),
        "2020-01-31T23:30:00-05:00": date(2020, 1, 31),
        "2011-12-30": date(2011, 12, 30),
        **dict.fromkeys(
            ["2/30/2001", "13/13/2001", "3/4/01", "2001", "Sept 2024", "junk", ""]
        ),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(dates.try_date, expected)


def parse_date_reference(value: str) -> date | None:
    formats_by_regex = {
        r"\d{4}-\d\d?-\d\d?": ["%Y-%m-%d"],
        r"\d{4}-\d\d?": ["%Y-%m"],
        r"[A-Za-z]+ \d{4}": ["%b %Y", "%B %Y"],
        r"\d\d?/\d\d?/\d{4}": ["%m/%d/%Y", "%d/%m/%Y"],
        r"\d{4}/\d\d?/\d\d?": ["%Y/%m/%d"],
        r"\d{8}": ["%Y%m%d"],
    }
    date_part = re.sub(r"(?s)[ T]\d\d?:\d\d.*", "", value.strip())
    for regex, formats in formats_by_regex.items():
        for fmt in formats if re.fullmatch(regex, date_part) else []:
            with suppress(ValueError):
                return datetime.strptime(date_part, fmt).date()
    return None


def test_try_date_matches_reference_parser(check):
    fields = [
        "2024",
        "1900",
        "0000",
        "0001",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "00",
        "May",
        "",
    ]
    days = (
        sep.join(parts)
        for parts in product(fields, repeat=3)
        for sep in ("-", "/", " ", "")
    )
    suffixes = cycle(["", "", "\xa0", " 9:05 PM", "T23:59:59Z\n", "  1:00", " 100:00"])
    inputs = {day.strip("-/") + suffix for day, suffix in zip(days, suffixes)}
    check(dates.try_date, {value: parse_date_reference(value) for value in inputs})


def test_try_date_accepts_custom_formats(check):
    check(
        lambda col: dates.try_date(col, ["d MMMM yyyy"]),
        {"4 March 2001": date(2001, 3, 4)},
    )


def test_rate_to_volume_multiplies_by_days_in_month(check):
    expected = {
        "Feb 2023": 56_000.0,
        "2024-02-29": 58_000.0,
        "Jan 2024": 62_000.0,
        "junk": None,
    }
    check(
        lambda col: numbers.rate_to_volume(lit(2.0), dates.month_start(col)), expected
    )


def test_percent_change_is_null_for_zero_or_null_baseline(check):
    expected = {"8": 25.0, "0": None, None: None}
    check(lambda col: numbers.percent_change(lit(10.0), col.cast("double")), expected)


def test_null_coordinate_is_neither_valid_nor_out_of_range(spark):
    expected = {
        (90.0, -180.0): (True, False),
        (None, 5.0): (False, False),
        (None, 181.0): (False, True),
        (-90.5, 5.0): (False, True),
    }
    df = spark.createDataFrame(list(expected), "latitude double, longitude double")
    result_df = df.select(
        "*", geo.has_valid_coordinates(), geo.has_out_of_range_coordinate()
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected
