"""Hand-computed examples that verify each job's business logic independently of its reference SQL."""

from calendar import monthrange
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, write_tables
from wellstead.catalog import JOBS
from wellstead.schema import DELIVERIES, FACT, REVISIONS, STATE, WELL

STATES = [(1, "OH", "Ohio"), (2, "UT", "Utah")]
LOADED_AT = datetime(2024, 12, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on (state id, month, oil, gas) fact rows and extra tables."""

    def run_job(
        name: str, production_rows: list[tuple] = (), extra_tables: dict | None = None
    ):
        fact_rows = [
            (prod_id, *row, "EIA", LOADED_AT)
            for prod_id, row in enumerate(production_rows)
        ]
        tables = {STATE: STATES, FACT: fact_rows} | (extra_tables or {})
        return JOBS[name](spark, write_tables(tmp_path, tables))

    return run_job


def build_production_rows(
    state_id: int, year: int, daily_rates: list[float]
) -> list[tuple]:
    return [
        (state_id, date(year, month, 1), rate * monthrange(year, month)[1], None)
        for month, rate in enumerate(daily_rates, 1)
    ]


def test_production_as_of_returns_annual_totals_at_cutoff(run):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    revisions = [
        (1, "Ohio", january, 12.0, 5.0, None, datetime(2025, 6, 30)),
        (2, "Ohio", february, 20.0, None, None, datetime(2025, 7, 1)),
        (3, "Ohio", march, 7.0, None, None, datetime(2025, 8, 1)),
        (4, "Atlantis", march, 99.0, None, None, datetime(2025, 1, 1)),
    ]
    production_rows = [(1, january, 10.0, 1.0), (1, february, 20.0, 2.0)]
    result_df = run("production_as_of", production_rows, {REVISIONS: revisions})
    assert collect_rows(result_df) == [("OH", 2024, 32.0, 39.0, 7.0, 5.0, 2)]


def test_only_rates_above_double_or_below_half_the_baseline_are_outliers(run):
    # January is skipped as it has only three neighbouring months; August is exactly twice the baseline.
    rates = [90.0, 10, 10, 10, 21, 10, 10, 20, 10, 4, 10, 10]
    assert sorted(
        collect_rows(run("production_outliers", build_production_rows(1, 2024, rates)))
    ) == [
        ("OH", "oil", date(2024, 5, 1), 21.0, 10.0, "spike"),
        ("OH", "oil", date(2024, 10, 1), 4.0, 10.0, "drop"),
    ]


def test_growth_compares_only_months_present_in_both_years(run):
    production_rows = [
        (1, date(2021, 1, 1), 100.0, 0.0),
        (1, date(2021, 2, 1), 500.0, None),
        (1, date(2022, 1, 1), 125.0, 3.0),
        (1, date(2022, 3, 1), 900.0, None),
        (1, date(2024, 1, 1), 1.0, 1.0),
    ]
    assert sorted(collect_rows(run("like_for_like_growth", production_rows))) == [
        ("OH", "gas", 2022, 1, 3.0, 0.0, None),
        ("OH", "oil", 2022, 1, 125.0, 100.0, 25.0),
    ]


def test_decline_curve_fits_exponential_decline_exactly(run):
    halving_rates = [2.0 ** (12 - month) for month in range(12)]
    production_rows = build_production_rows(
        1, 2023, halving_rates
    ) + build_production_rows(2, 2023, [*halving_rates[:11], 0.0])
    forecast_volume = (
        sum(volume for _, _, volume, _ in build_production_rows(1, 2024, halving_rates))
        / 4096
    )
    expected = [("OH", "oil", 12, date(2023, 12, 1), 2.0, 1 / 4096, forecast_volume)]
    assert_same_rows(collect_rows(run("decline_curves", production_rows)), expected)


def test_load_preview_lists_added_revised_and_erased_values(run):
    april, june = date(2024, 4, 1), date(2024, 6, 1)
    delivery = (1, LOADED_AT, "Month,Ohio,Utah\nApr 2024,2,1\nJun 2024,3,", "Month")
    production_rows = [(1, april, 50_000.0, 8.0), (2, april, 30_000.0, None)]
    assert sorted(
        collect_rows(
            run("preview_fact_load", production_rows, {DELIVERIES: [delivery]})
        )
    ) == [
        ("OH", april, "gas", 8.0, None, "erased"),
        ("OH", april, "oil", 50_000.0, 60_000.0, "revised"),
        ("OH", june, "oil", None, 90_000.0, "added"),
    ]


def test_freshness_ignores_unknown_states_and_null_volumes(run):
    production_rows = [
        (1, date(2024, 2, 1), 1.0, None),
        (2, date(2023, 11, 1), 0.0, 1.0),
        (2, date(2024, 5, 1), None, None),
        (9, date(2024, 9, 1), 1.0, 1.0),
    ]
    assert sorted(collect_rows(run("production_freshness", production_rows))) == [
        ("OH", "oil", date(2024, 2, 1), 0),
        ("UT", "gas", date(2023, 11, 1), 0),
        ("UT", "oil", date(2023, 11, 1), 3),
    ]


def test_coordinate_fixes_correct_sign_errors_and_swaps_but_not_other_outliers(run):
    coordinates = [(42.1, 78.1), (-78.2, 42.2), (10.0, 10.0), *[(42.0, -78.0)] * 6]
    wells = [
        (n, str(n), None, 1, 1, None, None, *lat_lon)
        for n, lat_lon in enumerate(coordinates)
    ]
    fixes_df = run("suggest_coordinate_fixes", extra_tables={WELL: wells})
    corrected_df = fixes_df.select("well_id", "latitude", "longitude")
    assert sorted(collect_rows(corrected_df)) == [(0, 42.1, -78.1), (1, 42.2, -78.2)]
