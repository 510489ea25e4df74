"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql
from wellstead.crosscheck import render_statement
from wellstead.plans.production.jobs import approx_production_quantiles
from wellstead.plans.registry.estimates import estimate_frequent_operators
from wellstead.plans.registry.jobs import (
    approx_registry_distincts,
    approx_top_operators,
)


@pytest.fixture(params=["largest sample", "awkward"])
def data_dir(request, data_root, awkward_dir, as_if_large) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        "SELECT if(grouping(state_code) = 1, 'all', 'state'), state_code, count(*), "
        "count(DISTINCT nullif(source_well_id, '')), count(DISTINCT nullif(operator_name, '')) "
        f"FROM ({render_statement('cleaned_records')}) GROUP BY ROLLUP (state_code)",
    )
    rows = approx_registry_distincts(spark, data_dir).collect()
    estimates = {row[:3]: row[3:] for row in rows}

    assert len(rows) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def assert_heavy_hitter_estimates(rows, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    reported_names = {row.operator_name for row in rows}
    assert len(reported_names) == len(rows)
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= reported_names
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_top_operators_are_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"SELECT operator_name, count(*) FROM ({render_statement('cleaned_records')}) "
        "WHERE operator_name <> '' GROUP BY ALL",
    )
    assert_heavy_hitter_estimates(
        approx_top_operators(spark, data_dir).collect(), dict(exact_rows)
    )


def test_top_operators_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    records_df = spark.range(300_000, numPartitions=3).selectExpr(
        f"{name_expr} AS operator_name"
    )
    exact_counts = dict(records_df.groupBy("operator_name").count().collect())
    assert_heavy_hitter_estimates(
        estimate_frequent_operators(records_df).collect(), exact_counts
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        "SELECT year(period_month), product, list(volume ORDER BY volume) "
        "FROM fact_state_production_monthly "
        "UNPIVOT (volume FOR product IN (oil_bbl AS oil, gas_mcf AS gas)) GROUP BY ALL",
    )
    rows_by_group = {
        row[:2]: row for row in approx_production_quantiles(spark, data_dir).collect()
    }

    assert len(rows_by_group) == len(groups)
    for year, product, volumes in groups:
        row, count = rows_by_group[year, product], len(volumes)
        assert row.value_count == count
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = range(
                bisect_left(volumes, estimate) + 1, bisect_right(volumes, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
