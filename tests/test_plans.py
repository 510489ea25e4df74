"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from tests.support import get_executed_plan, settings
from wellstead.catalog import JOBS


@pytest.fixture
def well_split(spark):
    """Simulate large inputs by reading files in more splits than there are cores."""
    conf = {
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 5 * spark.sparkContext.defaultParallelism,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, conf):
        yield


def test_plan_log_detects_unscalable_steps(spark, plan_log):
    df = spark.range(3)
    df.select(rank().over(Window.orderBy("id"))).crossJoin(df).collect()
    assert {step.split()[0] for step in plan_log.unscalable_steps()} == {
        "Window",
        "BroadcastNestedLoopJoin",
    }


@pytest.mark.parametrize(
    "name", ["production_monthly", "rate_file_faults", "unpivot_rate_cells"]
)
def test_rate_file_jobs_do_not_shuffle(spark, sample_dir, well_split, plan_log, name):
    JOBS[name](spark, sample_dir).collect()
    assert not [step for step in plan_log.steps() if "Exchange" in step]


def test_each_delivery_is_sorted_by_area_and_month(spark, awkward_dir):
    rows = JOBS["production_monthly"](spark, awkward_dir).collect()
    deliveries = [
        list(delivery) for _, delivery in groupby(rows, lambda row: row.delivery_id)
    ]
    assert len(deliveries) == len({row.delivery_id for row in rows})
    for delivery in deliveries:
        assert delivery == sorted(
            delivery, key=lambda row: (row.state_name, row.period_month)
        )


def test_coordinate_range_check_prunes_unused_columns(spark, data_root, well_split):
    plan = get_executed_plan(
        JOBS["check_coordinate_ranges"](spark, str(data_root / "sf0.001"))
    )
    assert "surface_latitude" in plan
    assert not any(
        token in plan for token in ("remarks", "company_name", "dt_mod", "Exchange")
    )


def test_state_filter_is_pushed_down_to_fact_scan(
    spark, sample_dir, well_split, plan_log
):
    JOBS["trailing_totals"](spark, sample_dir).collect()
    pushdown_pattern = re.compile(
        r"fact_state.*PushedFilters: \[[^]]*EqualTo\(state_id,"
    )
    assert any(map(pushdown_pattern.search, plan_log.steps()))


@pytest.mark.parametrize("name", ["top_counties_per_state", "map_preview_sample"])
def test_top_n_per_group_is_limited_before_shuffle(spark, sample_dir, plan_log, name):
    JOBS[name](spark, sample_dir).collect()
    assert any(
        s.startswith("WindowGroupLimit") and "Partial" in s for s in plan_log.steps()
    )
