"""Check that each job with a SQL equivalent returns the same columns and rows as DuckDB."""

from functools import partial

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, settings
from wellstead.catalog import JOBS
from wellstead.crosscheck import render_statement, statement_files
from wellstead.runtime import run_concurrently

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def large_session(spark):
    session = spark.newSession()
    with settings(session, LARGE_SCALE_CONF):
        yield session


@pytest.fixture(scope="module")
def odd_dirs(data_root) -> list[str]:
    """Return the directory of the sample variant with nulls and duplicate rows, if present."""
    return [str(path) for path in data_root.glob("odd")]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(
    spark, large_session, sample_dir, odd_dirs, awkward_dir, empty_dir, plan_log, name
):
    def check_job(session, data_dir):
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, render_statement(name)
        )

    # Temp views are session-scoped, so each warehouse needs its own session.
    run_concurrently(
        spark,
        lambda: check_job(spark, sample_dir),
        lambda: check_job(large_session, awkward_dir),
        lambda: check_job(spark.newSession(), empty_dir),
        *(partial(check_job, spark.newSession(), path) for path in odd_dirs),
    )
    assert plan_log.unscalable_steps() == []


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_non_sql_job_handles_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir, plan_log, name
):
    edge_case_result, empty_input_result = run_concurrently(
        spark,
        lambda: JOBS[name](spark, awkward_dir).collect(),
        lambda: JOBS[name](spark, empty_dir).collect(),
    )
    fixed_row_counts = {"approx_registry_distincts": 1}
    assert edge_case_result and len(empty_input_result) == fixed_row_counts.get(name, 0)
    assert plan_log.unscalable_steps() == []
