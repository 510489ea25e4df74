"""Tests for job side effects: table commits, view refreshes and rejected-record output."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_table,
    write_tables,
)
from wellstead.catalog import JOBS
from wellstead.crosscheck import render_statement
from wellstead.plans.loads.audits import get_tables_by_name
from wellstead.plans.wells.counts import count_wells_per_county
from wellstead.schema import COUNTY, FACT, OPERATOR, REVISIONS, STATE, STATUS, WELL
from wellstead.sources.warehouse import Warehouse

WRITTEN_TABLES = {
    "delete_states_restrict": {STATE: "FROM dim_state WHERE state_id <> 10"},
    "delete_members_set_null": {
        table: f"FROM {table.name} ANTI JOIN removal_requests USING ({table.id})"
        for table in (COUNTY, OPERATOR, STATUS)
    },
    "merge_repeated_statuses": {
        STATUS: "FROM dim_well_status WHERE status_id <> 4",
        WELL: "SELECT * REPLACE (if(status_id = 4, 1, status_id) AS status_id) FROM dim_well",
    },
    "load_wells": {
        OPERATOR: render_statement("extend_operator_dimension"),
        STATUS: render_statement("extend_status_dimension"),
        COUNTY: render_statement("extend_county_dimension"),
    },
    "upsert_production": {FACT: render_statement("upsert_production")},
    "load_production_fact": {FACT: render_statement("load_production_fact")},
}


@pytest.mark.parametrize("name", WRITTEN_TABLES)
def test_in_place_update_is_committed_and_idempotent(
    spark, awkward_dir, tmp_path, name
):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=1))
    JOBS[name](spark, data_dir, data_dir)
    warehouse = Warehouse(spark, data_dir)
    assert warehouse.version == 1
    for table, sql in WRITTEN_TABLES[name].items():
        assert_matches_sql(warehouse.read(table), awkward_dir, sql)

    JOBS[name](spark, data_dir, data_dir)
    for before_df, after_df in zip(
        get_tables_by_name(warehouse).values(),
        get_tables_by_name(warehouse.reopen()).values(),
    ):
        assert_same_rows(collect_rows(after_df), collect_rows(before_df))


def test_upsert_uses_one_join_and_rewrites_one_fact_partition(spark, tmp_path, request):
    month = date(2024, 1, 1)
    loaded_at = datetime(2025, 1, 1)
    states = [(n, f"S{n}", f"State {n}") for n in range(64)]
    fact_rows = [(n, n, month, 1.0, 1.0, "EIA", loaded_at) for n in range(64)]
    data_dir = write_tables(tmp_path, {STATE: states, FACT: fact_rows})
    files_before = set(
        JOBS["upsert_production"](spark, data_dir, data_dir).inputFiles()
    )

    revision = (1, "State 5", date(2024, 2, 1), 2.0, None, "late", loaded_at)
    write_table(tmp_path / f"{REVISIONS.name}.parquet", REVISIONS, [revision])
    plan_log = request.getfixturevalue("plan_log")
    result_df = JOBS["upsert_production"](spark, data_dir, data_dir)
    plan_nodes = set(plan_log.steps())
    assert sum(node.startswith("FileScan parquet [prod_id") for node in plan_nodes) == 1
    assert sum("Join" in node and "period_month" in node for node in plan_nodes) == 1

    assert_same_rows(collect_rows(result_df), [*fact_rows, (64, 5, *revision[2:])])
    assert (
        len(files_before) == 8 and len(files_before - set(result_df.inputFiles())) == 1
    )
    totals_df = JOBS["trailing_totals"](spark, data_dir, "S5")
    assert totals_df.first().total_oil_bbl == 3.0
    assert sum(FACT.name in file for file in totals_df.inputFiles()) == 1


def test_county_view_is_refreshed_after_each_job_commit(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=1))
    snapshots = []
    for name in ("upsert_production", "load_wells", "delete_members_set_null"):
        JOBS[name](spark, data_dir, data_dir)
        snapshots.append(sorted(collect_rows(spark.table("vw_wells_by_county"))))
        warehouse = Warehouse(spark, data_dir)
        counts_df = count_wells_per_county(
            warehouse.wells, warehouse.counties, warehouse.states
        )
        assert snapshots[-1] == sorted(collect_rows(counts_df))
    assert snapshots[0] != snapshots[1] != snapshots[2]


@pytest.mark.parametrize("name", ["well_load_rejects", "load_wells"])
def test_rejected_records_are_written_with_raw_values(
    spark, awkward_dir, tmp_path, name
):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejects/rejected_records.parquet")
    assert_matches_sql(
        rejected_df.drop("raw"), awkward_dir, render_statement("well_load_rejects")
    )
    assert_matches_sql(
        rejected_df.select("record_id", "raw.*"),
        awkward_dir,
        f"SELECT r.* EXCLUDE (sent_at) FROM ({render_statement('well_load_rejects')}) "
        "JOIN well_registry AS r USING (record_id)",
    )


def test_counts_violations_of_each_constraint_type(spark, tmp_path):
    tables = {
        STATE: [(1, "NY", "Northland"), (2, "NY", None)],
        OPERATOR: [(5, "Acme"), (5, "Birch")],
        STATUS: [(1, None), (2, None)],
        WELL: [(7, "a", None, 1, 9, None, None, 91.0), (8, "b", None, 1, 9)],
    }
    summary_df = JOBS["check_warehouse_constraints"](
        spark, write_tables(tmp_path, tables)
    )
    assert sorted(collect_rows(summary_df)) == [
        ("dim_operator", "unique(operator_id)", 1, 5),
        ("dim_state", "not_null(state_name)", 1, 2),
        ("dim_state", "unique(state_code)", 1, 1),
        ("dim_well", "ck_lat", 1, 7),
        ("dim_well", "fk_well_county", 2, 7),
    ]
