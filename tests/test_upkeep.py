"""Tests for user-supplied states, foreign key repair, views and reports on a handcrafted warehouse."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, write_tables
from wellstead.catalog import JOBS
from wellstead.cli import main
from wellstead.plans.loads.repair import QUARANTINE_TABLES
from wellstead.plans.loads.reports import (
    unpivot_reports,
    publish_reports,
    read_sql_script,
)
from wellstead.plans.loads.setup import create_warehouse, register_views
from wellstead.plans.loads.supplied_states import InvalidStatesError, add_states
from wellstead.schema import (
    COUNTY,
    FACT,
    OPERATOR,
    REGISTRY,
    REMOVALS,
    STATE,
    STATUS,
    WELL,
)
from wellstead.sources.warehouse import Warehouse

SENT_AT = datetime(2025, 1, 1)
TABLES = {
    STATE: [(1, "NY", "New York"), (4, "WV", "West Virginia")],
    COUNTY: [(10, 1, "Erie"), (11, 9, "Lost")],
    OPERATOR: [(20, "Acme")],
    STATUS: [(30, "Active")],
    WELL: [
        (1, "001", "Sound", 1, 10, 20, 30),
        (2, "002", "In a lost county", 1, 11, 20, None),
        (3, "003", "Lost operator and status", 1, 10, 21, 31),
        (4, "004", "In a lost state", 9, 11, 21, 30),
        (5, "005", "Bare", 4),
    ],
    FACT: [
        (1, 1, date(2024, 1, 1), 10.0, None, "EIA", SENT_AT),
        (2, 9, date(2024, 1, 1), 5.0, 6.0, "EIA", SENT_AT),
        (3, 1, date(2023, 1, 1), 8.0, None, "EIA", SENT_AT),
    ],
    REGISTRY: [
        (1, SENT_AT, "NY", "006", "New", "erie"),
        (2, SENT_AT, "NY", "007", "Newer", "yates"),
    ],
    REMOVALS: [(1, None, 12)],
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(tmp_path / "data", TABLES)


def create_states_df(spark, rows):
    return spark.createDataFrame(rows, "state_code string, state_name string")


@pytest.mark.parametrize("entry_point", [add_states, create_warehouse])
def test_invalid_states_are_reported_and_nothing_is_inserted(
    spark, folder, entry_point
):
    warehouse = Warehouse(spark, folder)
    states_df = create_states_df(
        spark, [("A", "Ash"), ("A", "Ash"), ("B", None), ("C", "Ash")]
    )
    with pytest.raises(InvalidStatesError) as exc_info:
        entry_point(warehouse, states_df)

    assert exc_info.value.fault == "null_name"
    assert warehouse.layouts == warehouse.reopen().layouts
    rejected_rows = collect_rows(
        spark.read.parquet(f"{folder}/rejects/refused_states.parquet")
    )
    assert_same_rows(
        rejected_rows, [("B", None, "null_name"), *[("A", "Ash", "repeated_code")] * 2]
    )


def test_add_states_appends_new_states_without_updating_existing_rows(
    spark, folder, tmp_path
):
    input_rows = [("NY", "Renamed"), ("ny", "Elm"), ("B", "Ash"), ("A", "Ash")]
    create_states_df(spark, input_rows).write.parquet(f"{tmp_path}/own")
    for _ in range(2):
        main(["add-states", folder, f"{tmp_path}/own"], spark)
        inserted_rows = [(5, "A", "Ash"), (6, "B", "Ash"), (7, "ny", "Elm")]
        assert (
            sorted(collect_rows(Warehouse(spark, folder).states))
            == TABLES[STATE] + inserted_rows
        )


def test_create_warehouse_preserves_supplied_ids_and_seeds_remaining_us_states(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/new")
    create_warehouse(warehouse, Warehouse(spark, folder).states)
    states = sorted(collect_rows(warehouse.states))
    assert states[:3] == [*TABLES[STATE], (5, "AL", "Alabama")]
    assert (len(states), states[-1]) == (51, (53, "WY", "Wyoming"))


def test_repair_removes_dangling_references_and_rerun_is_noop(spark, folder):
    assert_same_rows(
        collect_rows(JOBS["repair_warehouse_references"](spark, folder, folder)),
        [
            (COUNTY.name, 10, "kept", 1, None, None, None),
            (COUNTY.name, 11, "quarantined", 9, None, None, None),
            (WELL.name, 1, "kept", 1, 10, 20, 30),
            (WELL.name, 2, "cleared", 1, None, 20, None),
            (WELL.name, 3, "cleared", 1, 10, None, None),
            (WELL.name, 4, "quarantined", 9, 11, 21, 30),
            (WELL.name, 5, "kept", 4, None, None, None),
            (FACT.name, 1, "kept", 1, None, None, None),
            (FACT.name, 2, "quarantined", 9, None, None, None),
            (FACT.name, 3, "kept", 1, None, None, None),
        ],
    )
    warehouse = Warehouse(spark, folder)
    assert (
        warehouse.version == 1 and JOBS["check_foreign_keys"](spark, folder).isEmpty()
    )
    assert collect_rows(warehouse.read(QUARANTINE_TABLES[FACT])) == [TABLES[FACT][1]]

    rerun_df = JOBS["repair_warehouse_references"](spark, folder, folder)
    assert collect_rows(rerun_df.groupBy("outcome").count()) == [("kept", 7)]
    assert warehouse.reopen().layouts == warehouse.layouts


def test_views_are_refreshed_after_each_commit(spark, folder):
    session = spark.newSession()
    register_views(Warehouse(session, folder))
    assert_same_rows(
        collect_rows(JOBS["county_view_follows_changes"](session, folder, folder)),
        [
            ("stored", 10, "NY", "Erie", 2),
            ("loaded", 10, "NY", "Erie", 3),
            ("loaded", 12, "NY", "Yates", 1),
            ("deleted", 10, "NY", "Erie", 3),
        ],
    )
    assert session.table(WELL.name).count() == 7


def test_standard_reports_are_published_after_load(spark, folder, tmp_path):
    result_df = JOBS["load_and_run_analytics"](
        spark.newSession(), folder, f"{tmp_path}/out"
    )
    metrics = {row[:4]: row[4] for row in collect_rows(result_df)}
    assert len(metrics) == 2 + 1 + 5 + 2 * 8
    assert metrics["trailing_totals", "WV", "last 12 months", "total_oil_bbl"] is None
    assert metrics["top_county", "NY", "Erie", "well_count"] == 3
    assert (
        metrics["production_per_well", "NY", "last 12 months", "oil_bbl_per_well_12mo"]
        == 2.5
    )
    assert metrics["year_over_year", "NY", "2024", "oil_bbl_yoy_pct"] == 25
    assert len(list(tmp_path.glob("out/processed/reports/*.parquet"))) == 4


def test_custom_script_overwrites_previous_reports(spark, folder, tmp_path):
    script = tmp_path / "own.sql"
    warehouse = Warehouse(spark.newSession(), folder)
    for table, expected_count in ((WELL, 5), (COUNTY, 2)):
        script.write_text(
            f"CREATE OR REPLACE TEMP VIEW chosen AS SELECT * FROM {table.name}; -- it's a view;\n"
            "-- report: sizes\n"
            "SELECT 'a;b' AS kind, /* ; */ count(*) AS `n.rows` FROM chosen;\n"
            "SELECT state_code FROM dim_state;\n"
            "-- the end"
        )
        reports = publish_reports(
            warehouse, read_sql_script(spark, str(script)), str(tmp_path)
        )
        assert list(reports) == ["sizes", "query_3"]
        assert collect_rows(unpivot_reports(reports)) == [
            ("sizes", None, "a;b", "n.rows", expected_count)
        ]
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/reports/sizes.parquet")
        ) == [("a;b", expected_count)]


def test_missing_script_or_duplicate_report_name_fails_before_load(
    spark, folder, tmp_path
):
    script = tmp_path / "own.sql"
    with pytest.raises(SystemExit, match="no script file"):
        main(["reports", folder, "--script", str(script)], spark)
    script.write_text("-- report: a\nSELECT 1;\n-- report: a\nSELECT 2")
    with pytest.raises(ValueError, match="two reports named a"):
        JOBS["load_and_run_analytics"](spark, folder, folder, str(script))
    assert Warehouse(spark, folder).version == 0
