"""End-to-end ETL tests using small CSV inputs and hand-computed expected results."""

import json
import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_rows, run_sql, write_table
from wellstead.catalog import JOBS
from wellstead.cli import main
from wellstead.plans.loads import wells as well_load
from wellstead.plans.loads.audits import get_tables_by_name
from wellstead.plans.loads.etl import EtlInputs, run_etl
from wellstead.plans.loads.setup import US_STATES
from wellstead.schema import STATE, WAREHOUSE_TABLES
from wellstead.sources.warehouse import Warehouse

# All three files are synthetic; the invalid values are intentional.
OIL_CSV = """ Month ,West Virginia{0},New York{0},U.S.{0}
Feb 2024,2,1,junk
Jan 2024,3,,9
Feb 2023,4,0,9
""".format(" Crude Oil (Thousand Barrels per Day)  thousand barrels per day")
GAS_CSV = """Month,West Virginia{0},Federal Offshore--Gulf of America{0},Other States{0}
Mar 2024,10,5,7
Feb 2024,20,5,7
""".format(" Natural Gas Gross Withdrawals (Million Cubic Feet per Day)")
REGISTRY_HEADER = (
    "API_WellNo,Well_Name,County,Company_name,GeneralWellStatus,"
    "Surface_latitude,Surface_Longitude,Date_Spudded,Dt_Mod\n"
)
REGISTRY_RECORDS = """\
" 001 ",Alpha," ERIE ","Acme, Inc.",Active,42.5,-78.5,3/4/1880,2020-01-31 10:00:00
001,Alpha again,erie,"Acme, Inc.",Plugged,42.6,-78.6,,2021-01-01
002,Too far north,erie,Birch,Active,91,-78,junk,
002,Beta,o'brien,Birch,Active,90,-180,2/30/2001,
003,No position,o'brien,BIRCH,Active,abc,,2001-02-03,
004,No county,,,NA,0,0,,
" ",Blank key,yates,Cedar,Active,42,-77,,
,Missing key,erie,Birch,Active,42,-78,,
005,Too far west,erie,Birch,Active,,-181,,
006,Blank county," ",Birch,Active,43,-76,,
"""
NY, WV = 33, 49


def write_inputs(
    input_dir: Path, oil=OIL_CSV, gas=GAS_CSV, records=REGISTRY_RECORDS
) -> EtlInputs:
    input_dir.mkdir(exist_ok=True)
    contents = {
        "oil_csv": oil,
        "gas_csv": gas,
        "registry_csv": REGISTRY_HEADER + records,
    }
    for name, text in contents.items():
        (input_dir / name).write_text(text)
    return EtlInputs(**{name: str(input_dir / name) for name in contents})


def run_test_etl(spark, inputs: EtlInputs, output_dir: Path, **options):
    return run_etl(
        spark, inputs, f"{output_dir}/warehouse", f"{output_dir}/processed", **options
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    return {
        name: set(collect_rows(df.drop("load_ts")))
        for name, df in get_tables_by_name(warehouse).items()
    }


@pytest.fixture(scope="module")
def first_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("first run")


@pytest.fixture(scope="module")
def first(spark, first_folder):
    inputs = write_inputs(first_folder)
    return run_test_etl(
        spark, inputs, first_folder, apply_schema=True, make_geojson=True
    )


@pytest.fixture
def loaded(first, tmp_path) -> Warehouse:
    """Return a branch of the initial load's warehouse that a single test can modify."""
    return first.warehouse.branch(f"{tmp_path}/warehouse")


def test_fact_table_contains_monthly_volumes_for_known_states(first):
    assert sorted(collect_rows(first.warehouse.fact.drop("load_ts"))) == [
        (1, NY, date(2023, 2, 1), 0.0, None, "EIA"),
        (2, NY, date(2024, 1, 1), None, None, "EIA"),
        (3, NY, date(2024, 2, 1), 29_000.0, None, "EIA"),
        (4, WV, date(2023, 2, 1), 112_000.0, None, "EIA"),
        (5, WV, date(2024, 1, 1), 93_000.0, None, "EIA"),
        (6, WV, date(2024, 2, 1), 58_000.0, 580_000.0, "EIA"),
        (7, WV, date(2024, 3, 1), None, 310_000.0, "EIA"),
    ]
    ((load_ts,),) = collect_rows(first.warehouse.fact.select("load_ts").distinct())
    assert abs(datetime.now() - load_ts).total_seconds() < 3600


def test_loads_first_valid_record_per_well(first):
    warehouse = first.warehouse
    counties = [(1, NY, "Erie"), (2, NY, "O'Brien"), (3, NY, "Yates")]
    assert sorted(collect_rows(warehouse.counties)) == counties
    operators = [name for _, name in sorted(collect_rows(warehouse.operators))]
    assert operators == ["Acme, Inc.", "Birch", "BIRCH", "Cedar"]
    assert sorted(collect_rows(warehouse.statuses)) == [(1, "Active"), (2, "Plugged")]
    assert sorted(collect_rows(warehouse.wells)) == [
        (
            1,
            "001",
            "Alpha",
            NY,
            1,
            1,
            1,
            42.5,
            -78.5,
            date(1880, 3, 4),
            date(2020, 1, 31),
        ),
        (2, "002", "Beta", NY, 2, 2, 1, 90.0, -180.0, None, None),
        (3, "003", "No position", NY, 2, 3, 1, None, None, date(2001, 2, 3), None),
        (4, "004", "No county", NY, None, None, None, 0.0, 0.0, None, None),
        (5, "006", "Blank county", NY, None, 2, 1, 43.0, -76.0, None, None),
    ]


def test_writes_processed_files_as_plain_csv_and_geojson(first, first_folder):
    assert first.files["wells.parquet"].count() == 8
    assert first.files["production_monthly.parquet"].count() == 7
    (report_path,) = first_folder.glob("processed/wells_by_county.csv/*.csv")
    assert (
        report_path.read_text() == 'county_name,well_count\nErie,2\n"",1\nO\'Brien,1\n'
    )

    documents = [
        json.loads(f.read_text()) for f in first_folder.glob("*/wells.geojson/*.json")
    ]
    assert {document["type"] for document in documents} == {"FeatureCollection"}
    features = {
        f["properties"]["well_name"]: f for d in documents for f in d["features"]
    }
    assert sorted(features) == [
        "Alpha",
        "Alpha again",
        "Beta",
        "Blank county",
        "No county",
    ]
    assert features["Alpha"]["geometry"] == {
        "type": "Point",
        "coordinates": [-78.5, 42.5],
    }
    assert features["Alpha"]["properties"]["spud_date"] == "1880-03-04"
    assert {len(feature["properties"]) for feature in features.values()} == {15}


def test_snapshots_and_rejects_use_zstd_compression(first, first_folder):
    footers = [
        pq.read_metadata(file)
        for file in first_folder.rglob("*.parquet/part-*.parquet")
    ]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        ("trailing_totals", {}, [("WV total last 12 months", 151_000.0, 890_000.0)]),
        (
            "trailing_totals",
            {"months": 2},
            [("WV total last 2 months", 58_000.0, 890_000.0)],
        ),
        (
            "trailing_totals",
            {"state_code": "TX"},
            [("TX total last 12 months", None, None)],
        ),
        ("production_per_well", {}, [("NY", 29_000.0, None, 3, 29_000 / 3, None)]),
        (
            "production_per_well",
            {"state_code": "WV"},
            [("WV", 151e3, 890e3, 0, None, None)],
        ),
        (
            "production_per_well",
            {"state_code": "??"},
            [("??", None, None, None, None, None)],
        ),
        ("top_county", {}, [("NY", "O'Brien", 2)]),
        ("check_warehouse_constraints", {}, []),
        (
            "year_over_year",
            {},
            [
                ("NY", 2023, 0.0, None, None, None, None, None, None, None),
                ("NY", 2024, 29e3, 0.0, 29e3, None, None, None, None, None),
                ("WV", 2023, 112e3, None, None, None, None, None, None, None),
                ("WV", 2024, 151e3, 112e3, 39e3, 3900 / 112, 890e3, None, None, None),
            ],
        ),
    ],
)
def test_reports_read_committed_warehouse(spark, first, job, options, expected):
    assert collect_rows(JOBS[job](spark, first.warehouse.root, **options)) == expected


def test_combines_rate_files_into_one_delivery_without_cross_join(
    spark, tmp_path, plan_log
):
    deliveries_df = write_inputs(tmp_path).read_deliveries(spark)
    assert collect_rows(deliveries_df.drop("received_at")) == [(1, OIL_CSV, GAS_CSV)]
    assert plan_log.unscalable_steps() == []


def test_missing_text_placeholder_is_configurable(spark, tmp_path):
    inputs = replace(write_inputs(tmp_path), missing_text="nan")
    result = run_test_etl(spark, inputs, tmp_path, apply_schema=True)
    expected_report = [("Erie", 3), ("", 1), ("Nan", 1), ("O'Brien", 1)]
    assert collect_rows(result.files["wells_by_county.csv"]) == expected_report
    view_df = spark.sql("SELECT county_name, well_count FROM vw_wells_by_county")
    assert sorted(collect_rows(view_df)) == [("Erie", 2), ("Nan", 1), ("O'Brien", 2)]


def test_incremental_run_upserts_facts_and_inserts_only_new_wells(
    spark, loaded, tmp_path, caplog
):
    inputs = write_inputs(
        tmp_path,
        oil="Month,West Virginia,Atlantis\nApr 2024,1,1\nFeb 2024,3,1",
        gas="Month",
        records="001,Alpha,erie,Dune,Active,1,1,,\n005,Moved,erie,Birch,Active,42,-78,,\n",
    )
    with caplog.at_level(logging.WARNING):
        before = snapshot_warehouse(loaded)
        after = snapshot_warehouse(run_test_etl(spark, inputs, tmp_path).warehouse)

    assert "Atlantis" in caplog.text
    assert {
        name: rows - before[name]
        for name, rows in after.items()
        if rows != before[name]
    } == {
        "dim_operator": {(5, "Dune")},
        "dim_well": {(6, "005", "Moved", NY, 1, 2, 1, 42.0, -78.0, None, None)},
        "fact_state_production_monthly": {
            (6, WV, date(2024, 2, 1), 87_000.0, None, "EIA"),
            (8, WV, date(2024, 4, 1), 30_000.0, None, "EIA"),
        },
    }
    assert len(after["fact_state_production_monthly"]) == 8


def test_failed_run_commits_nothing_and_retry_is_idempotent(
    spark, first, tmp_path, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("the disk is gone")

    inputs = write_inputs(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(well_load, "resolve_foreign_keys", raise_disk_error)
        run_test_etl(spark, inputs, tmp_path, apply_schema=True)
    assert list(tmp_path.glob("warehouse/fact_state_production_monthly/*/*/*.parquet"))
    assert not Warehouse(spark, f"{tmp_path}/warehouse").layouts
    assert not (tmp_path / "processed").exists()

    for _ in range(2):
        rerun = run_test_etl(spark, inputs, tmp_path, apply_schema=True)
        assert snapshot_warehouse(rerun.warehouse.reopen()) == snapshot_warehouse(
            first.warehouse
        )


@pytest.mark.parametrize(
    ("oil", "state", "complaint"),
    [
        ("Date,Ohio\nFeb 2024,1", "NY", "no_month_column"),
        ("Month,Ohio\njunk,1", "NY", "bad_month"),
        ('Month,Ohio\nFeb 2024,1"2"3', "NY", "bad_rate"),
        ("Month,Ohio\nFeb 2024,W", "NY", "bad_rate"),
        ("Month,Ohio\nFeb 2024,1\n2024-02-15,1", "NY", "repeated_key"),
        ("Month,Ohio\nFeb 2024,1", "ZZ", "no state with the code ZZ"),
    ],
)
def test_strict_mode_raises_on_invalid_input(
    spark, loaded, tmp_path, oil, state, complaint
):
    inputs = replace(write_inputs(tmp_path, oil=oil), registry_state=state)
    with pytest.raises(ValueError, match=complaint):
        run_test_etl(spark, inputs, tmp_path, strict=True)
    assert loaded.reopen().version == loaded.version


def test_registry_csv_with_unclosed_quote_commits_nothing(spark, loaded, tmp_path):
    inputs = write_inputs(tmp_path, records='007,"Torn\n008,Whole\n')
    with pytest.raises(ValueError, match="registry_csv has a quote"):
        run_test_etl(spark, inputs, tmp_path)
    assert loaded.reopen().version == loaded.version


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ((2, "NY", "B"), "repeats a code"),
        ((1, "WV", "B"), "repeats an id"),
        ((2,), "has a null"),
    ],
)
def test_rejects_states_with_duplicate_keys_or_nulls(
    spark, tmp_path, second, complaint
):
    write_table(tmp_path / "states.parquet", STATE, [(1, "NY", "A"), second])
    inputs = replace(write_inputs(tmp_path), states=f"{tmp_path}/states.parquet")
    with pytest.raises(ValueError, match=complaint):
        run_test_etl(spark, inputs, tmp_path, apply_schema=True)


def test_run_requires_schema_and_one_source_per_input(spark, tmp_path):
    with pytest.raises(LookupError, match="apply the schema"):
        run_test_etl(spark, write_inputs(tmp_path), tmp_path)
    with pytest.raises(ValueError, match="both oil and gas"):
        EtlInputs(oil_csv="oil.csv", registry="registry")
    with pytest.raises(ValueError, match="registry"):
        EtlInputs(deliveries="deliveries")


def test_seeding_inserts_only_missing_states_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    _, existing_rows = run_sql(awkward_dir, "FROM dim_state")
    missing_states = sorted(
        (US_STATES[code], code) for code in US_STATES.keys() - {"NY", "WV", "IL"}
    )
    new_rows = [
        (i, code, name)
        for i, (name, code) in enumerate(missing_states, max(existing_rows)[0] + 1)
    ]
    for _ in range(2):
        states_df = JOBS["create_and_seed_warehouse"](spark, awkward_dir, str(tmp_path))
        assert_same_rows(collect_rows(states_df), existing_rows + new_rows)

    assert len(US_STATES) == 51
    for table in WAREHOUSE_TABLES[1:]:
        table_df = Warehouse(spark, str(tmp_path)).read(table)
        assert (table_df.columns, table_df.count()) == (table.columns, 0)
    assert spark.table("vw_wells_by_county").count() == 0


def test_landing_appends_files_with_sequential_ids(spark, tmp_path):
    inputs = write_inputs(tmp_path)
    data_dir = f"{tmp_path}/data"
    file_args = ["--oil-csv", inputs.oil_csv, "--gas-csv", inputs.gas_csv]
    for state in ("NY", "WV"):
        registry_args = [
            "--registry-csv",
            inputs.registry_csv,
            "--registry-state",
            state,
        ]
        main(["land", data_dir, *file_args, *registry_args], spark)

    records_df = JOBS["clean_wells"](spark, data_dir).select("record_id", "state_code")
    assert sorted(collect_rows(records_df)) == list(
        enumerate(["NY"] * 10 + ["WV"] * 10, 1)
    )
    delivery_counts_df = (
        JOBS["production_monthly"](spark, data_dir).groupBy("delivery_id").count()
    )
    assert sorted(collect_rows(delivery_counts_df)) == [(1, 9), (2, 9)]


def test_cli_runs_etl_report_and_sql_commands(spark, tmp_path, capsys):
    inputs = write_inputs(tmp_path)
    warehouse_dir = f"{tmp_path}/warehouse"
    file_args = ["--oil-csv", inputs.oil_csv, "--gas-csv", inputs.gas_csv]
    file_args += ["--registry-csv", inputs.registry_csv]
    with pytest.raises(SystemExit, match="apply the schema"):
        main(["etl", warehouse_dir, *file_args], spark)
    main(
        [
            "etl",
            warehouse_dir,
            *file_args,
            "--apply-schema",
            "--areas",
            "West Virginia",
        ],
        spark,
    )
    main(["trailing_totals", warehouse_dir, "--months", "2"], spark)
    assert "WV total last 2 months" in capsys.readouterr().out

    query = "SELECT count(*) AS n FROM fact_state_production_monthly"
    main(["sql", warehouse_dir, query, "--save", f"{tmp_path}/answer"], spark)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(4,)]
