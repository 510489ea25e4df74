"""Tests for file readers, exports and multi-table transactions."""

import csv
import json
from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit

from tests.support import get_executed_plan, collect_rows, settings, write_table
from wellstead.functions.geo import geometry
from wellstead.plans.rates.jobs import oil_volumes
from wellstead.plans.registry.jobs import clean_wells
from wellstead.plans.wells.directory import read_directory
from wellstead.plans.wells.jobs import well_directory
from wellstead.runtime import PARTITION_BYTES_SETTING, PARTITIONS_SETTING
from wellstead.schema import DELIVERIES, REGISTRY_HEADERS, Table
from wellstead.sources.exports import export_csv, export_parquet
from wellstead.sources.files import HadoopFileSystem
from wellstead.sources.geojson import export_geojson
from wellstead.sources.rate_files import read_rate_files
from wellstead.sources.registry_csv import read_registry_csv
from wellstead.sources.table_set import ConcurrentCommitError, TableStore

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_CELLS = [
    "007",
    "  padded\t",
    'say "hi", then \\"',
    '"',
    "ends in \\",
    "two\nlines",
    "three\r\nlines\rhere",
    "API_WellNo,#not a comment",
    "Île \U0001d49c",
    "x" * 70_000,
]
STOCK = Table(
    "stock", "item string, amount bigint", ("item",), partitioned_by=("item",)
)


def write_csv(path, header, rows, line_terminator="\n", encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])


def test_registry_files_with_different_schemas_preserve_values_and_row_order(
    spark, tmp_path
):
    records = [
        [EDGE_CASE_CELLS[(row + column) % 10] for column in range(9)]
        for row in range(30)
    ]
    reordered_records = [["ignored", *reversed(record)] for record in records[10:12]]
    write_csv(
        tmp_path / "a [1] 50%.csv", REGISTRY_HEADERS, records[:10], "\r\n", "utf-8-sig"
    )
    write_csv(
        tmp_path / "b.csv", ["Remarks", *reversed(REGISTRY_HEADERS)], reordered_records
    )
    write_csv(tmp_path / "c.csv", REGISTRY_HEADERS, [])
    write_csv(
        tmp_path / "d.csv", REGISTRY_HEADERS, [*records[12:], ["NA", ""], [""] * 9]
    )

    expected = enumerate([*records, [None] * 9, [None] * 9], 1)
    registry_df = read_registry_csv(spark, str(tmp_path)).orderBy("source_order")
    assert collect_rows(registry_df) == [
        (row_number, *record) for row_number, record in expected
    ]


def test_registry_row_order_is_preserved_across_input_splits(spark, tmp_path):
    header = [*REGISTRY_HEADERS, "", "county"]
    write_csv(tmp_path / "big.csv", header, [[n] * 11 for n in range(900)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        registry_df = read_registry_csv(spark, str(tmp_path))
    actual = sorted(collect_rows(registry_df.select("source_order", "county")))
    assert actual == [(n + 1, str(n)) for n in range(900)]


def test_input_split_can_start_inside_quoted_field(spark, tmp_path):
    rng = Random(1)
    tokens = ["a", ",", '"', '","', "\n", "\n\n", "\r\n", "API_WellNo"]
    records = [
        ["x".join(rng.choices(tokens, k=3)) for _ in range(9)] for _ in range(40)
    ]
    records += [["".join(rng.choices(tokens, k=200))] * 9, ["plain"] * 9]
    write_csv(tmp_path / "big.csv", REGISTRY_HEADERS, records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        registry_df = read_registry_csv(spark, str(tmp_path))
    assert sorted(collect_rows(registry_df)) == [
        (row_number, *record) for row_number, record in enumerate(records, 1)
    ]


def test_handles_blank_lines_mixed_line_endings_and_unescaped_quotes(spark, tmp_path):
    text = (
        "\n"
        + ",".join(REGISTRY_HEADERS)
        + '\n1,5" pipe,,,,,,,a\r\n\r\n2,,,,,,,,"b"\r\n'
    )
    (tmp_path / "mixed.csv").write_bytes(text.encode())
    registry_df = read_registry_csv(spark, str(tmp_path)).select(
        "source_order", "well_name", "dt_mod"
    )
    assert sorted(collect_rows(registry_df)) == [(1, '5" pipe', "a"), (2, None, "b")]


@pytest.mark.parametrize("later", ["3,plain", '3,"Acme, Inc."'])
def test_unclosed_quote_raises_with_file_name(spark, tmp_path, later):
    lines = [",".join(REGISTRY_HEADERS), "1,fine", '2,"unclosed', later, "4,last"]
    (tmp_path / "torn.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="torn.csv has a quote that is never closed"):
        read_registry_csv(spark, str(tmp_path))


def test_csv_export_round_trips_exactly(spark, tmp_path):
    records = [(cell,) * 9 for cell in EDGE_CASE_CELLS]
    export_csv(
        spark.createDataFrame(records, list(REGISTRY_HEADERS)), f"{tmp_path}/registry"
    )
    registry_df = read_registry_csv(spark, f"{tmp_path}/registry").orderBy(
        "source_order"
    )
    assert collect_rows(registry_df.drop("source_order")) == records


@pytest.mark.parametrize("absent", ["API_WellNo", "Dt_Mod"])
def test_registry_file_missing_column_raises_with_file_name(spark, tmp_path, absent):
    write_csv(tmp_path / "good.csv", REGISTRY_HEADERS, [["1"] * 9])
    write_csv(
        tmp_path / "short.csv",
        [h for h in REGISTRY_HEADERS if h != absent],
        [["1"] * 8],
    )
    with pytest.raises(
        ValueError, match=f"short.csv lacks required columns: {absent}$"
    ):
        read_registry_csv(spark, str(tmp_path))


def test_registry_table_missing_column_raises(spark, tmp_path):
    write_table(
        tmp_path / "well_registry.parquet", Table("", "record_id bigint"), [(1,)]
    )
    with pytest.raises(ValueError, match="lacks required columns: .*api_wellno"):
        clean_wells(spark, str(tmp_path))


def test_rate_files_are_paired_by_directory(spark, tmp_path):
    for name, text in {
        "b/oil.csv": '\ufeff"B,C",D',
        "a/oil.csv": "A",
        "a/gas.csv": "G",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    timestamp = datetime(2011, 12, 30, 12)
    deliveries_df = read_rate_files(
        spark, f"{tmp_path}/*/oil.csv", f"{tmp_path}/*/gas.csv", timestamp
    )
    assert sorted(collect_rows(deliveries_df)) == [
        (1, timestamp, "A", "G"),
        (2, timestamp, "B C,D", None),
    ]
    with pytest.raises(ValueError, match="only one file"):
        read_rate_files(spark, f"{tmp_path}/a/*.csv", f"{tmp_path}/a/gas.csv")


def test_oil_volumes_reads_files_with_different_schemas_from_glob(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Month,Ohio Crude Oil,Utah Crude Oil\nFeb 2024,1,junk\n"
    )
    (tmp_path / "b.csv").write_text("Ohio Crude Oil,Month\r\n2,2023-02-15")
    assert sorted(
        collect_rows(oil_volumes(spark, f"{tmp_path}/*.csv", include=["Ohio"]))
    ) == [
        (1, date(2024, 2, 1), "Ohio", 29_000.0),
        (2, date(2023, 2, 1), "Ohio", 56_000.0),
    ]


def test_rate_files_parse_identically_from_path_and_table(spark, tmp_path):
    # Synthetic file contents with stray quotes.
    csv_contents = [
        'Month,U.S.,Ohio\nFeb 2024,5",7',
        'Month,Ohio\nFeb 2024,1"2"3',
        'Month,Ohio,U.S.\nFeb 2024,1,"5\nJan 2024,1,5"',
        "",
    ]
    for index, text in enumerate(csv_contents):
        (tmp_path / f"file {index}.csv").write_text(text)
    deliveries = [
        (delivery_id, None, text) for delivery_id, text in enumerate(csv_contents, 1)
    ]
    write_table(tmp_path / "rate_deliveries.parquet", DELIVERIES, deliveries)

    for source in (str(tmp_path), f"{tmp_path}/*.csv"):
        volumes_df = oil_volumes(spark, source, f"{tmp_path}/out").select(
            "delivery_id", "oil_bbl"
        )
        assert sorted(collect_rows(volumes_df)) == [
            (1, 203_000),
            (3, 29_000),
            (3, 31_000),
        ]
        rejected_df = spark.read.parquet(
            f"{tmp_path}/out/rejects/refused_oil_files.parquet"
        )
        assert sorted(collect_rows(rejected_df)) == [
            (2, "oil", "bad_rate"),
            (4, "oil", "no_month_column"),
        ]


def test_failed_rename_restores_previous_export(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/numbers.parquet"
    original_rename = HadoopFileSystem.rename

    def fail_pending_rename(fs: HadoopFileSystem, source: str, target: str) -> None:
        if "_pending" in source:
            raise OSError("power cut")
        original_rename(fs, source, target)

    export_parquet(spark.range(2), path)
    monkeypatch.setattr(HadoopFileSystem, "rename", fail_pending_rename)
    with pytest.raises(OSError, match="power cut"):
        export_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 2


def test_export_is_replaced_only_after_successful_write(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    export_parquet(spark.range(2), path)
    with pytest.raises(PySparkException, match="halfway"):
        export_parquet(
            spark.range(2).selectExpr("bigint(raise_error('halfway')) AS id"), path
        )
    doubled_df = spark.read.parquet(path).selectExpr("id * 2 AS id")

    assert sorted(collect_rows(export_parquet(doubled_df, path))) == [(0,), (2,)]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert sorted(collect_rows(spark.read.parquet(str(backup_path)))) == [(0,), (1,)]


@pytest.mark.parametrize("wanted", ["id < 0", "false", "id >= 75"])
def test_each_geojson_file_is_a_feature_collection_of_bounded_size(
    spark, tmp_path, wanted
):
    df = spark.range(100, numPartitions=4).filter(wanted)
    point = geometry("Point", array(col("id") / 7, lit(1.0)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        exported_df = export_geojson(
            df, f"{tmp_path}/map", point, ["id"], bundle_bytes=100
        )

    documents = [json.loads(file.read_text()) for file in tmp_path.glob("map/part-*")]
    assert {document["type"] for document in documents} == {"FeatureCollection"}
    assert all(len(document["features"]) <= 10 for document in documents)
    assert df.count() > 0 or len(documents) == 1
    actual_df = exported_df.selectExpr("properties.id", "geometry.coordinates[0]")
    assert sorted(collect_rows(actual_df)) == [(n, n / 7) for (n,) in collect_rows(df)]


def test_read_directory_pushes_down_state_filter(spark, sample_dir, tmp_path):
    directory_df = well_directory(spark, sample_dir, str(tmp_path))
    filtered_df = read_directory(
        spark, f"{tmp_path}/processed/well_directory.parquet", ["well_id"], "NY"
    )
    expected = [
        (row.well_id,) for row in directory_df.collect() if row.state_code == "NY"
    ]
    assert sorted(collect_rows(filtered_df)) == sorted(expected)
    assert "EqualTo(state_code,NY)" in get_executed_plan(filtered_df)


@pytest.fixture
def tables(spark, tmp_path) -> TableStore:
    store = TableStore(spark, f"{tmp_path}/tables")
    store.replace(STOCK, spark.createDataFrame([("a", 1), ("b", 2)], STOCK.ddl))
    store.commit()
    return store


def read_stock_rows(store: TableStore) -> list[tuple]:
    return sorted(collect_rows(store.reopen().read(STOCK)))


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tables):
    tables.append(STOCK, spark.createDataFrame([("c", 3)], STOCK.ddl))
    assert (tables.read(STOCK).count(), len(read_stock_rows(tables))) == (3, 2)
    tables.commit()
    assert len(read_stock_rows(tables)) == 3


def test_commit_conflicts_only_if_an_accessed_table_changed(tables):
    copy_table = Table("copy", STOCK.ddl)
    other_table = Table("other", STOCK.ddl)
    writer_txn = tables.reopen()
    reader_txn = tables.reopen()
    unrelated_txn = tables.reopen()
    writer_txn.append(STOCK, writer_txn.read(STOCK))
    reader_txn.replace(copy_table, reader_txn.read(STOCK))
    unrelated_txn.create(other_table)
    tables.append(STOCK, tables.read(STOCK))
    tables.commit()

    for stale_txn in (writer_txn, reader_txn):
        with pytest.raises(ConcurrentCommitError, match="stock"):
            stale_txn.commit()
    unrelated_txn.commit()
    assert other_table in tables.reopen() and len(read_stock_rows(tables)) == 4


def test_put_upserts_and_deletes_keys_in_affected_partitions_only(spark, tables):
    extra_rows = [(f"other {n}", n) for n in range(100)]
    tables.put(STOCK, spark.createDataFrame(extra_rows, STOCK.ddl))
    files_before = set(tables.read(STOCK).inputFiles())
    keys_df = spark.createDataFrame([("b",), ("c",)], "item string")
    tables.put(STOCK, spark.createDataFrame([("c", 3)], STOCK.ddl), keys_df)
    tables.commit()

    assert read_stock_rows(tables) == sorted([("a", 1), ("c", 3), *extra_rows])
    assert (
        len(files_before) == 8
        and len(files_before - set(tables.read(STOCK).inputFiles())) <= 2
    )
    with settings(spark, {PARTITIONS_SETTING: 3}):
        assert ("c", 3) in collect_rows(tables.reopen().read_around(STOCK, keys_df))


def test_partition_count_grows_with_table_size_on_next_full_rewrite(spark, tables):
    extra_rows = [(f"other {n}", n) for n in range(3000)]
    with settings(spark, {PARTITION_BYTES_SETTING: 1000}):
        for _ in range(2):
            tables.put(STOCK, spark.createDataFrame(extra_rows, STOCK.ddl))
    tables.commit()
    tables, files_before = tables.reopen(), set(tables.read(STOCK).inputFiles())
    tables.put(STOCK, spark.createDataFrame([("b", 5)], STOCK.ddl))
    tables.commit()

    assert read_stock_rows(tables) == sorted([("a", 1), ("b", 5), *extra_rows])
    assert (
        len(files_before) > 24
        and len(files_before - set(tables.read(STOCK).inputFiles())) == 1
    )


def test_branch_writes_do_not_modify_source_store(spark, tables, tmp_path):
    branch = tables.branch(f"{tmp_path}/branch")
    branch.put(STOCK, spark.createDataFrame([("a", 9)], STOCK.ddl))
    branch.commit()
    assert read_stock_rows(tables) == [("a", 1), ("b", 2)]
    assert read_stock_rows(tables.branch(branch.root)) == [("a", 9), ("b", 2)]


def test_append_rejects_mismatched_column_type(tables):
    with pytest.raises(TypeError, match="amount"):
        tables.append(STOCK, tables.read(STOCK).withColumn("amount", lit("many")))
