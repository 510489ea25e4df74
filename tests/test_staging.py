"""Tests for shuffle volume, block partitioning and staging cleanup in large loads."""

from datetime import datetime
from random import Random

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    write_table,
    write_tables,
)
from wellstead.catalog import JOBS
from wellstead.crosscheck import render_statement
from wellstead.operators.joins import lookup_join
from wellstead.operators.merge import checkpoint_with_keys
from wellstead.operators.staging import (
    BLOCK_COLUMN,
    BlockPartitioning,
    colocated_lookup,
    staging,
)
from wellstead.runtime import BROADCAST_KEYS_SETTING, ROWS_PER_TASK_SETTING
from wellstead.schema import REGISTRY, STATE


def test_large_load_does_not_shuffle_full_records(spark, tmp_path, plan_log):
    # Synthetic records for 100 wells. The random 1,000-byte names dominate the row size.
    rng, sent_at = Random(1), datetime(2025, 1, 1)
    records = [
        (
            n,
            sent_at,
            "NY",
            f"w{n % 100}",
            rng.randbytes(500).hex(),
            f"C{n % 30}",
            f"O{n % 70}",
        )
        for n in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, {STATE: [(1, "NY", "New York")]}, leave_out=REGISTRY
    )
    n_files = 2 * spark.sparkContext.defaultParallelism
    for n in range(n_files):
        path = tmp_path / f"{REGISTRY.name}.parquet" / f"{n}.parquet"
        write_table(path, REGISTRY, records[n::n_files])

    broadcast_states_only_conf = {
        ROWS_PER_TASK_SETTING: 200,
        BROADCAST_KEYS_SETTING: 100,
    }
    with settings(spark, LARGE_SCALE_CONF | broadcast_states_only_conf):
        changes_df = JOBS["etl_incremental_run"](spark, data_dir)
        assert_matches_sql(
            changes_df, data_dir, render_statement("etl_incremental_run")
        )
    assert 0 < plan_log.shuffled_bytes() < 1000 * len(records) / 2


def test_block_size_is_bounded_and_colocated_lookup_matches_lookup_join(
    spark, as_if_large
):
    df = spark.range(300, numPartitions=2).selectExpr("id", "nullif(id % 7, 0) AS key")
    lookup_df = spark.range(5).selectExpr("nullif(id, 0) AS key", "-id AS value")
    with staging(spark) as stage:
        partitioning = BlockPartitioning(stage, df)
        staged_df = partitioning.save(df)
        assert (
            max(size for _, size in staged_df.groupBy(BLOCK_COLUMN).count().collect())
            <= 40
        )
        actual_df = colocated_lookup(
            staged_df, partitioning.fetch(staged_df, lookup_df, ["key"]), ["key"]
        )
        expected_df = lookup_join(df, lookup_df, "key")
        assert_same_rows(
            collect_rows(actual_df.select(*expected_df.columns)),
            collect_rows(expected_df),
        )


def test_staging_restores_session_tables_and_config(spark, as_if_large):
    df = spark.range(100)
    initial_state = collect_rows(spark.sql("SHOW TABLES")), spark.conf.getAll
    with staging(spark) as stage:
        assert BlockPartitioning(stage, df).save(df).count() == 100
    assert (collect_rows(spark.sql("SHOW TABLES")), spark.conf.getAll) == initial_state


def test_batch_key_size_is_measured_during_block_write(spark, as_if_large):
    df = spark.range(100)
    with staging(spark) as stage:
        _, keys = checkpoint_with_keys(
            df, ["id"], BlockPartitioning(stage, df).save, only_small=True
        )
    assert keys is None
