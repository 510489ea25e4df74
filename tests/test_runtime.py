"""Tests for the shared checkpoint directory and recovery from executor loss."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_rows
from wellstead.operators.numbering import add_row_numbers
from wellstead.runtime import (
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
    scratch_tables,
    get_shared_dir,
)


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session("yarn", None))
    session = create_mock_session("yarn", "hdfs:///scratch")
    assert get_shared_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(get_shared_dir(create_mock_session("local[2]", None))).is_dir()


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    df = checkpoint(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.iterdir()) - paths_before
        and df.count() == 3
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_large):
    # The key is nondeterministic, so any recomputation produces different values.
    random_key = expr("reflect('java.util.UUID', 'randomUUID')")
    numbered_df = add_row_numbers(
        spark.range(500).withColumn("key", random_key), ["key"], "n"
    )
    rows_before = sorted(collect_rows(numbered_df))

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(collect_rows(numbered_df.select("*"))) == rows_before
    assert [n for _, _, n in sorted(rows_before, key=lambda row: row[1])] == list(
        range(1, 501)
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(9).count, lambda: "quick") == [
        9,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(9).count, lambda: 1 / 0)


def test_scratch_tables_are_deleted_on_exit_but_checkpoints_remain(spark):
    with scratch_tables(spark) as save:
        scratch_df = save(spark.range(3))
        checkpointed_df = checkpoint_as_table(scratch_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert scratch_df.inputFiles() and checkpointed_df.count() == 3
