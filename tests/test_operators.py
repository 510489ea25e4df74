"""Compare the generic operators with plain Python on the small-data and large-data code paths."""

import random
import statistics
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import (
    assert_same_rows,
    brute_force_components,
    get_executed_plan,
    collect_rows,
    settings,
)
from wellstead.operators import constraints, merge
from wellstead.operators.graphs import connected_components, resolve_successor_chains
from wellstead.operators.joins import lookup_join, semi_join, anti_join
from wellstead.operators.numbering import assign_surrogate_keys, add_row_numbers
from wellstead.operators.periods import filter_trailing_months
from wellstead.operators.sequences import (
    with_sequence_position,
    exact_median_per_key,
    runs,
)
from wellstead.operators.similarity import find_single_edit_edges
from wellstead.schema import RangeConstraint, Table

PRICES = Table("prices", "id bigint, item string, price double", natural_key=("item",))


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def events():
    """Return (key, step, value) rows skewed towards one hot key and the null key."""
    rng = random.Random(5)
    keys = ["hot"] * 400 + [None] * 150 + [f"k{rng.randrange(60)}" for _ in range(200)]
    steps = rng.sample(range(10_000), len(keys))
    return [
        (key, step, rng.choice([1.0, 1.0, 1.0, 2.0, None]))
        for key, step in zip(keys, steps)
    ]


def group_events_by_key(events) -> dict:
    sequences = defaultdict(list)
    for key, step, value in sorted(events, key=lambda event: event[1]):
        sequences[key].append((step, value))
    return sequences


def create_events_df(spark, events):
    return spark.createDataFrame(events, "key string, step bigint, value double")


def test_sequence_position_adds_position_size_and_neighbours(spark, events, any_size):
    expected = []
    for key, sequence in group_events_by_key(events).items():
        steps = [None, *(step for step, _ in sequence), None]
        expected += [
            (key, steps[i], i, len(sequence), steps[i - 1], steps[i + 1])
            for i in range(1, len(steps) - 1)
        ]
    result_df = with_sequence_position(
        create_events_df(spark, events), ["key"], ["step"], ["step"]
    )
    columns = ["key", "step", "position", "group_size", "previous.step", "next.step"]
    assert_same_rows(collect_rows(result_df.select(*columns)), expected)


def test_hot_key_is_split_across_partitions(spark, events, as_if_large):
    result_df = with_sequence_position(
        create_events_df(spark, events), ["key"], ["step"]
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "hot"}) > 1


def test_runs_collapses_consecutive_equal_values(spark, events, any_size):
    expected = []
    for key, sequence in group_events_by_key(events).items():
        key_runs = [
            list(run) for _, run in groupby(sequence, key=lambda event: event[1])
        ]
        next_starts = [*(run[0][0] for run in key_runs[1:]), None]
        expected += [
            (key, *run[0], run_no, len(run), next_start)
            for run_no, (run, next_start) in enumerate(zip(key_runs, next_starts), 1)
        ]
    result_df = runs(create_events_df(spark, events), ["key"], ["step"], ["value"])
    columns = ["key", "step", "value", "run_no", "run_length", "next.step"]
    assert_same_rows(collect_rows(result_df.select(*columns)), expected)


def test_medians_are_exact(spark, events, any_size):
    rows = [(key, step, float(step % 97)) for key, step, _ in events]
    expected = [
        (key, len(sequence), statistics.median(value for _, value in sequence))
        for key, sequence in group_events_by_key(rows).items()
    ]
    assert_same_rows(
        collect_rows(
            exact_median_per_key(
                create_events_df(spark, rows), ["key"], "value", "step"
            )
        ),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_for_any_partitioning(
    spark, events, any_size, partitions
):
    numbered_df = add_row_numbers(
        create_events_df(spark, events).repartition(partitions), ["step"], "n"
    )
    steps = sorted(step for _, step, _ in events)
    assert sorted(collect_rows(numbered_df.select("n", "step"))) == list(
        enumerate(steps, 1)
    )


@pytest.mark.parametrize(
    ("stored_ids", "first"), [([], 1), ([3, 2**60], 2**60 + 1), ([-9], -8)]
)
def test_surrogate_keys_start_after_max_existing_key(spark, stored_ids, first):
    existing_df = spark.createDataFrame([(i,) for i in stored_ids], "id bigint")
    batch_df = spark.createDataFrame([("b",), ("a",)], "x string")
    result_df = assign_surrogate_keys(batch_df, existing_df, "id", ["x"])
    assert sorted(collect_rows(result_df)) == [("a", first), ("b", first + 1)]


def test_upsert_overwrites_with_null_and_keeps_ids(spark):
    existing_df = spark.createDataFrame([(4, "oil", 70.0), (9, "gas", 3.0)], PRICES.ddl)
    batch_df = spark.createDataFrame(
        [("oil", None, 1), ("tar", 5.0, 3), ("wax", 6.0, 2)],
        "item string, price double, seen int",
    )
    merged_df, _ = merge.upsert(existing_df, batch_df, PRICES, ["seen"])
    expected = [(4, "oil", None), (9, "gas", 3.0), (10, "wax", 6.0), (11, "tar", 5.0)]
    assert sorted(collect_rows(merged_df)) == expected
    assert (
        sorted(collect_rows(merge.upsert(merged_df, batch_df, PRICES, ["seen"])[0]))
        == expected
    )


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a")], "x bigint, y string")
    lookup_df = spark.createDataFrame(
        [(1, "a", "hit"), (1, None, "null")], "x int, y string, z string"
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["x", "y"])),
        [(1, "a", "hit"), (1, None, None), (2, "a", None)],
    )
    assert collect_rows(semi_join(df, lookup_df, ["x", "y"])) == [(1, "a")]
    assert_same_rows(
        collect_rows(anti_join(df, lookup_df, ["x", "y"])), [(1, None), (2, "a")]
    )


def test_aqe_splits_skewed_key_in_lookup_join_but_not_plain_join(spark, as_if_large):
    skewed_key = expr("if(id % 3 = 0, 0, id % 999)")
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    min_id_df = df.groupBy("key").agg(F.min("id").alias("lowest"))
    skew_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        plain_plan, lookup_plan = (
            get_executed_plan(
                joined_df.groupBy("key").agg(F.sum(col("id") - col("lowest")))
            )
            for joined_df in (
                df.join(min_id_df, "key", "left"),
                lookup_join(df, min_id_df, "key"),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in plain_plan


def test_connected_components_on_chain_star_and_random_graphs(spark, any_size):
    rng = random.Random(11)
    chain = rng.sample(range(1000), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, 2000 + leaf) for leaf in range(150)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(130)),
        *[(5000, 5000), (5001, 5002), (5002, 5001), (5001, 5002)],
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sorted(collect_rows(result_df)) == sorted(expected.items())


def test_finds_single_edits_at_every_position_of_long_string(spark):
    rng, texts, expected = random.Random(2), [], set()
    for position in range(257):
        for inserted, removed_count in (("x", 0), ("x", 1), ("", 1), ("xx", 2)):
            text = "".join(rng.choices("abcdé", k=256))
            edited = text[:position] + inserted + text[position + removed_count :]
            if edited != text:
                if inserted != "xx":
                    expected.add((len(texts), len(texts) + 1))
                texts += [text, edited]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    assert set(collect_rows(find_single_edit_edges(df, "text", "id"))) == expected


def test_successor_chains_resolve_to_final_node_or_null_on_cycle(spark):
    successors = {n: n + 1 for n in range(70)} | {
        100: 101,
        101: 102,
        102: 100,
        99: 100,
        200: 35,
    }
    edges_df = spark.createDataFrame(
        successors.items(), "node bigint, successor bigint"
    )
    expected = {n: (70, 70 - n) for n in range(70)} | {200: (70, 36)}
    expected |= dict.fromkeys([99, 100, 101, 102], (None, None))
    chains = resolve_successor_chains(edges_df, "node", "successor").collect()
    assert {row.node: (row.final, row.hops) for row in chains} == expected


def test_constraints_follow_sql_null_semantics(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("a", 5.1), (None, None), (None, -5.0)], "key string, depth double"
    )
    assert collect_rows(constraints.check_unique(df, ["key"])) == [("a", 2)]
    violations_df = constraints.check_not_null(df, ["key", "depth"])
    assert sorted(row.column_name for row in violations_df.collect()) == [
        "depth",
        "key",
        "key",
    ]
    assert collect_rows(
        constraints.check_ranges(df, [RangeConstraint("ck_depth", "depth", -5, 5)])
    ) == [("a", 5.1, "ck_depth", 5.1)]


def test_filter_trailing_months_rejects_zero_months(spark):
    with pytest.raises(ValueError, match="at least one month"):
        filter_trailing_months(spark.range(1), ["id"], "id", 0)
