"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import assert_same_rows, brute_force_components, collect_rows
from wellstead.llm import jaccard_join
from wellstead.llm.arrays import lengths_to_offsets
from wellstead.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from wellstead.llm.prefix_filter import SetSimilarityJoin


def build_shingle_set(text: str | None) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list, threshold=Fraction(4, 5)
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    sets = [build_shingle_set(row[1]) for row in rows]
    edges = brute_force_similar_pairs(sets)
    component = brute_force_components(range(len(rows)), edges)
    degree = Counter(sum(edges, ()))

    def get_component_id(node: int) -> int | None:
        ids = (
            rows[other][0] for other in component if component[other] == component[node]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(sets[i]), get_component_id(i), degree[i])
        for i, row in enumerate(rows)
    ]


def generate_near_duplicate_rows(rng: Random, group_sizes: list[int]) -> list[tuple]:
    footer = generate_text(rng, 12)
    texts = [
        replace_random_words(rng, original, rng.randrange(5))
        for size in group_sizes
        for original in [f"{generate_text(rng, rng.randint(40, 120))} {footer}"] * size
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_filter_join_returns_each_similar_pair_exactly_once(sets, threshold):
    sizes = np.array([len(tokens) for tokens in sets])
    all_indices = np.arange(len(sets))
    join = SetSimilarityJoin(
        np.concatenate(list(map(sorted, sets))),
        lengths_to_offsets(sizes),
        sizes,
        threshold,
    )
    actual = [
        (other, probe, overlap)
        for probe, *matches in join.similar(all_indices, all_indices)
        for other, overlap in zip(*matches)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in brute_force_similar_pairs(sets, threshold)
    ]


def test_groups_and_degrees_match_brute_force(spark, plan_log):
    letters = " ".join("abcdefghijklmno")
    # Sets of 8, 10 and 11 shingles: the similarity of the first two is exactly the threshold.
    edge_cases = [letters[:23], letters[:27], letters, "One  ID", "one\nid", "É", "é"]
    rows = [
        *generate_near_duplicate_rows(Random(1), [1, 1, 2, 3, 9, 20]),
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 500),
    ]
    assert_same_rows(
        collect_rows(find_similarity_groups(create_documents_df(spark, rows))),
        brute_force_groups(rows),
    )
    assert plan_log.unscalable_steps() == []


def test_split_bundles_return_each_pair_of_distinct_sets_once(spark, as_if_large):
    rows = generate_near_duplicate_rows(Random(2), [60, 4, 2])
    min_id_by_set = {build_shingle_set(text): doc_id for doc_id, text in reversed(rows)}
    sets = sorted(min_id_by_set, key=min_id_by_set.get)
    expected = [
        (
            min_id_by_set[sets[a]],
            min_id_by_set[sets[b]],
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in brute_force_similar_pairs(sets, Fraction(7, 10))
    ]
    small_task_config = SimilarityConfig(
        threshold=0.7, block_bytes=4000, bundle_nodes=6
    )
    pairs_df = find_similar_pairs(
        create_documents_df(spark, rows + rows[:1] * 30), small_task_config
    )
    assert_same_rows(collect_rows(pairs_df), expected)


def test_deduplication_keeps_one_row_per_group_including_large_groups(spark):
    rows = [*generate_near_duplicate_rows(Random(3), [120, 3, 1]), *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(bundle_nodes=8))
    expected = {
        row
        for row, group in zip(rows, brute_force_groups(rows))
        if group[0] == group[2]
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")), list(expected)
    )


def test_degrees_are_exact_in_large_groups_of_varying_similarity(spark, as_if_large):
    rows = [*generate_near_duplicate_rows(Random(4), [150, 90, 2]), *EDGE_CASE_ROWS]
    groups_df = find_similarity_groups(
        create_documents_df(spark, rows), SimilarityConfig(bundle_nodes=8)
    )
    assert_same_rows(collect_rows(groups_df), brute_force_groups(rows))


def test_highly_similar_documents_are_fully_connected_without_pairwise_comparison(
    spark, monkeypatch
):
    # Every word is replaced in some near-duplicate, so each anchor is missing from a few documents.
    words = [f"word{i}" for i in range(120)]
    rows = [
        (n, " ".join([*words[: n % 120], f"x{n}", *words[n % 120 + 1 :]]))
        for n in range(1800)
    ]
    original_fn = jaccard_join._meetings
    candidate_counts = []

    def record_candidate_count(*args):
        candidate_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(jaccard_join, "_meetings", record_candidate_count)
    groups_df = find_similarity_groups(
        create_documents_df(spark, rows), SimilarityConfig(bundle_nodes=12)
    )
    assert sorted(collect_rows(groups_df)) == [(n, 116, 0, 1799) for n in range(1800)]
    assert candidate_counts == [0]


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(create_documents_df(spark, [])).collect() == []
