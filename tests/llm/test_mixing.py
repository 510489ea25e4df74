"""Test token budgets against hand-computed values, and draws against a prefix of all epochs."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, split_words
from wellstead.llm.mixing import MixtureLevel, sample_mixture

LEVELS = [
    MixtureLevel("language", "lang", {"en": 2, "de": 1, "fr": 1, "xx": 0}),
    MixtureLevel("site", "source", {"big": 1, "small": 3}),
]


def generate_docs_for_leaves(tokens_by_leaf: dict[tuple, int]) -> list[tuple]:
    """Generate documents whose ``n_chars`` sum to the given total for each (language, source)."""
    rng, rows = Random(1), []
    for leaf, remaining_tokens in tokens_by_leaf.items():
        while remaining_tokens:
            size = min(remaining_tokens, rng.randint(1, 20))
            rows.append((len(rows), "text", *leaf, size))
            remaining_tokens -= size
    return rows


def test_shortfall_is_reallocated_to_siblings_first_and_leaves_sample_a_prefix(
    spark, as_if_large, plan_log
):
    tokens_by_leaf = {
        ("en", "big"): 3000,
        ("en", "small"): 50,
        ("de", "big"): 300,
        ("de", None): 300,
    }
    docs = create_documents_df(
        spark,
        generate_docs_for_leaves(
            tokens_by_leaf | {("fr", "big"): 100, ("xx", "big"): 500}
        ),
    )
    mixture = sample_mixture(
        docs, LEVELS, total_tokens=2300, max_epochs=2, tokens="n_chars"
    )
    # French supplies only 200 of its 575-token target, so the remaining 2100 are split 2:1. Within
    # English, the small source supplies 100 of its 1050, and only its sibling covers the shortfall.
    budgets = {
        ("en", "big"): 1300,
        ("en", "small"): 100,
        ("de", "big"): 350,
        ("de", None): 350,
    }
    budgets |= {("fr", "big"): 200, ("xx", "big"): 0}
    assert {tuple(row.path): row.budget for row in mixture.budgets.collect()} == budgets

    expected = []
    all_draws = sample_mixture(
        docs, LEVELS, total_tokens=10**15, tokens="n_chars"
    ).draws.collect()
    assert sum(draw.n_taken for draw in all_draws) == 2 * (
        sum(tokens_by_leaf.values()) + 100
    )
    for draw in sorted(all_draws, key=lambda draw: (draw.epoch, draw.place)):
        if n_taken := min(draw.n_tokens, budgets[tuple(draw.path)]):
            expected.append((draw.row.doc_id, draw.epoch, n_taken))
            budgets[tuple(draw.path)] -= n_taken
    actual = [
        (draw.row.doc_id, draw.epoch, draw.n_taken) for draw in mixture.draws.collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert len({draw.place for draw in all_draws}) == len(all_draws)
    assert not [
        step for step in plan_log.steps() if "Python" in step or "InArrow" in step
    ]


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = generate_docs_for_leaves(
        {("en", "big"): 900, ("de", "big"): 900, ("fr", "big"): 900}
    )

    def collect_sample(rows: list[tuple], seed: int) -> list[tuple]:
        sampled_df = sample_mixture(
            create_documents_df(spark, rows),
            LEVELS[:1],
            1001,
            seed=seed,
            tokens="n_chars",
        ).draws
        return sorted(sampled_df.select("row.doc_id", "n_taken").collect())

    baseline = collect_sample(rows, seed=1)
    assert sum(n_taken for _, n_taken in baseline) == 1001
    assert (
        collect_sample(rows[::-1], seed=1) == baseline != collect_sample(rows, seed=2)
    )


def test_full_epoch_samples_each_edge_case_row_with_words_once(spark):
    draws = sample_mixture(
        create_documents_df(spark, EDGE_CASE_ROWS), LEVELS
    ).draws.collect()
    expected = [
        (doc_id, len(split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
        if split_words(text)
    ]
    assert Counter((draw.row.doc_id, draw.n_taken) for draw in draws) == Counter(
        expected
    )
    assert {(draw.epoch, draw.row.epoch) for draw in draws} == {(0, "epoch")}


def test_duplicate_rows_split_remaining_budget(spark):
    sampled_df = sample_mixture(
        create_documents_df(spark, [(1, "a b c d e")] * 2), LEVELS[:1], total_tokens=6
    ).draws
    assert [draw.n_taken for draw in sampled_df.collect()] == [3, 3]


def test_empty_input_returns_no_draws_and_negative_weights_raise(spark):
    assert sample_mixture(create_documents_df(spark, []), LEVELS).draws.collect() == []
    with pytest.raises(ValueError, match="negative"):
        sample_mixture(
            create_documents_df(spark, []),
            [MixtureLevel("language", "lang", {"en": -1})],
        )
