"""Test quality metrics against a Python reference and the label model on votes of known accuracy."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from wellstead.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wellstead.llm.quality_rules import drop_low_quality, evaluate_quality

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_without_python_udfs(spark, plan_log):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "#<", "😀", "\n", "\r\n", "\n \n", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(80)]
    rows = [
        *enumerate([*texts, "a " * 5, "a " * 6, f"{LONG_TEXT}\n{LONG_TEXT}"]),
        *EDGE_CASE_ROWS,
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows)).verdicts
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in rows]
    assert_same_rows(collect_rows(quality_df.select("doc_id", *BASE_COLUMNS)), expected)
    assert quality_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert not [
        step for step in plan_log.steps() if "Python" in step or "InArrow" in step
    ]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = Random(2)
    accuracies = [(0.98, 0.9), (0.95, 0.8), (0.97, 0.7), (0.6, 0.5)]

    def simulate_votes(is_good: bool) -> list[int]:
        label = GOOD if is_good else BAD
        votes = (
            label if rng.random() < accuracy[not is_good] else -label
            for accuracy in accuracies
        )
        return [vote if rng.random() < 0.8 else ABSTAIN for vote in votes]

    vote_rows = [(simulate_votes(rng.random() < 0.7),) for _ in range(20_000)]
    model = LabelModel.fit(
        table(spark, vote_rows, votes=pa.list_(pa.int32())), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert sum(model.accuracies, ()) == pytest.approx(sum(accuracies, ()), abs=0.03)
    assert (
        model.chance([GOOD, GOOD, ABSTAIN, BAD])
        > 0.9
        > 0.1
        > model.chance([BAD, BAD, 0, GOOD])
    )


@pytest.mark.parametrize("n_junk", [0, 4])
def test_drops_only_low_quality_documents(spark, n_junk):
    rng = Random(3)
    clean_texts = [generate_text(rng, rng.randint(15, 200)) for _ in range(60)]
    corruptions = (" | ".join, lambda words: "!! ".join(words).upper(), "### ".join)
    junk_texts = [
        corrupt(generate_text(rng, 60).split()) for corrupt in corruptions * n_junk
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(clean_texts + junk_texts), (0, None), (None, clean_texts[0])]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")),
        [*enumerate(clean_texts), (None, clean_texts[0])],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).verdicts.collect() == []
