"""Test suffix arrays and repeated passage removal against brute-force implementations."""

import re
from collections import Counter, defaultdict
from itertools import compress, groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from wellstead.llm.repeated_passages import (
    cut_repeated_passages,
    remove_repeated_passages,
)
from wellstead.llm.suffix_array import compute_prefix_classes, build_suffix_arrays
from wellstead.llm.window_keys import BLOCK_BYTES, compute_keyed_runs

repetitive_bytes = st.builds(
    lambda pattern, repeats, suffix: bytes(pattern) * repeats + suffix,
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=25),
    st.integers(1, 4),
    st.binary(max_size=3),
)


@settings(deadline=None, database=None)
@given(st.lists(repetitive_bytes, max_size=4), st.integers(1, 20))
def test_suffixes_are_sorted_and_grouped_by_prefix(texts, length):
    suffixes = build_suffix_arrays(texts)
    classes = compute_prefix_classes(suffixes, length)
    for text, start in zip(texts, suffixes.starts):
        order = suffixes.order[start : start + len(text)] - start
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        windows = [text[i : i + length] for i in range(len(text) - length + 1)]
        window_classes = classes[start : start + len(windows)]
        assert (
            len(set(zip(windows, window_classes)))
            == len(set(windows))
            == len(set(window_classes))
        )


@settings(deadline=None, database=None)
@given(repetitive_bytes.filter(len), st.data())
def test_runs_cover_each_window_once_and_equal_windows_share_key(text, data):
    length = data.draw(st.integers(1, len(text)))
    offset = BLOCK_BYTES - 7
    runs = compute_keyed_runs(text, offset, length, data.draw(st.integers(1, length)))
    keys_by_window, starts = defaultdict(set), []
    for start, stop, key, _ in zip(*runs):
        for i in range(start - offset, stop - offset):
            keys_by_window[text[i : i + length]].add(key)
            starts.append(i)
    assert starts == list(range(len(text) - length + 1))
    assert all(len(keys) == 1 for keys in keys_by_window.values())


def brute_force_repeated_spans(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = [False] * length
        runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[doc_id, len(text), spans, bytes(compress(text, keep_mask))] += 1
    return results


def collect_span_results(df) -> Counter:
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark, plan_log):
    rng = Random(1)
    long_text = generate_text(rng, 2500)
    passage = generate_text(rng, 90)
    texts = [
        long_text,
        long_text,
        replace_random_words(rng, long_text, 30),
        passage + generate_text(rng, 9) + passage,
    ]
    texts += [
        generate_text(rng, 80) + passage + generate_text(rng, 80) for _ in range(5)
    ]
    texts += [
        "x" * 399,
        "x" * 399,
        "y" * 400,
        "z" * 401,
        "ab" * 9000,
        generate_text(rng, 300),
    ]
    texts += [
        *(f"{marker}{long_text[:390]}{marker}" for marker in "<>"),
        LONG_TEXT[1000:80_000],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, generate_text(rng, 100))] * 2]
    assert collect_span_results(
        cut_repeated_passages(create_documents_df(spark, rows))
    ) == brute_force_repeated_spans(rows, 400)
    assert plan_log.unscalable_steps() == []


def test_skewed_passage_matches_brute_force_when_sharded(spark, as_if_large):
    rng = Random(2)
    partial_window = generate_text(rng, 20)[:40]
    rows = [
        (n, generate_text(rng, 3) + partial_window + generate_text(rng, 3))
        for n in range(150)
    ]
    result_df = cut_repeated_passages(
        create_documents_df(spark, rows), length=48, shard_copies=16
    )
    assert collect_span_results(result_df) == brute_force_repeated_spans(rows, 48)


def brute_force_remaining_text(
    rows: list[tuple], length: int, ngram_size: int
) -> Counter:
    def get_word_ngrams(text: bytes) -> list[tuple]:
        matches = list(re.finditer(rb"\S+", text))
        ngrams = (
            matches[i : i + ngram_size] for i in range(len(matches) - ngram_size + 1)
        )
        return [
            (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]

    def get_byte_windows(text: bytes) -> list[tuple]:
        return [
            (text[i : i + length], i, i + length) for i in range(len(text) - length + 1)
        ]

    texts = [(text or "").encode() for _, text in rows]
    windows_per_doc = [get_word_ngrams(text) + get_byte_windows(text) for text in texts]
    counts = Counter(window for windows in windows_per_doc for window, _, _ in windows)
    results = Counter()
    for (doc_id, original), text, windows in zip(rows, texts, windows_per_doc):
        removed = {
            i
            for window, start, stop in windows
            if counts[window] > 1
            for i in range(start, stop)
        }
        masked = bytes(0xFF if i in removed else byte for i, byte in enumerate(text))
        remaining = masked.decode(errors="ignore")
        if not removed or remaining.encode().strip():
            results[doc_id, remaining if removed else original] += 1
    return results


def test_repeated_word_ngrams_match_brute_force_under_skew(spark, as_if_large):
    rng = Random(3)
    shared_passage = generate_text(rng, 14)
    long_text = generate_text(rng, 900)
    texts = [
        f"{generate_text(rng, 3)} {shared_passage} {generate_text(rng, 3)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 90),
        "\t\n".join(shared_passage.split()),
    ]
    texts += [
        "a b " * 5000,
        "a " * 12,
        "b " * 13,
        *(f"{n}{'é' * 90}{n}" for n in range(2)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS[:-1]]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), 150, shard_copies=16, words=12
    )
    actual = Counter((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert actual == brute_force_remaining_text(rows, 150, 12)


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, "A shared partä!", "en"),
        (2, "B shared partö?"),
        (3, " shared part "),
        (4, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (5, "")])
    deduplicated_df = remove_repeated_passages(docs_df, length=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id, row.text, row.lang, row.spans) for row in deduplicated_df.collect()
    ) == [
        (1, "A!", "en", "spans"),
        (2, "B?", None, "spans"),
        (4, None, None, "spans"),
        (5, "", None, "spans"),
    ]


def test_empty_input_returns_no_rows_and_zero_length_raises(spark):
    assert cut_repeated_passages(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cut_repeated_passages(create_documents_df(spark, []), length=0)
