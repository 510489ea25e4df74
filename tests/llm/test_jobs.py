"""Test the jobs and the pipeline with production settings on sample and edge-case data."""

import hashlib
import re
import zlib
from collections import Counter
from random import Random
from string import ascii_letters

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
    replace_random_words,
)
from tests.llm.test_repeated_passages import brute_force_repeated_spans
from tests.support import assert_same_rows, collect_rows
from wellstead.crosscheck import render_statement
from wellstead.llm import jobs
from wellstead.runtime import checkpoint_as_table, run_concurrently

QUESTION = "Which of these made-up rivers is the longest one in all of the old world?"


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    columns = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=["doc_id", column]
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.mark.parametrize(
    ("job", "truth", "output", "fold", "accuracy"),
    [
        (jobs.quality_scores, ("labels", "quality"), "predicted", (4, 2), 0.99),
        (jobs.toxicity_scores, ("labels", "toxic"), "predicted", (5, 0), 0.98),
        (jobs.languages, ("documents", "lang"), "lang_pred", (4, 2), 0.99),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_documents(
    spark, data_root, job, truth, output, fold, accuracy
):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, *truth)
    rows = job(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(data_dir, "documents", "lang")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        sum(row[output] == labels[row.doc_id] for row in held_out_rows)
        >= accuracy * len(held_out_rows)
        > 0
    )


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.execute(render_statement("near_duplicates")).fetchall()
    assert_same_rows(collect_rows(jobs.near_duplicates(spark, sample_dir)), expected)


def count_repeated_ngram_bytes(texts: list[str | None], ngram_size: int) -> list[int]:
    """Count the bytes in each text covered by a word n-gram that occurs more than once overall."""
    ngrams_by_text = []
    for text in texts:
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        windows = (
            words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)
        )
        ngrams_by_text.append(
            [
                (b" ".join(w[0] for w in window), window[0], window[-1])
                for window in windows
            ]
        )
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram, _, _ in ngrams)
    return [
        len(
            {
                offset
                for ngram, first, last in ngrams
                if counts[ngram] > 1
                for offset in range(first.start(), last.end())
            }
        )
        for ngrams in ngrams_by_text
    ]


def test_repeated_passage_report_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = list(read_column_by_id(data_dir, "documents", "text").items())
    repeated_bytes_by_id = dict(
        zip(dict(texts), count_repeated_ngram_bytes([text for _, text in texts], 51))
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        + (repeated_bytes_by_id[doc_id], bool(spans or repeated_bytes_by_id[doc_id]))
        for doc_id, size, spans, remaining_bytes in brute_force_repeated_spans(
            texts, 400
        )
    ]
    assert_same_rows(
        collect_rows(jobs.repeated_passage_report(spark, data_dir)), expected
    )


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    verdicts = (
        jobs.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    agreements = [
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    ]
    assert sum(agreements) >= 0.99 * len(agreements) > 0


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_removes_all_injected_defects(spark, folder):
    rng = Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(12)]
    passage = f"<{generate_text(rng, 90)}>"
    texts = dict(enumerate(clean_texts)) | {
        20: " | ".join(generate_text(rng, 60).split()),
        21: clean_texts[0],
        22: replace_random_words(rng, clean_texts[1], 2),
        23: f"{generate_text(rng, 100)} {QUESTION.replace('rivers', 'river')}",
        2: f"{clean_texts[2]}1{passage}",
        3: f"{passage}2{clean_texts[3]}",
    }
    rows = [(doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()]
    create_documents_df(spark, [*rows, *EDGE_CASE_ROWS[:6]]).write.parquet(
        f"{folder}/documents.parquet"
    )

    expected = dict(enumerate(clean_texts)) | {
        2: f"{clean_texts[2]}1",
        3: f"2{clean_texts[3]}",
    }
    sampled_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "text", "n_chars", "epoch"
    )
    assert sorted(collect_rows(sampled_df)) == [
        (n, text, len(text), 0) for n, text in expected.items()
    ]


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, folder):
    # Synthetic passages: 51 words in 101 bytes, 50 words, and two of 30 words adjacent only once.
    over_limit = " ".join(ascii_letters[:51])
    at_limit, left, right = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in zip("flr", (50, 30, 30))
    )
    unchanged_texts = [
        f"ones {at_limit} two",
        f"threes {at_limit} ten",
        f"{left} {right}",
        f"{left} .",
        right,
    ]
    rows = list(
        enumerate(
            [
                f"ones {over_limit} two",
                f"threes {over_limit} ten",
                over_limit,
                *unchanged_texts,
            ]
        )
    )
    cleaned_df = corpus_pipeline.cut_repeats(
        spark, create_documents_df(spark, rows), folder
    )
    expected = [(0, "ones  two"), (1, "threes  ten"), *rows[3:]]
    actual = collect_rows(cleaned_df.select("doc_id", "text", "n_chars"))
    assert sorted(actual) == [(n, text, len(text)) for n, text in expected]


def test_report_flags_repeats_over_fifty_words_below_byte_threshold(spark, folder):
    # Synthetic passages: 51 words in 101 bytes, and 50 words.
    over_limit = " ".join(ascii_letters[:51])
    at_limit = " ".join(f"f{n}" for n in range(50))
    texts = [
        f"one {over_limit} two",
        f"six {over_limit} ten",
        f"one {at_limit} two",
        f"six {at_limit} ten",
        None,
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{folder}/documents.parquet"
    )
    report_df = jobs.repeated_passage_report(spark, folder).orderBy("doc_id")
    actual_df = report_df.select(
        "n_removed", "n_word_repeat_bytes", "has_repeated_passage"
    )
    assert collect_rows(actual_df) == [(0, 101, True)] * 2 + [(0, 0, False)] * 3


def test_texts_larger_than_an_arrow_batch_are_processed_intact(spark, folder):
    large_text = " ".join(f"word{i}" for i in range(250_000))
    rows = [(1, large_text), (2, f"{large_text} {QUESTION}"), (3, "a short one")]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")

    assert collect_rows(
        jobs.benchmark_leaks(spark, folder).select("doc_id", "distance")
    ) == [(2, 0)]
    groups_df = jobs.near_duplicates(spark, folder).select(
        "doc_id", "n_shingles", "component_id"
    )
    n_shingles_with_question = 249_996 + len(QUESTION.split())
    assert sorted(collect_rows(groups_df)) == [
        (1, 249_996, 1),
        (2, n_shingles_with_question, 1),
        (3, 1, 3),
    ]


def test_every_stage_handles_edge_cases_and_empty_input(spark, folder):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = checkpoint_as_table(edge_case_df.limit(0))
    input_id_counts = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    expected = {
        "quality_rules": Counter([905, 905, 907]),
        "near_duplicates": input_id_counts - Counter([905]),
        "repeated_passages": input_id_counts,
        "decontamination": input_id_counts,
        "mixing": input_id_counts - Counter([901, 902, 903, None]),
    }
    for name, stage in corpus_pipeline.STAGES:
        edge_case_result, empty_result = run_concurrently(
            spark,
            lambda: stage(spark, edge_case_df, folder),
            lambda: stage(spark, empty_df, folder),
        )
        assert (
            Counter(row.doc_id for row in edge_case_result.collect()) == expected[name]
        ), name
        assert empty_result.collect() == []
        assert (
            name == "mixing"
            or edge_case_result.dtypes == empty_result.dtypes == edge_case_df.dtypes
        )
