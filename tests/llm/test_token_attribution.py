"""Test token attribution against a brute-force reference built on Hugging Face tokenizers."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows
from wellstead.llm.token_attribution import (
    SENTENCE_PATTERN,
    attribute_tokens,
    concat_fields_with_sections,
)

CHARACTER_SELECTORS = {
    "first": lambda span: span[0],
    "middle": lambda span: span[len(span) // 2],
    "last": lambda span: span[-1],
}


def get_vocabulary_path(extension: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{extension}")


@pytest.fixture(scope="module")
def token_spans():
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("json")))
    tokenizer.encode_special_tokens = True
    return lambda text: [range(*span) for span in tokenizer.encode(text).offsets]


@pytest.mark.parametrize(
    "kind, rule", [("tiktoken", "first"), ("tiktoken", "middle"), ("json", "last")]
)
def test_attributes_tokens_to_sentences_by_rule(spark, token_spans, kind, rule):
    texts = [
        generate_text(Random(1), 60),
        "Hi!?  Version 2.5 is out.\n\n\n漢字。😀 <|endoftext|>...  ",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        tokens = token_spans(text or "")
        sections = [
            range(*match.span()) for match in SENTENCE_PATTERN.finditer(text or "")
        ]
        assert sum(map(len, sections)) == len(text or "")
        for index, section in enumerate(sections):
            start, stop = section.start, section.stop
            n_tokens = sum(
                CHARACTER_SELECTORS[rule](token) in section for token in tokens
            )
            n_crossing = sum(
                0 < min(t.stop, stop) - max(t.start, start) < len(t) for t in tokens
            )
            expected.append(
                (
                    doc_id,
                    "sentence",
                    index,
                    start,
                    stop,
                    n_tokens,
                    n_crossing,
                    len(tokens),
                )
            )
        if not sections:
            expected.append((doc_id, None, -1, 0, 0, 0, 0, 0))
    counts_df = attribute_tokens(
        create_documents_df(spark, rows), get_vocabulary_path(kind), rule=rule
    )
    assert_same_rows(collect_rows(counts_df), expected)


@pytest.mark.parametrize("rule, title, body", [("first", 1, 1), ("last", 0, 2)])
def test_token_spanning_two_fields_is_counted_once(spark, rule, title, body):
    fields = {"title": col("lang"), "note": col("n_chars"), "body": col("source")}
    text, sections = concat_fields_with_sections(fields, separator="")
    docs_df = create_documents_df(spark, [(1, None, "Hel", "lo world")]).withColumn(
        "text", text
    )
    counts_df = attribute_tokens(
        docs_df, get_vocabulary_path("tiktoken"), sections, rule
    )
    assert collect_rows(counts_df.select("name", "n_tokens", "n_crossing")) == [
        ("title", title, 1),
        ("note", 0, 0),
        ("body", body, 1),
    ]


def test_custom_sections_allow_overlaps_and_gaps(spark):
    sections = expr(
        "array(('a', -5, 7), ('b', 4, 7), NULL, ('c', 14, NULL), ('d', 99, 3))"
    )
    docs_df = create_documents_df(spark, [(1, "one two three four")])
    counts_df = attribute_tokens(
        docs_df, get_vocabulary_path("tiktoken"), sections
    ).select("name", "n_tokens")
    assert dict(counts_df.collect()) == {"a": 2, "b": 1, "c": 1, "d": 0, None: 1}


def test_handles_long_single_character_runs_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(1, " " * 1_100_000 + "x"), (2, "a" * 400_000)]
    )
    totals = Counter()
    for row in attribute_tokens(docs_df, get_vocabulary_path("tiktoken")).collect():
        totals[row.doc_id] += row.n_tokens
    assert totals == {1: 1_100_000, 2: 100_000}
    assert (
        attribute_tokens(docs_df.limit(0), get_vocabulary_path("tiktoken")).collect()
        == []
    )
