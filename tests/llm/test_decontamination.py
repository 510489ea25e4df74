"""Test approximate matching against a reference dynamic-programming edit distance."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    table,
)
from tests.support import assert_same_rows, collect_rows
from wellstead.llm.decontamination import drop_leaks, find_leaks
from wellstead.llm.edit_distance import PatternIndex

QUESTION = "Which river is the longest one in all of the old world?"


def edit_distance_last_row(pattern: str, text: str, anywhere: bool) -> list[int]:
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row


def add_typos(rng: Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("rate", [0, 0.02, 0.1, 0.3])
def test_search_returns_exactly_the_matches_within_max_edit_distance(rate):
    rng = Random(str(rate))
    patterns = [generate_text(rng, n).replace("\n", " ") for n in (2, 5, 12, 25)] + [
        "ab" * 15
    ]
    max_distances = [int(rate * len(pattern)) for pattern in patterns]
    texts = [""]
    for pattern, max_distance in list(zip(patterns, max_distances)) * 6:
        padding = (
            generate_text(rng, rng.choice([0, 6])).replace("\n", " ") for _ in range(2)
        )
        texts.append(
            add_typos(rng, pattern, rng.randint(0, 2 * max_distance + 1)).join(padding)
        )
    expected = [
        (t, p, distance)
        for t, text in enumerate(texts)
        for p, pattern in enumerate(patterns)
        if (distance := min(edit_distance_last_row(pattern, text, anywhere=True)))
        <= max_distances[p]
    ]
    matches = sorted(PatternIndex(patterns, max_distances).search(texts))
    assert expected and [occurrence[:3] for occurrence in matches] == expected
    for text, pattern, distance, passage in matches:
        assert passage in texts[text]
        assert (
            edit_distance_last_row(patterns[pattern], passage, anywhere=False)[-1]
            == distance
        )


@pytest.mark.parametrize("rate", [0, 0.1, 0.3])
def test_whole_word_search_returns_exactly_the_matches_on_word_boundaries(rate):
    rng = Random(str(rate))
    patterns = ["ka", "lo mi", "kalo mi ren", "ba ba ba ba?", "is 2+2 nor tu sé"]
    max_distances = [int(rate * len(pattern)) for pattern in patterns]
    texts, expected = [], []
    for t, source_pattern in enumerate(patterns * 12):
        variants = (add_typos(rng, source_pattern, rng.randint(0, 3)) for _ in range(2))
        texts.append(text := rng.choice(["", " ", "a ", ", a"]).join(variants))
        mid_word_offsets = [
            i for i in range(1, len(text)) if text[i - 1 : i + 1].isalnum()
        ]
        spans = list(
            combinations(
                (i for i in range(len(text) + 1) if i not in mid_word_offsets), 2
            )
        )
        passages = [
            text[a:b] for a, b in sorted(spans, key=lambda span: (span[1], -span[0]))
        ]
        for p, pattern in enumerate(patterns):
            distances = [
                edit_distance_last_row(pattern, passage, anywhere=False)[-1]
                for passage in passages
            ]
            if (min_distance := min(distances, default=len(pattern))) <= max_distances[
                p
            ]:
                expected.append(
                    (t, p, min_distance, passages[distances.index(min_distance)])
                )
    index = PatternIndex(patterns, max_distances, whole_words=range(len(patterns)))
    assert expected and sorted(index.search(texts)) == expected


@pytest.fixture
def items(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "with all its eleven words"),
        (2, None),
    ]
    return table(
        spark, [*rows, (3, ""), (4, "one")], item_id=pa.int64(), text=pa.string()
    )


CONTAMINATED_ROWS = [
    (1, f"{LONG_TEXT} {QUESTION.upper().replace(' ', '  ')}"),
    (2, QUESTION.replace("longest", "longst").replace("river", "rivers")),
    (3, QUESTION[:35]),
]


@pytest.mark.parametrize("block_characters", [30, 10_000])
def test_finds_leaks_regardless_of_block_size(spark, items, block_characters):
    docs = create_documents_df(spark, CONTAMINATED_ROWS + EDGE_CASE_ROWS)
    assert_same_rows(
        collect_rows(find_leaks(docs, items, block_characters=block_characters)),
        [
            (1, 1, 0, 5, QUESTION.lower(), True),
            (2, 1, 2, 5, CONTAMINATED_ROWS[1][1].lower(), True),
            (904, 4, 0, 0, "one", True),
            *[(doc_id, 4, 0, 0, "one", False) for doc_id in (1, 2, 3, 906)],
            *[(905, None, 0, 2, "with all its eleven words", True)] * 2,
        ],
    )


def test_drops_only_contaminated_rows(spark, items, as_if_large):
    rows = [
        *CONTAMINATED_ROWS,
        *EDGE_CASE_ROWS,
        (2, "a clean text under the id of a quoting one"),
    ]
    docs = create_documents_df(spark, rows)
    clean_df = drop_leaks(docs, items)
    assert clean_df.dtypes == docs.dtypes
    expected = [row for row in rows[2:] if row[0] not in (904, 905)]
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), expected)


def test_short_items_are_reported_inline_but_conclusive_only_as_full_lines(spark):
    # The questions and their misspelled variants are synthetic.
    rows = [(1, "What is 2+2?"), (2, "one"), (3, "漢字")]
    short_items_df = table(spark, rows, item_id=pa.int64(), text=pa.string())
    texts = ["Quiz\r\n WHAT  is 2+2?\n4", "So what is 2+2? Four.", "Quiz\nWat is 2+2?"]
    texts += [
        "So wat is 2+2?",
        "Somewhat is 2+2? Money.",
        "A stone (one)",
        "これは漢字です",
    ]
    docs = create_documents_df(spark, list(enumerate(texts, 1)))
    assert sorted(collect_rows(find_leaks(docs, short_items_df))) == [
        (1, 1, 0, 1, "what is 2+2?", True),
        (2, 1, 0, 1, "what is 2+2?", False),
        (3, 1, 1, 1, "wat is 2+2?", True),
        (4, 1, 1, 1, "wat is 2+2?", False),
        (6, 2, 0, 0, "one", False),
        (7, 3, 0, 0, "漢字", False),
    ]
    assert sorted(row.doc_id for row in drop_leaks(docs, short_items_df).collect()) == [
        2,
        4,
        5,
        6,
        7,
    ]


def test_empty_tables_have_no_leaks(spark, items):
    assert find_leaks(create_documents_df(spark, []), items).collect() == []
    assert (
        find_leaks(
            create_documents_df(spark, CONTAMINATED_ROWS), items.limit(0)
        ).collect()
        == []
    )
