"""Test set decontamination: find documents that contain an exact or fuzzy match of a test item."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wellstead.llm.arrays import split_text_batches
from wellstead.llm.corpus import row_key, select_texts, exclude_by_row_key
from wellstead.llm.edit_distance import PatternIndex, edit_distance

_LEAK_DDL = (
    "row_key binary, doc_id bigint, item_id bigint, distance bigint, budget bigint, "
    "passage string, conclusive boolean"
)


def normalised(text: str | None) -> str:
    """Normalise text for comparison by case folding and collapsing whitespace."""
    return " ".join((text or "").casefold().split())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_item_length: int = 20,
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Return one row per document row and matching test item (``item_id``, ``text``).

    Both texts are compared in ``normalised`` form. An item matches if some ``passage`` of the
    document has an edit ``distance`` within the item's ``budget``, which is ``error_rate`` times its
    length, rounded down. The closest passage is returned, with ties going to the earliest.

    Items shorter than ``min_item_length`` use the same budget rule, but their passage must start
    and end on word boundaries. Because they can appear in running text by chance, a match is
    ``conclusive`` only if an entire line of the document is within the budget. Matches of longer
    items are always conclusive.

    Null or blank items and documents never match. Duplicate items count once, and null ids are
    passed through. Items are broadcast in blocks of about ``block_characters`` characters, and the
    documents are scanned once per block.
    """
    return _compute_leaks(
        docs, items, error_rate, min_item_length, block_characters
    ).drop("row_key")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_item_length: int = 20,
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Drop the rows of ``docs`` that have a conclusive ``find_leaks`` match, preserving all columns."""
    leaks = _compute_leaks(docs, items, error_rate, min_item_length, block_characters)
    return exclude_by_row_key(docs, leaks.filter("conclusive"))


def _compute_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_length: int,
    block_characters: int,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_length < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_item_length at least 1."
        )
    rate = Fraction(error_rate).limit_denominator(10**6)
    texts = select_texts(docs).select(row_key(), "*")
    items = (
        items.select(col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_blocks = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // block_characters + 1
    block_id_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_leaks = []
    for block_id in range(n_blocks):
        rows = items.filter(block_id_col == block_id).collect()
        block_items = [(item_id, normalised(text)) for item_id, text in rows]
        block_leaks.append(
            _search_item_block(
                texts, [item for item in block_items if item[1]], rate, min_length
            )
        )
    return reduce(DataFrame.union, block_leaks)


class _FuzzyMatcher:
    """Matches patterns within their edit budgets: long ones anywhere, short ones on word boundaries."""

    def __init__(self, patterns: Sequence[str], rate: Fraction, min_length: int):
        self._patterns = patterns
        self.budgets = [math.floor(rate * len(pattern)) for pattern in patterns]
        self._short = {
            pattern_id
            for pattern_id, pattern in enumerate(patterns)
            if len(pattern) < min_length
        }
        self._index = PatternIndex(patterns, self.budgets, self._short)

    def search(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[int, int, int, str, bool]]:
        """Yield (text index, pattern index, distance, passage, conclusive) for each match."""

        @cache
        def group_lines_by_length(text_id: int) -> dict[int, set[str]]:
            lines = defaultdict(set)
            for line in map(normalised, texts[text_id].splitlines()):
                lines[len(line)].add(line)
            return lines

        def matches_full_line(text_id: int, pattern_id: int) -> bool:
            pattern = self._patterns[pattern_id]
            budget = self.budgets[pattern_id]
            lengths = range(len(pattern) - budget, len(pattern) + budget + 1)
            lines = (
                line
                for length in lengths
                for line in group_lines_by_length(text_id)[length]
            )
            return any(edit_distance(pattern, line) <= budget for line in lines)

        for occurrence in self._index.search([normalised(text) for text in texts]):
            is_long = occurrence.pattern not in self._short
            yield *occurrence, is_long or matches_full_line(
                occurrence.text, occurrence.pattern
            )


def _search_item_block(
    texts: DataFrame,
    items: list[tuple[int | None, str]],
    rate: Fraction,
    min_length: int,
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, patterns = zip(*broadcast_items.value)
        matcher = _FuzzyMatcher(patterns, rate, min_length)
        for batch in split_text_batches(batches):
            if matches := list(matcher.search(batch["text"].to_pylist())):
                row_indices, pattern_ids, distances, passages, conclusive = map(
                    list, zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(row_indices),
                        "doc_id": batch["doc_id"].take(row_indices),
                        "item_id": pa.array(
                            [item_ids[pattern_id] for pattern_id in pattern_ids],
                            pa.int64(),
                        ),
                        "distance": distances,
                        "budget": [
                            matcher.budgets[pattern_id] for pattern_id in pattern_ids
                        ],
                        "passage": passages,
                        "conclusive": conclusive,
                    }
                )

    leaks = texts.mapInArrow(search_partition, _LEAK_DDL)
    return leaks if items else leaks.limit(0)
