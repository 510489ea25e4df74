"""Count tokens per document field or section, using the tokenization of the full document.

Encoding sections separately changes the tokens at their boundaries, so the counts do not sum to
the document total. Instead, each document is encoded once and the character spans of its tokens
are joined to its sections.
"""

import base64
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from wellstead.llm.arrays import lengths_to_offsets, split_text_batches

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Match whitespace pre-tokens that are too long for the encoder's regex engine.
_SPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE_PATTERN})({_SPACE_PATTERN}{{100000,}})(?={_SPACE_PATTERN}|\Z)"
)

# Match a sentence and its trailing whitespace. The last matched group provides the section name.
SENTENCE_PATTERN = re.compile(
    r"(?P<sentence>(?=[\s\S])(?:[^.!?\n]++|[.!?](?!\s))*+[.!?]?\s*)"
)

# A token is attributed to the sections that contain the character selected by the rule.
BOUNDARY_RULES = {
    "first": lambda starts, stops: starts,
    "middle": lambda starts, stops: (starts + stops) // 2,
    "last": lambda starts, stops: stops - 1,
}

MAX_VOCABULARY_BYTES = 64 << 20

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, stop: bigint>>"
_COUNT_COLUMNS = ("section", "start", "stop", "n_tokens", "n_crossing", "doc_tokens")

_Spans = tuple[np.ndarray, np.ndarray]


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, treating nulls as empty strings."""
    values = [coalesce(field.cast("string"), lit("")) for field in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        sections.append(struct(lit(name), start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections).cast(_SECTIONS_TYPE)


def attribute_tokens(
    docs: DataFrame,
    vocabulary_path: str | Path,
    sections: Column | re.Pattern = SENTENCE_PATTERN,
    rule: str = "middle",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per section of each input row, counting the tokens ``rule`` assigns to it.

    ``vocabulary_path`` is a local path to either a ``.json`` tokenizer or a BPE ranks file.
    ``sections`` is either a regex whose matches define the sections or an array of
    (name, start, stop) with character offsets. Explicit sections may overlap and are clipped to
    the text. A null start or stop defaults to the start or end of the text.

    The output columns are ``doc_id``, ``name``, ``section`` (zero-based), ``start``, ``stop``,
    ``n_tokens``, ``n_crossing`` (tokens that cross a section boundary) and ``doc_tokens``.
    Unassigned tokens are reported in a row with section -1, which is also emitted for documents
    with no sections. If no sections overlap, ``n_tokens`` sums to ``doc_tokens``. Null text is
    treated as empty, and duplicate rows are preserved.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}.")
    path = Path(vocabulary_path)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    build_encoder = (
        _build_json_encoder
        if path.suffix == ".json"
        else partial(_build_bpe_encoder, split_pattern)
    )
    pattern = sections if isinstance(sections, re.Pattern) else None
    sections_col = (lit(None) if pattern else sections).cast(_SECTIONS_TYPE)

    def attribute_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(vocabulary_broadcast.value)
        for batch in split_text_batches(batches):
            names, doc_counts = [], []
            for text, doc_sections in zip(
                batch["text"].to_pylist(), batch["sections"].to_pylist()
            ):
                doc_sections = (
                    _match_sections(text, pattern)
                    if pattern
                    else _clip_sections(doc_sections or [], len(text))
                )
                doc_counts.append(
                    _join_spans(
                        encode(text), doc_sections, len(text), BOUNDARY_RULES[rule]
                    )
                )
                names += [*(section[0] for section in doc_sections), None][
                    : len(doc_counts[-1])
                ]
            doc_ids = batch["doc_id"].take(
                np.arange(len(batch)).repeat(list(map(len, doc_counts)))
            )
            columns = {"doc_id": doc_ids, "name": pa.array(names, pa.string())}
            yield pa.record_batch(
                columns | dict(zip(_COUNT_COLUMNS, np.concatenate(doc_counts).T))
            )

    output_schema = ", ".join(
        ["doc_id bigint", "name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    text_col = coalesce(col("text").cast("string"), lit(""))
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        text_col.alias("text"),
        sections_col.alias("sections"),
    )
    return input_df.mapInArrow(attribute_batches, output_schema)


def _match_sections(text: str, pattern: re.Pattern) -> list[tuple]:
    return [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]


def _clip_sections(sections: list[dict | None], text_length: int) -> list[tuple]:
    clipped = []
    for section in filter(None, sections):
        start = min(max(section["start"] or 0, 0), text_length)
        stop = (
            text_length
            if section["stop"] is None
            else min(max(section["stop"], start), text_length)
        )
        clipped.append((section["name"], start, stop))
    return clipped


def _join_spans(
    token_spans: _Spans, sections: list[tuple], text_length: int, rule: Callable
) -> np.ndarray:
    """Compute ``_COUNT_COLUMNS`` for one document by binary search over its sorted token spans."""
    starts, stops = token_spans
    section_starts, section_stops = (
        np.array([section[i] for section in sections], np.int64) for i in (1, 2)
    )
    start_idx, stop_idx = rule(starts, stops).searchsorted(
        (section_starts, section_stops)
    )
    n_overlapping = starts.searchsorted(section_stops) - stops.searchsorted(
        section_starts, "right"
    )
    n_contained = np.maximum(
        stops.searchsorted(section_stops, "right")
        - starts.searchsorted(section_starts),
        0,
    )
    n_crossing = (n_overlapping - n_contained) * (section_stops > section_starts)
    total = len(starts)
    counts = np.c_[
        np.arange(len(section_starts)),
        section_starts,
        section_stops,
        stop_idx - start_idx,
        n_crossing,
        np.full_like(section_starts, total),
    ]
    gaps = np.append(np.sort(start_idx), total) - np.append(0, np.sort(stop_idx))
    n_unassigned = gaps[gaps > 0].sum()
    if sections and not n_unassigned:
        return counts
    return np.vstack((counts, (-1, 0, text_length, n_unassigned, 0, total)))


def _build_bpe_encoder(pattern: str, content: bytes) -> Callable[[str], _Spans]:
    """Build a BPE encoder that derives character spans from token byte lengths.

    A token that contains part of a multi-byte character spans the whole character.
    """
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))

    @cache
    def get_encoding(split_pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> _Spans:
        parts = _LONG_WHITESPACE_PATTERN.split(text) if len(text) > 100_000 else [text]
        tokens = [
            get_encoding(split_pattern).encode_to_numpy(part, disallowed_special=())
            for part, split_pattern in zip(parts, cycle((pattern, r"\s+")))
        ]
        byte_offsets = lengths_to_offsets(token_lengths[np.concatenate(tokens)])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_offsets = lengths_to_offsets(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]

    return encode


def _build_json_encoder(content: bytes) -> Callable[[str], _Spans]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> _Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

    return encode
