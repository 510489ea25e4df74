"""Build each document's word shingle set, ordered by ascending document frequency.

Document frequencies are computed over the whole corpus. Documents are hash-partitioned into blocks
of bounded size. Each block pre-aggregates its shingle counts and shuffles them as packed arrays to
buckets, which sum the counts and return frequency classes. A shingle that occurs in every document
therefore costs only one entry per block.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wellstead.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    lengths_to_offsets,
    segment_unique,
    is_word_byte,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    hash_spans,
    segment_sums,
    texts_to_byte_array,
    split_text_batches,
)

# A token packs a shingle's frequency class into the high bits and its hash into the low bits, so
# tokens sort rarest first.
_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 4
_MAX_FREQUENCY_CLASS = 127

_BLOCK_COUNTS_DDL = "bucket bigint, block bigint, cells binary, counts binary"
_FREQUENCY_CLASSES_DDL = "bucket bigint, block bigint, classes binary"
_SET_DDL = (
    "row_key binary, node bigint, size bigint, digest binary, anchor bigint, spare_anchor bigint, "
    "tokens binary"
)


def build_ordered_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction, n_blocks: int
) -> DataFrame:
    """Return a unique ``node`` ID and the shingle set ``size`` for each distinct ``row_key``.

    The input column ``rows`` is the number of rows each ``text`` represents. Sets that overlap the
    rest of the corpus enough to reach ``threshold`` also get ``tokens``, the sorted 64-bit tokens
    of their shared shingles. Unshared shingles sort first and are omitted, as they cannot match.
    Identical sets have the same ``digest``. Similar sets are likely to have the same ``anchor``
    and, independently, the same ``spare_anchor``.
    """

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _count_block_shingles(docs, shingle_size, n_blocks)

    def order_shingles(docs: pa.Table, frequency_classes: pa.Table) -> pa.Table:
        return _order_block_by_frequency(
            docs, frequency_classes, shingle_size, threshold, n_blocks
        )

    block_id = pmod(xxhash64("row_key"), lit(n_blocks))
    blocks = texts.select(block_id.alias("block"), "row_key", "rows", "text").groupBy(
        "block"
    )
    frequencies = blocks.applyInArrow(count_shingles, _BLOCK_COUNTS_DDL).groupBy(
        "bucket"
    )
    frequencies = frequencies.applyInArrow(
        _compute_frequency_classes, _FREQUENCY_CLASSES_DDL
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        order_shingles, _SET_DDL
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles and the count per text."""
    data, text_offsets = texts_to_byte_array(texts)
    data = data | ((data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32))
    words = Words.find(is_word_byte(data), text_offsets)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, words.starts, words.lengths
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes = hashes * HASH_MULTIPLIER + padded[i : i + len(hashes)]
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    hashes = mix_hash64(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    hashes, set_offsets = segment_unique(hashes, lengths_to_offsets(shingle_counts))
    return hashes, np.diff(set_offsets)


def _build_block_sets(
    docs: pa.Table, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct row keys, concatenated shingle hashes and set sizes."""
    keys = pc.unique(docs["row_key"]).sort()
    docs = docs.take(pc.index_in(keys, docs["row_key"].combine_chunks()))
    batch_sets = [
        hash_shingles(batch["text"], shingle_size)
        for batch in split_text_batches(docs.to_batches())
    ]
    return keys, *map(np.concatenate, zip(*batch_sets))


def _hash_to_cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter cells: bucket ID in the high 32 bits, hash in the low 32.

    Occasional collisions overestimate a shingle's frequency, which does not affect the results.
    """
    high_bits = hashes >> np.uint64(32)
    low_mask = np.uint64(0xFFFFFFFF)
    return (high_bits * np.uint64(n_buckets)) & ~low_mask | hashes & low_mask


def _pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and its row offsets."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(np.asarray(pc.binary_length(column))) // values.itemsize,
    )


def _count_block_shingles(
    docs: pa.Table, shingle_size: int, n_buckets: int
) -> pa.Table:
    keys, hashes, sizes = _build_block_sets(docs, shingle_size)
    # Count a duplicated row's shingles twice, since they are shared with its own duplicates.
    is_duplicated = np.bincount(pc.index_in(docs["row_key"], keys), docs["rows"]) > 1
    cells = np.sort(
        _hash_to_cells(
            np.append(hashes, hashes[is_duplicated.repeat(sizes)]), n_buckets
        )
    )
    run_starts = np.flatnonzero(run_start_mask(cells))
    counts = np.diff(run_starts, append=len(cells))
    cells = cells[run_starts]
    buckets = (cells >> np.uint64(32)).view(np.int64)
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(cells))
    return pa.table(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "block": np.full(len(bucket_offsets) - 1, docs["block"][0].as_py()),
            "cells": _pack_binary_column(cells.astype(np.uint32), bucket_offsets),
            "counts": _pack_binary_column(counts.astype(np.uint32), bucket_offsets),
        }
    )


def _compute_frequency_classes(messages: pa.Table) -> pa.Table:
    """Return the frequency class of each cell in each message. Class 0 means a frequency of 1."""
    cells, offsets = unpack_binary_column(messages["cells"], np.uint32)
    _, cell_indices = np.unique(cells, return_inverse=True)
    totals = np.bincount(
        cell_indices, unpack_binary_column(messages["counts"], np.uint32)[0]
    )
    classes = np.minimum(
        np.ceil(_CLASSES_PER_DOUBLING * np.log2(totals)), _MAX_FREQUENCY_CLASS
    )
    packed_classes = _pack_binary_column(
        classes.astype(np.uint8)[cell_indices], offsets
    )
    return messages.select(["bucket", "block"]).append_column("classes", packed_classes)


def _order_block_by_frequency(
    docs: pa.Table,
    frequency_classes: pa.Table,
    shingle_size: int,
    threshold: Fraction,
    n_buckets: int,
) -> pa.Table:
    keys, hashes, sizes = _build_block_sets(docs, shingle_size)
    _, cell_indices = np.unique(_hash_to_cells(hashes, n_buckets), return_inverse=True)
    classes = unpack_binary_column(
        frequency_classes.sort_by("bucket")["classes"], np.uint8
    )[0][cell_indices]
    offsets = lengths_to_offsets(sizes)
    n_shared = segment_sums(classes > 0, offsets)
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    digests, anchors, spare_anchors, tokens = ([None] * len(keys) for _ in range(4))
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        truncated_hashes = (hashes[row_slice] >> np.uint64(64 - _HASH_BITS)).view(
            np.int64
        )
        shared_tokens = np.sort(
            classes[row_slice].astype(np.int64) << _HASH_BITS | truncated_hashes
        )[-n_shared[row] :]
        digests[row] = xxhash.xxh3_128_digest(hashes[row_slice])
        anchors[row], spare_anchors[row] = _select_anchors(shared_tokens)
        tokens[row] = shared_tokens.tobytes()
    return pa.table(
        {
            "row_key": keys,
            "node": (docs["block"][0].as_py() << 32) + np.arange(len(keys)),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "anchor": pa.array(anchors, pa.int64()),
            "spare_anchor": pa.array(spare_anchors, pa.int64()),
            "tokens": pa.array(tokens, pa.binary()),
        }
    )


def _select_anchors(tokens: np.ndarray) -> tuple[int, int]:
    """Return the minimum and maximum hash among shingles near the median frequency.

    This excludes rare shingles caused by edits and frequent ones from boilerplate.
    """
    classes = tokens >> _HASH_BITS
    is_near_median = abs(classes - classes[len(classes) // 2]) <= _CLASSES_PER_DOUBLING
    hashes = tokens[is_near_median] & ((1 << _HASH_BITS) - 1)
    return int(hashes.min()), int(hashes.max())
