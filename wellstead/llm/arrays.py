"""Executor-side NumPy helpers for ragged arrays, text byte buffers and word hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size so that their arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 512

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = lengths.cumsum()
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into its values and list offsets."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets; the inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column="text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES``. A single text is never split."""
    for batch in batches:
        row_sizes = (
            np.asarray(pc.binary_length(batch[column]).fill_null(0)) + _BYTES_PER_ROW
        )
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def texts_to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each newline-terminated, and their offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def sliding_uint64(data: np.ndarray, spare: int = 0) -> np.ndarray:
    """Read the 8 bytes at each offset as a uint64, zero-padded and with ``spare`` extra offsets."""
    padded = np.concatenate((data, np.zeros(spare + 8, np.uint8)))
    return np.ndarray(len(data) + spare, "<u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & ((data < 9) | (data > 13))


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts, with per-text word offsets in ``bounds``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, word_mask: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Find words as runs of True in ``word_mask``, which must be False at each text's last byte."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        return cls(starts, edges[1::2] - starts, starts.searchsorted(text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    windows = sliding_uint64(data)
    hashes = mix_hash64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = long_spans.repeat(n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        mix_hash64(mix_hash64(tail_chunks) + offsets.astype(np.uint64)),
    )
    return mix_hash64(hashes + lengths.astype(np.uint64))
