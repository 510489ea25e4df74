"""Compute grouping keys for identical byte windows without emitting one row per window.

Each window has an anchor (minimizer): its eight-byte substring with the lowest hash. Identical
windows have their anchor at the same offset. Windows that share an anchor are split into runs by
that offset, with ``stride`` offsets per run. A run's key is the hash of the bytes common to every
window in its offset range. Identical windows therefore always get the same key, and windows with
the same key share all but at most ``stride - 1`` bytes. With a stride of 1, the key is the hash of
the window itself.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from wellstead.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
)

# Runs are split at document offsets that are multiples of this value, which bounds excerpt size.
BLOCK_BYTES = 4096

_ANCHOR_BYTES = 8
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WindowRuns(NamedTuple):
    """Runs of windows whose start offsets in the document fall in ``[start, stop)``.

    Adjacent runs with the same key, as in periodic text, are merged. ``weight`` is the number of
    runs that were merged.
    """

    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray
    weight: np.ndarray


def compute_keyed_runs(
    text: bytes, offset: int, window_size: int, stride: int, item_size: int = 1
) -> WindowRuns:
    """Assign each ``window_size``-byte window of ``text`` to exactly one run.

    ``text`` starts at ``offset`` in its document and must contain at least one window. If it
    consists of ``item_size``-byte elements, all lengths and positions are measured in elements.
    """
    anchors = _find_anchor_positions(
        np.frombuffer(text, np.uint8)[::item_size], window_size
    )
    is_segment_start = run_start_mask(anchors)
    is_segment_start[-offset % BLOCK_BYTES :: BLOCK_BYTES] = True
    first_windows = is_segment_start.nonzero()[0]
    last_windows = np.append(first_windows[1:], len(anchors)) - 1
    segment_anchors = anchors[first_windows]

    # As the window advances, the anchor's offset in it decreases, and so does the band index.
    max_bands = (segment_anchors - first_windows) // stride
    n_bands = max_bands - (segment_anchors - last_windows) // stride + 1
    latest_starts = segment_anchors.repeat(n_bands) + stride * concat_ranges(
        -max_bands, n_bands
    )
    run_starts = (
        np.maximum(latest_starts - stride + 1, first_windows.repeat(n_bands)) + offset
    )
    overlap_bytes = (window_size - stride + 1) * item_size
    hash_fn = xxhash.xxh3_64_intdigest
    overlap_starts = (latest_starts * item_size).tolist()
    keys = np.array(
        [hash_fn(text[pos : pos + overlap_bytes]) for pos in overlap_starts], np.uint64
    )

    first_run_indices = run_start_mask(keys, run_starts // BLOCK_BYTES).nonzero()[0]
    run_offsets = np.append(run_starts[first_run_indices], offset + len(anchors))
    weights = np.append(first_run_indices[1:], len(keys)) - first_run_indices
    return WindowRuns(
        run_offsets[:-1],
        run_offsets[1:],
        keys[first_run_indices].view(np.int64),
        weights,
    )


def _find_anchor_positions(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor position of each window, choosing the leftmost on ties."""
    anchor_size = min(_ANCHOR_BYTES, window_size)
    n_positions = len(data) - anchor_size + 1
    # Shifting the multiplier discards the bytes beyond the anchor size.
    min_hashes = sliding_uint64(data)[:n_positions] * (
        HASH_MULTIPLIER << np.uint64(64 - 8 * anchor_size)
    )
    min_hashes &= ~_LOW_32_BITS_MASK
    min_hashes |= np.arange(n_positions, dtype=np.uint64)
    span = 1
    target_span = window_size - anchor_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    return (min_hashes & _LOW_32_BITS_MASK).view(np.int64)
