"""Sliding windows over text, sized in either bytes or words.

Both types identify a window by its starting byte offset, so they share one search implementation.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellstead.llm.arrays import (
    Words,
    is_word_byte,
    concat_ranges,
    hash_spans,
    texts_to_byte_array,
)
from wellstead.llm.window_keys import BLOCK_BYTES, WindowRuns, compute_keyed_runs

_KEYING_CHUNK_BYTES = 16 * BLOCK_BYTES


class EncodedTexts(NamedTuple):
    """Texts encoded as ``width`` bytes per token, with each token's byte span in the original."""

    texts: Sequence[bytes]
    width: int
    starts: np.ndarray
    stops: np.ndarray


class ByteWindows(NamedTuple):
    """Sliding windows of ``length`` bytes."""

    length: int

    def runs(
        self, texts: pa.Array, offsets: list[int], stride: int
    ) -> Iterator[tuple[int, WindowRuns]]:
        """Yield (row index, keyed runs) for texts located at ``offsets`` in their documents."""
        for row, (text, offset) in enumerate(zip(texts.to_pylist(), offsets)):
            for chunk_start in range(
                0, len(text) - self.length + 1, _KEYING_CHUNK_BYTES
            ):
                chunk = text[
                    chunk_start : chunk_start + _KEYING_CHUNK_BYTES + self.length - 1
                ]
                yield row, compute_keyed_runs(
                    chunk, offset + chunk_start, self.length, stride
                )

    def excerpt(self, text: bytes, start: int, stop: int) -> bytes:
        """Return the text covered by the windows that start in ``[start, stop)``."""
        return text[start : stop + self.length - 1]

    def spell(self, texts: Sequence[bytes]) -> EncodedTexts:
        """Return the identity encoding, with one token per byte."""
        starts = concat_ranges(0, np.array([len(text) for text in texts])).astype(
            np.int32
        )
        return EncodedTexts(texts, 1, starts, starts + 1)


class WordWindows(NamedTuple):
    """Sliding windows of ``length`` whole words, ignoring the ASCII whitespace between them."""

    length: int

    def runs(
        self, texts: pa.Array, offsets: list[int], stride: int
    ) -> Iterator[tuple[int, WindowRuns]]:
        """Yield (row index, keyed runs) for texts located at ``offsets`` in their documents."""
        data, bounds = texts_to_byte_array(texts)
        words = Words.find(is_word_byte(data), bounds)
        hashes = hash_spans(data, words.starts, words.lengths)
        for row, (first, last) in enumerate(pairwise(words.bounds.tolist())):
            if last - first >= self.length:
                row_hashes = hashes[first:last]
                runs = compute_keyed_runs(
                    row_hashes.tobytes(), 0, self.length, stride, row_hashes.itemsize
                )
                positions = np.append(words.starts[first:last], bounds[row + 1] - 1)
                positions += offsets[row] - bounds[row]
                yield row, runs._replace(
                    start=positions[runs.start], stop=positions[runs.stop]
                )

    def excerpt(self, text: bytes, start: int, stop: int) -> bytes:
        """Return the text covered by the windows that start in ``[start, stop)``."""
        tail_pattern = re.compile(rb"(?:\s*+\S++){%d}" % (self.length - 1))
        return text[start : tail_pattern.match(text, stop).end()]

    def spell(self, texts: Sequence[bytes]) -> EncodedTexts:
        """Dictionary-encode each word as its index among the distinct words in ``texts``."""
        data, bounds = texts_to_byte_array(pa.array(texts, pa.binary()))
        words = Words.find(is_word_byte(data), bounds)
        dict_array = pa.array(
            chain.from_iterable(map(bytes.split, texts))
        ).dictionary_encode()
        width = (len(dict_array.dictionary).bit_length() + 7) // 8
        codes = (
            np.asarray(dict_array.indices, "<u4")
            .view(np.uint8)
            .reshape(-1, 4)[:, :width]
        )
        encoded = [
            codes[first:last].tobytes()
            for first, last in pairwise(words.bounds.tolist())
        ]
        starts = words.starts - bounds[:-1].repeat(np.diff(words.bounds))
        return EncodedTexts(encoded, width, starts, starts + words.lengths)


Windows = ByteWindows | WordWindows
