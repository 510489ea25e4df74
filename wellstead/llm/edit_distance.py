"""Approximate multi-pattern string matching under edit distance.

By the pigeonhole principle, if a pattern is split into ``k + 1`` pieces, a match with at most ``k``
edits contains at least one piece unchanged. The same argument applies to parts made of a few
pieces: some part has fewer edits than pieces. Each exact hit of a piece is therefore verified first
against its part, which fits in a machine word, and only then against the full pattern (Navarro and
Baeza-Yates, 1999). Both checks use the bit-vector algorithm of Myers (1999).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

from wellstead.llm.arrays import lengths_to_offsets, concat_ranges

_PART_CHARACTERS = 40
_HIT_BATCH_SIZE = 8192
# Parts are compared on the low bits of their code points, which can only underestimate a distance.
_ALPHABET_SIZE = 128


def myers_distances(
    eq_masks: Iterable, mask, top_bit, anchored: bool = False
) -> Iterator:
    """Yield the gain (pattern length minus edit distance) of the best match ending at each character.

    ``eq_masks`` has one bitmask per text character, marking the pattern positions equal to it.
    ``mask`` has a bit set for every pattern position and ``top_bit`` is the index of the highest.
    All may be Python integers, for one pattern of any length, or uint64 arrays, for many patterns
    at once. An ``anchored`` match must begin at the start of the text.

    The bit vectors (``pv``, ``mv``, ``ph``, ``mh``, ``xv``, ``xh``) are named as in Myers (1999).
    """
    pv, mv, gain = mask, mask & 0, mask & 0
    for eq in eq_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv | eq) & mask
        ph, mh = mv | (xh | pv) ^ mask, pv & xh
        gain = gain + (mh >> top_bit) - (ph >> top_bit)
        ph = ph << 1 & mask
        if anchored:
            ph |= 1
        pv = mh << 1 & mask | (xv | ph) ^ mask
        mv = ph & xv
        yield gain


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring closest to ``pattern``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start + len(pattern)
    gains = _compute_match_gains(pattern, text)
    return len(pattern) - max(gains), gains.index(max(gains))


def edit_distance(pattern: str, text: str) -> int:
    """Return the Levenshtein distance between ``pattern`` and the entire ``text``."""
    return len(pattern) - _compute_match_gains(pattern, text, anchored=True)[-1]


def _compute_match_gains(pattern: str, text: str, anchored: bool = False) -> list[int]:
    char_masks = defaultdict(int)
    for pos, char in enumerate(pattern):
        char_masks[char] |= 1 << pos
    eq_masks = (char_masks.get(char, 0) for char in text)
    return [
        0,
        *myers_distances(eq_masks, (1 << len(pattern)) - 1, len(pattern) - 1, anchored),
    ]


def _find_word_boundaries(text: str, centre: int, radius: int) -> list[int]:
    """Return the offsets within ``radius`` of ``centre`` that are not between two alphanumerics.

    East Asian wide characters are written without spaces, so a word may end at any of them.
    """

    def is_word_char(char: str) -> bool:
        return char.isalnum() and unicodedata.east_asian_width(char) != "W"

    positions = range(max(centre - radius, 0), min(centre + radius, len(text)) + 1)
    ends = (0, len(text))
    return [
        pos
        for pos in positions
        if pos in ends or not (is_word_char(text[pos - 1]) and is_word_char(text[pos]))
    ]


class Occurrence(NamedTuple):
    """A match: the text and pattern indices, the edit distance and the closest substring."""

    text: int
    pattern: int
    distance: int
    passage: str


class PatternIndex:
    """An index of patterns for approximate search, each with an edit budget.

    Patterns must not contain newlines, and each budget must be less than its pattern's length.
    Patterns whose indices are in ``whole_words`` must start and end on word boundaries to match.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        budgets: Sequence[int],
        whole_words: Container[int] = (),
    ):
        self._patterns = patterns
        self._budgets = budgets
        self._whole_words = whole_words
        parts, postings = [], defaultdict(list)
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, budgets)):
            piece_offsets = [
                len(pattern) * i // (budget + 1) for i in range(budget + 2)
            ]
            for pieces in batched(
                pairwise(piece_offsets),
                max(1, _PART_CHARACTERS // (piece_offsets[1] + 1)),
            ):
                part_start = pieces[0][0]
                for start, stop in pieces:
                    postings[pattern[start:stop]].append(
                        (len(parts), stop - 1 - part_start)
                    )
                length = min(pieces[-1][1] - part_start, _PART_CHARACTERS)
                parts.append((pattern_id, part_start, length, len(pieces) - 1))
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()
        self._use_bounds = lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()])
        )
        self._uses = np.array(
            [entry for entries in postings.values() for entry in entries]
        )
        self._parts = np.array(parts)

        pattern_ids, part_starts, lengths, _ = self._parts.T
        part_starts = (
            part_starts
            + lengths_to_offsets(np.array([len(pattern) for pattern in patterns]))[
                pattern_ids
            ]
        )
        symbols = _encode_symbols("".join(patterns))[
            concat_ranges(part_starts, lengths)
        ]
        mask_indices = _ALPHABET_SIZE * np.arange(len(parts)).repeat(lengths) + symbols
        self._places = np.zeros(_ALPHABET_SIZE * len(parts), np.uint64)
        np.add.at(
            self._places,
            mask_indices,
            np.uint64(1) << concat_ranges(0, lengths).view(np.uint64),
        )

    def search(self, texts: Sequence[str]) -> Iterator[Occurrence]:
        """Yield the closest match within budget per text and pattern; ties go to the earliest."""
        joined = "\n".join(texts)
        text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        symbols = _encode_symbols(joined)
        alignments = defaultdict(set)
        for hits in batched(self._pieces.iter(joined), _HIT_BATCH_SIZE):
            ends, pattern_ids, starts = self._check_parts(symbols, *np.array(hits).T)
            text_ids = text_offsets.searchsorted(ends, "right") - 1
            candidates = np.column_stack(
                (text_ids, pattern_ids, starts - text_offsets[text_ids])
            )
            for text_id, pattern_id, start in candidates.tolist():
                alignments[text_id, pattern_id].add(start)
        for (text_id, pattern_id), starts in alignments.items():
            verify = (
                self._check_words
                if pattern_id in self._whole_words
                else self._check_whole
            )
            if best_match := verify(pattern_id, texts[text_id], starts):
                yield Occurrence(text_id, pattern_id, *best_match)

    def _check_parts(
        self, symbols: np.ndarray, ends: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end offset, pattern index and implied pattern start of hits whose part matches."""
        counts = self._use_bounds[piece_ids + 1] - self._use_bounds[piece_ids]
        part_ids, offsets_in_part = self._uses[
            concat_ranges(self._use_bounds[piece_ids], counts)
        ].T
        pattern_ids, part_starts, lengths, budgets = self._parts[part_ids].T
        ends = ends.repeat(counts)
        window_starts = ends - offsets_in_part - budgets
        mask_offsets = _ALPHABET_SIZE * part_ids
        eq_masks = (
            self._places[mask_offsets + symbols.take(window_starts + step, mode="clip")]
            for step in range((lengths + 2 * budgets).max())
        )
        top_bit = (lengths - 1).astype(np.uint64)
        best_gain = np.zeros(len(part_ids), np.uint64)
        for gain in myers_distances(
            eq_masks, (np.uint64(2) << top_bit) - np.uint64(1), top_bit
        ):
            np.maximum(best_gain, gain, out=best_gain)
        is_match = lengths - best_gain.view(np.int64) <= budgets
        return (
            ends[is_match],
            pattern_ids[is_match],
            (ends - offsets_in_part - part_starts)[is_match],
        )

    def _check_whole(
        self, pattern_id: int, text: str, starts: set[int]
    ) -> tuple[int, str] | None:
        pattern = self._patterns[pattern_id]
        budget = self._budgets[pattern_id]
        windows = []
        for start in sorted(starts):
            if not windows or start - budget > windows[-1][1]:
                windows.append([max(start - budget, 0), 0])
            windows[-1][1] = start + len(pattern) + budget
        window_matches = (
            (low, *find_best_match_end(pattern, text[low:high]))
            for low, high in windows
        )
        distance, stop = min(
            (distance, low + end) for low, distance, end in window_matches
        )
        if distance > budget:
            return None
        lookback = text[max(stop - len(pattern) - distance, 0) : stop]
        return (
            distance,
            text[stop - find_best_match_end(pattern[::-1], lookback[::-1])[1] : stop],
        )

    def _check_words(
        self, pattern_id: int, text: str, starts: set[int]
    ) -> tuple[int, str] | None:
        pattern = self._patterns[pattern_id]
        budget = self._budgets[pattern_id]
        best_match = (budget + 1, 0, 0)
        for candidate_start in sorted(starts):
            for start in _find_word_boundaries(text, candidate_start, budget):
                for stop in _find_word_boundaries(text, start + len(pattern), budget):
                    if text[start:stop] == pattern:
                        return 0, pattern
                    best_match = min(
                        best_match,
                        (edit_distance(pattern, text[start:stop]), stop, stop - start),
                    )
        distance, stop, length = best_match
        return (distance, text[stop - length : stop]) if distance <= budget else None


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & np.uint8(
        _ALPHABET_SIZE - 1
    )
