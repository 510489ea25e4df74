"""Set similarity join over a bounded number of ordered sets.

The filters are those of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Each only prunes pairs that are provably below the similarity threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from wellstead.llm.arrays import concat_ranges

_SUFFIX_PIVOTS = 2


def prefix_length(n_shared, size, threshold: Fraction):
    """Return how many of a set's ``n_shared`` shared tokens are in its prefix.

    The prefix is the rarest ``size - ceil(threshold * size) + 1`` of all its tokens. The prefixes
    of any two similar sets must overlap.
    """
    return n_shared + (-size * threshold.numerator) // threshold.denominator + 1


class SetSimilarityJoin:
    """Jaccard similarity join with prefix, length, positional and suffix filtering.

    ``tokens`` concatenates each set's sorted shared tokens, ``offsets`` marks the boundaries
    between sets, and ``sizes`` holds the full set sizes.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self._stops = offsets[1:]
        self._sizes, self._threshold = sizes, threshold
        self._prefixes = prefix_length(np.diff(offsets), sizes, threshold)
        self._owners = np.arange(len(sizes)).repeat(np.diff(offsets))
        self._width = len(vocabulary)
        self._entries = self._owners * self._width + self._ranks
        self._bitmaps = self._as_bitmaps()

    def similar(
        self, probe_ids: np.ndarray, indexed_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched probe, its similar indexed sets with lower ids, and their overlaps."""
        postings = concat_ranges(self._starts[indexed_ids], self._prefixes[indexed_ids])
        postings = postings[self._ranks[postings].argsort()]
        posting_ranks = self._ranks[postings]
        for probe in probe_ids[
            probe_ids > indexed_ids.min(initial=len(self._sizes))
        ].tolist():
            prefix = np.arange(self._prefixes[probe]) + self._starts[probe]
            hit_starts = posting_ranks.searchsorted(self._ranks[prefix])
            counts = (
                posting_ranks.searchsorted(self._ranks[prefix], "right") - hit_starts
            )
            hits = postings[concat_ranges(hit_starts, counts)]
            # Deduplicate candidate pairs, keeping the hit on the rarest token their prefixes share.
            first_hit = np.full(len(self._sizes), len(hits))
            np.minimum.at(first_hit, self._owners[hits], np.arange(len(hits)))
            first_hit = first_hit[:probe][first_hit[:probe] < len(hits)]
            candidates = self._filter(
                probe, prefix.repeat(counts)[first_hit], hits[first_hit]
            )
            overlaps = np.bitwise_count(
                self._bitmaps[candidates] & self._bitmaps[probe]
            )
            overlaps = overlaps.sum(axis=1, dtype=np.int64)
            is_similar = overlaps >= self._needed_overlap(probe, candidates)
            if is_similar.any():
                yield probe, candidates[is_similar], overlaps[is_similar]

    def _needed_overlap(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        num, denom = self._threshold.as_integer_ratio()
        return -(-num * (self._sizes[probe] + self._sizes[candidates]) // (num + denom))

    def _filter(
        self, probe: int, probe_pos: np.ndarray, cand_pos: np.ndarray
    ) -> np.ndarray:
        """Filter candidates, given the position of each pair's first common token in both sets."""
        num, denom = self._threshold.as_integer_ratio()
        candidates = self._owners[cand_pos]
        size = self._sizes[probe]
        cand_sizes = self._sizes[candidates]
        min_overlap = self._needed_overlap(probe, candidates)
        length_ok = denom * np.minimum(size, cand_sizes) >= num * np.maximum(
            size, cand_sizes
        )
        position_ok = (
            np.minimum(
                self._stops[probe] - probe_pos, self._stops[candidates] - cand_pos
            )
            >= min_overlap
        )
        mask = length_ok & position_ok
        candidates = candidates[mask]
        probe_pos = probe_pos[mask]
        cand_pos = cand_pos[mask]
        min_overlap = min_overlap[mask]

        # Suffix filter: split both sets at the same pivots; the shorter side bounds each overlap.
        suffix_start = self._starts[probe] + self._prefixes[probe] - 1
        stop = self._stops[probe]
        max_overlap = 0
        for part in range(1, _SUFFIX_PIVOTS + 1):
            pivot = suffix_start + (stop - suffix_start) * part // (_SUFFIX_PIVOTS + 1)
            splits = self._entries.searchsorted(
                candidates * self._width + self._ranks[pivot]
            )
            max_overlap = max_overlap + np.minimum(pivot - probe_pos, splits - cand_pos)
            probe_pos, cand_pos = pivot, splits
        return candidates[
            max_overlap
            + np.minimum(stop - probe_pos, self._stops[candidates] - cand_pos)
            >= min_overlap
        ]

    def _as_bitmaps(self) -> np.ndarray:
        """Build one bitmap per set, over the tokens that occur in at least two of these sets."""
        is_common = np.bincount(self._ranks) > 1
        common_mask = is_common[self._ranks]
        bits = (is_common.cumsum() - 1)[self._ranks[common_mask]]
        width = is_common.sum() // 64 + 1
        bitmaps = np.zeros(len(self._sizes) * width, np.uint64)
        word_indices = self._owners[common_mask] * width + (bits >> 6)
        np.add.at(bitmaps, word_indices, np.uint64(1) << (bits & 63).view(np.uint64))
        return bitmaps.reshape(-1, width)
