"""Build suffix arrays by grouping suffixes on their Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The groups of a single text must be processed sequentially, so each task vectorizes across texts:
every step processes the next group of all texts in one array operation.

A group's ID is the start index of its range in the suffix array. Its suffixes start with the same
Lyndon word, called the context, which grows from one byte to the longest Lyndon prefix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wellstead.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
)


class SuffixArrays(NamedTuple):
    """Concatenated texts and their suffix arrays.

    ``data`` holds the texts, with a separator byte before each text and after the last. Text ``t``
    begins at ``starts[t]``, and the same range of ``order`` holds its suffix array as positions in
    ``data``. Separator positions map to themselves in ``order``.
    """

    data: np.ndarray
    starts: np.ndarray
    order: np.ndarray


class _FinalizedSuffixes(NamedTuple):
    """Suffixes of groups whose context is final, with at most one group per text.

    Each suffix consists of its context, zero or more repeats of that context, and the smaller
    suffix at position ``after``. Its entry in ``levels`` is its group ID plus the repeat count.
    """

    members: np.ndarray
    levels: np.ndarray
    after: np.ndarray


class _SuffixGroups:
    """The suffixes of all texts, partitioned into groups sorted by context."""

    def __init__(self, symbols: np.ndarray):
        n_symbols = len(symbols)
        by_symbol = np.sort(symbols * n_symbols + np.arange(n_symbols)) % n_symbols
        group_starts = np.flatnonzero(run_start_mask(symbols[by_symbol]))
        sizes = np.diff(group_starts, append=n_symbols)
        self.of, self._end, self._ending_at = np.zeros((3, n_symbols + 1), np.int32)
        self.of[by_symbol] = group_starts.repeat(sizes)
        self._end[group_starts] = group_starts + sizes
        self._ending_at[group_starts + sizes] = group_starts
        # Each group stores a list of its initial members. A suffix moves once per run of suffixes
        # that point to it, so the total size of the lists is at most twice the text length.
        self._lists = np.resize(by_symbol.astype(np.int32), 2 * n_symbols)
        self._listed = n_symbols
        self._list_start, self._list_size = np.zeros((2, n_symbols), np.int32)
        self._list_start[group_starts], self._list_size[group_starts] = (
            group_starts,
            sizes,
        )
        self._is_open = np.ones(n_symbols, bool)

    def close_below(self, group_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Finalize groups ending at ``group_ends``; return their IDs and members in text order."""
        group_ids = self._ending_at[group_ends].astype(np.int64)
        candidates = self._lists[
            concat_ranges(self._list_start[group_ids], self._list_size[group_ids])
        ]
        candidates = candidates.astype(np.int64)
        # Suffixes only move to higher groups, which have already been finalized.
        members = candidates[self._is_open[candidates]]
        self._is_open[members] = False
        return group_ids, members

    def extend(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Extend each suffix's context with ``repeats`` copies of the context just finalized.

        The suffixes move to new groups at the upper end of their old group's remaining range,
        in ascending order of repeat count.
        """
        keys = (self.of[suffixes].astype(np.int64) << 32) + repeats
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_offsets = np.concatenate(([True], keys[1:] != keys[:-1], [True])).nonzero()[
            0
        ]
        run_starts = run_offsets[:-1]
        run_stops = run_offsets[1:]
        sizes = run_stops - run_starts
        old_ids = keys[run_starts] >> 32
        new_ids = self._end[old_ids] - (
            run_offsets[old_ids.searchsorted(old_ids, "right")] - run_starts
        )
        remaining_ends = new_ids[old_ids.searchsorted(old_ids)]
        self._end[old_ids] = remaining_ends
        self._ending_at[remaining_ends * (remaining_ends > old_ids)] = old_ids
        self._end[new_ids] = new_ends = new_ids + sizes
        self._ending_at[new_ends] = new_ids
        self.of[suffixes] = new_ids.repeat(sizes)
        self._list_start[new_ids], self._list_size[new_ids] = (
            self._listed + run_starts,
            sizes,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _finalize_groups(
    groups: _SuffixGroups, starts: np.ndarray, stops: np.ndarray
) -> Iterator[_FinalizedSuffixes]:
    """Finalize the groups of each text in descending order.

    Unfinalized suffixes form a doubly linked list in text order. Once all higher groups have been
    unlinked, the predecessor of a run of group members is their previous smaller suffix, and its
    context is extended with theirs.
    """
    prev_links = np.arange(-1, len(groups.of) - 1, dtype=np.int32)
    next_links = prev_links + 2
    cursors = stops
    while (is_active := cursors > starts).any():
        starts = starts[is_active]
        cursors, members = groups.close_below(cursors[is_active])
        predecessors = prev_links[members]
        run_offsets = np.concatenate(
            ([True], predecessors[1:] != members[:-1], [True])
        ).nonzero()[0]
        run_heads = run_offsets[:-1]
        run_tails = run_offsets[1:] - 1
        prev_smaller = predecessors[run_heads].astype(np.int64)
        next_smaller = next_links[members[run_tails]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        run_lengths = run_offsets[1:] - run_heads
        levels = (
            groups.of[members] + run_tails.repeat(run_lengths) - np.arange(len(members))
        )
        yield _FinalizedSuffixes(
            members.astype(np.int32),
            levels.astype(np.int32),
            next_smaller.repeat(run_lengths),
        )
        groups.extend(prev_smaller, run_lengths)


def build_suffix_arrays(texts: Sequence[bytes]) -> SuffixArrays:
    """Build the suffix array of each text. Texts may be empty and may contain any byte."""
    data = np.frombuffer(b"\0".join([b"", *texts, b""]), np.uint8)
    separators = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    symbols = 257 * np.arange(len(separators)).repeat(
        np.diff(separators, append=len(data))
    )
    symbols += data
    symbols[separators] -= 1
    groups = _SuffixGroups(symbols)
    finalized = list(_finalize_groups(groups, separators[:-1] + 1, separators[1:]))

    # Process groups in ascending order, so the suffixes that follow a group's contexts are already
    # ranked. Separators keep rank 0 and sort before every suffix.
    rank = np.zeros(len(data), np.int32)
    order = np.arange(len(data))
    while finalized:
        members, levels, next_smaller = finalized.pop()
        keys = (levels.astype(np.int64) << 32) + rank[next_smaller]
        members = members[keys.argsort()].astype(np.int64)
        group_ids = groups.of[members]
        group_offsets = np.concatenate(
            ([True], group_ids[1:] != group_ids[:-1], [True])
        ).nonzero()[0]
        member_ranks = concat_ranges(
            group_ids[group_offsets[:-1]], group_offsets[1:] - group_offsets[:-1]
        )
        rank[members], order[member_ranks] = member_ranks, members
    return SuffixArrays(data, separators[:-1] + 1, order)


def compute_prefix_classes(
    suffix_arrays: SuffixArrays, prefix_length: int
) -> np.ndarray:
    """Return an equivalence class ID for each position.

    Suffixes of the same text share an ID if their first ``prefix_length`` bytes match. The ID is
    undefined for suffixes shorter than ``prefix_length``.
    """
    data, starts, order = suffix_arrays
    predecessors = np.zeros(len(data), np.int64)
    predecessors[order[1:]] = order[:-1]
    # If a suffix and its predecessor are the next position's pair with the same byte prepended,
    # their longest common prefix (LCP) is one byte longer than that pair's. Only the last pair in
    # each such chain needs a direct comparison.
    is_reducible = (data == data[predecessors]) & (
        np.append(predecessors[1:], -1) == predecessors + 1
    )
    chain_ends = np.flatnonzero(~is_reducible)
    match_ends = chain_ends + _common_prefix_lengths(
        data, chain_ends, predecessors[chain_ends], prefix_length
    )
    lcp = match_ends.repeat(np.diff(chain_ends, prepend=-1)) - np.arange(len(data))
    is_class_start = lcp[order] < prefix_length
    is_class_start[starts] = True
    classes = np.empty(len(data), np.int64)
    classes[order] = is_class_start.cumsum()
    return classes


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, cutoff: int
) -> np.ndarray:
    """Return the LCP length of each pair of positions, stopping once it is at least ``cutoff``."""
    chunks = sliding_uint64(data, spare=cutoff)
    lcp = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, cutoff, 8):
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        lcp[active_pairs] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        active_pairs = active_pairs[diff_bits == 0]
    return lcp
