"""A run-length compressed Burrows-Wheeler transform (BWT) index over a bounded collection of byte strings.

The BWT of repetitive text has few runs. Instead of the full suffix array, the index stores the runs and suffix array
samples at run boundaries (Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space", JACM 2020). Matching statistics are computed from right to left, and the text is accessed
only for LF-mapping steps that start at a run boundary (based on Boucher et al., "PHONI", DCC 2021).
"""

from collections.abc import Sequence

import numpy as np

from sleetmart.llm.arrays import sliding_uint64_view, lengths_to_offsets, is_run_start

# Two ranks and a position are packed into a single 64-bit sort key.
_BITS = 21
MAX_INDEX_SYMBOLS = 1 << _BITS

_INITIAL_PREFIX_LENGTH = 4
_SYMBOL_BITS = 9


class RunLengthIndex:
    """A run-length BWT index in which each string has a unique terminator, so matches never cross string boundaries.

    ``copies`` is the number of occurrences of each string in the collection. ``offsets`` holds the string offsets.
    """

    def __init__(self, strings: Sequence[bytes], copies: np.ndarray):
        self._lengths = np.array([len(string) for string in strings])
        self._has_twin = copies > 1
        self.offsets = lengths_to_offsets(self._lengths + 1)
        if self.offsets[-1] > MAX_INDEX_SYMBOLS:
            raise ValueError(f"An index holds at most {MAX_INDEX_SYMBOLS} symbols")
        self._text = np.frombuffer(b"\0".join([*strings, bytes(8)]), np.uint8)
        self._remaining = np.repeat(
            self.offsets[1:] - 1, self._lengths + 1
        ) - np.arange(self.offsets[-1])
        symbols = (self._text[:-8] + np.uint16(1)) * (self._remaining > 0)

        suffixes = _build_suffix_array(symbols, self._remaining)
        bwt = symbols[suffixes - 1]
        is_head = is_run_start(bwt) | (bwt == 0)
        self._heads = np.flatnonzero(is_head)
        self._tails = np.append(self._heads[1:], len(bwt)) - 1
        self._head_samples, self._tail_samples = (
            suffixes[self._heads],
            suffixes[self._tails],
        )
        padded_head_mask = np.append(is_head, np.zeros(-len(is_head) % 64, bool))
        self._head_bits = np.packbits(padded_head_mask, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))

        # LF-mapping sends the runs to contiguous ranges, ordered by symbol.
        order = self._by_symbol = np.argsort(bwt[self._heads], kind="stable")
        self._shift = np.zeros(self.runs, np.int64)
        self._shift[order] = (
            lengths_to_offsets((self._tails - self._heads + 1)[order])[:-1]
            - self._heads[order]
        )

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._heads)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring starting at each position that also occurs elsewhere.

        This is the maximum longest common prefix (LCP) of a suffix with its two neighbours in sorted order. Within a
        run, LF-mapping keeps neighbours adjacent and increases their LCP by one. All strings are traversed in lockstep.
        """
        head_lcp, tail_lcp = self._matches_at_run_ends()
        statistics = np.zeros(self.offsets[-1], np.int64)
        rows = np.argsort(-self._lengths)
        lengths = self._lengths[rows]
        ends = self.offsets[rows + 1] - 1
        has_duplicate = self._has_twin[rows]
        prev_lcp = next_lcp = np.zeros(len(rows), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])), 1
        ):
            rows = rows[:n_active]
            runs = self._run_at(rows)
            prev_lcp = np.where(
                rows == self._heads[runs], head_lcp[runs], prev_lcp[:n_active] + 1
            )
            next_lcp = np.where(
                rows == self._tails[runs], tail_lcp[runs], next_lcp[:n_active] + 1
            )
            rows = rows + self._shift[runs]
            statistics[ends[:n_active] - step] = np.where(
                has_duplicate[:n_active], step, np.maximum(prev_lcp, next_lcp)
            )
        return statistics

    def _matches_at_run_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Use the samples to compute the LCP of each run's head and tail with its new neighbour after LF-mapping."""
        prev_runs = self._by_symbol[:-1]
        next_runs = self._by_symbol[1:]
        tail_pos = self._tail_samples[prev_runs] - 1
        head_pos = self._head_samples[next_runs] - 1
        limits = np.minimum(self._remaining[tail_pos], self._remaining[head_pos])
        head_lcp, tail_lcp = np.zeros((2, self.runs), np.int64)
        tail_lcp[prev_runs] = head_lcp[next_runs] = _common_prefix_lengths(
            self._text, tail_pos, head_pos, limits
        )
        return head_lcp, tail_lcp

    def _run_at(self, rows: np.ndarray) -> np.ndarray:
        words = rows >> 6
        return (
            self._heads_before[words]
            + np.bitwise_count(self._head_bits[words] << (~rows & 63).view(np.uint64))
            - 1
        )


def _build_suffix_array(symbols: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    padded = np.append(symbols, np.zeros(_INITIAL_PREFIX_LENGTH, symbols.dtype))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(symbols)] * (
            remaining > offset
        )

    suffixes = np.empty(len(symbols), np.int64)
    ranks = np.empty(len(symbols), np.int32)
    slots = positions = np.arange(len(symbols))
    prefix_length = _INITIAL_PREFIX_LENGTH
    while len(slots):
        keys = keys << _BITS | positions
        keys.sort()
        positions = keys & (MAX_INDEX_SYMBOLS - 1)
        is_group_start = is_run_start(keys >> _BITS)
        if prefix_length == _INITIAL_PREFIX_LENGTH:
            is_group_start |= remaining[positions] < prefix_length
        groups = np.maximum.accumulate(slots * is_group_start)
        suffixes[slots], ranks[positions] = positions, groups

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, positions = slots[tied], positions[tied]
        keys = groups[tied] << _BITS | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at ``limits``. Compares eight bytes at a time."""
    windows = sliding_uint64_view(text)
    lcp = np.zeros(len(left), np.int64)
    active_pairs, offset = np.flatnonzero(limits), 0
    while len(active_pairs):
        diff_bits = (
            windows[left[active_pairs] + offset] ^ windows[right[active_pairs] + offset]
        )
        lcp[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lcp, limits)
