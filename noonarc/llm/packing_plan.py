"""Bin packing of piece lengths into fixed-capacity sequences.

The plan is built from a histogram of lengths and records how often each combination is used. Its size and the cost of
computing it therefore depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3
# Each candidate plan starts with one of these fractions of the exact-fit patterns.
EXACT_FILL_FRACTIONS = (1.0, 0.95, 0.8, 0.5, 0.0)


class PackingPattern(NamedTuple):
    """A layout used ``sequences`` times, with ``contents[length]`` pieces of each length and ``free`` unused tokens."""

    free: int
    contents: Counter
    sequences: int


class SubsetSumIndex:
    """Track how many combinations of one, two or three available pieces sum to each total length."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length. A negative ``count`` removes pieces."""
        old_count = min(self.available[length], MAX_COMPLEMENT)
        self.available[length] += count
        new_count = min(self.available[length], MAX_COMPLEMENT)
        if old_count != new_count:
            for n_pieces in range(1, MAX_COMPLEMENT + 1):
                self._count_ways(n_pieces, length, old_count, -1)
            for n_pieces in range(MAX_COMPLEMENT, 0, -1):
                self._count_ways(n_pieces, length, new_count, 1)

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: limit + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces (at most three) that sum to ``gap`` and return their lengths, or None if impossible."""
        subset_sizes = np.flatnonzero(self.ways[:, gap])
        if not len(subset_sizes):
            return None
        complement = []
        for n_pieces in range(subset_sizes[0], 0, -1):
            candidates = np.flatnonzero(
                (self.available[: gap + 1] > 0) & (self.ways[n_pieces - 1, gap::-1] > 0)
            )
            # Prefer an even split to conserve short pieces, the only ones that can fill small gaps.
            for length in candidates[
                np.argsort(abs(candidates * n_pieces - gap), kind="stable")
            ].tolist():
                self.add(length, -1)
                if self.ways[n_pieces - 1, gap - length]:
                    complement.append(length)
                    gap -= length
                    break
                self.add(length, 1)
        return complement

    def _count_ways(
        self, n_pieces: int, length: int, available: int, sign: int
    ) -> None:
        for copies in range(1, min(n_pieces, available) + 1):
            self.ways[n_pieces, copies * length :] += (
                sign * self.ways[n_pieces - copies, : -copies * length]
            )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan the packing of ``counts[length]`` pieces of each length: exact fits first, then best fit for the remainder.

    The last exact-fit patterns may consume pieces that could have been packed with the remainder. They are dropped when
    that saves sequences, so the plan never uses more sequences than best-fit decreasing.
    """
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    exact_fits = exact_patterns(counts, capacity)
    plans = []
    for fraction in EXACT_FILL_FRACTIONS:
        selected = exact_fits[: round(fraction * len(exact_fits))]
        remaining = Counter(counts)
        for pattern in selected:
            remaining.subtract(
                {
                    length: copies * pattern.sequences
                    for length, copies in pattern.contents.items()
                }
            )
        plans.append(selected + best_fit_patterns(remaining, capacity))
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def exact_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Greedily build exact-fit patterns, starting each with the longest piece and reusing it while pieces remain."""
    index = SubsetSumIndex(counts, capacity)
    patterns = []
    while longest := index.longest(capacity):
        prefix, complement, length = [], None, longest
        while length and complement is None:
            index.add(length, -1)
            prefix.append(length)
            gap = capacity - sum(prefix)
            complement = index.take_complement(gap)
            length = index.longest(
                gap // 2
            )  # If three pieces cannot fill the gap, shrink it with another piece.

        contents = Counter(prefix + (complement or []))
        for length, copies in contents.items():
            index.add(length, copies)
        if complement is None:
            index.add(longest, -index.available[longest])
            continue
        n_sequences = min(
            int(index.available[length]) // copies
            for length, copies in contents.items()
        )
        for length, copies in contents.items():
            index.add(length, -copies * n_sequences)
        patterns.append(PackingPattern(0, contents, n_sequences))
    return patterns


def best_fit_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing. Sequences with identical contents are filled together."""
    patterns = [PackingPattern(capacity, Counter(), sum(counts.values()))]
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit = patterns.pop(bisect_left(patterns, length, key=_free_capacity))
            copies = min(best_fit.free // length, count)
            n_sequences = min(best_fit.sequences, count // copies)
            count -= copies * n_sequences
            contents = best_fit.contents + Counter({length: copies})
            insort(
                patterns,
                PackingPattern(best_fit.free - copies * length, contents, n_sequences),
                key=_free_capacity,
            )
            if n_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - n_sequences),
                    key=_free_capacity,
                )
    return [pattern for pattern in patterns if pattern.contents]


def _free_capacity(pattern: PackingPattern) -> int:
    return pattern.free
