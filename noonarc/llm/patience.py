"""Patience diff of two sequences of lines."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Lines = Sequence[Hashable]


class IndexedLines(list):
    """A list of lines with a position index, so that alignment cost scales with the shorter sequence."""

    def __init__(self, lines: Lines) -> None:
        super().__init__(lines)
        self.places = {}
        for position, line in enumerate(lines):
            self.places.setdefault(line, []).append(position)

    def only_place(self, line: Hashable, start: int, stop: int) -> int | None:
        """Return the position of ``line`` if it occurs exactly once in ``[start, stop)``, otherwise None."""
        positions = self.places.get(line, ())
        first = bisect_left(positions, start)
        return positions[first] if bisect_left(positions, stop) == first + 1 else None


def find_common_blocks(old: Lines, new: Lines) -> list[range]:
    """Return the ranges of positions in ``new`` that align with consecutive lines of ``old``."""
    blocks, expected_pair = [], None
    for i, j in align(old, new):
        if (i, j) == expected_pair:
            blocks[-1] = range(blocks[-1].start, j + 1)
        else:
            blocks.append(range(j, j + 1))
        expected_pair = (i + 1, j + 1)
    return blocks


def align(old: Lines, new: Lines) -> list[tuple[int, int]]:
    """Return the position pairs of matching lines, increasing in both sequences.

    The common prefix and suffix are matched first. Among lines that are unique in both remaining ranges, the longest
    increasing subsequence provides the anchors, and the ranges between anchors are aligned in the same way.
    """
    old, new = (
        lines if isinstance(lines, IndexedLines) else IndexedLines(lines)
        for lines in (old, new)
    )
    pairs = []
    pending_ranges = [(0, len(old), 0, len(new))]
    while pending_ranges:
        i, i_stop, j, j_stop = pending_ranges.pop()
        while i < i_stop and j < j_stop and old[i] == new[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_stop and j < j_stop and old[i_stop - 1] == new[j_stop - 1]:
            i_stop, j_stop = i_stop - 1, j_stop - 1
            pairs.append((i_stop, j_stop))
        if i == i_stop or j == j_stop:
            continue
        shorter = old[i:i_stop] if i_stop - i < j_stop - j else new[j:j_stop]
        positions = (
            (old.only_place(line, i, i_stop), new.only_place(line, j, j_stop))
            for line in shorter
        )
        anchors = _longest_increasing_subsequence(
            sorted(pair for pair in positions if None not in pair)
        )
        for anchor_i, anchor_j in anchors:
            pending_ranges.append((i, anchor_i, j, anchor_j))
            i, j = anchor_i + 1, anchor_j + 1
        if anchors:
            pending_ranges.append((i, i_stop, j, j_stop))
        pairs += anchors
    return sorted(pairs)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the subsequence by patience sorting on each pair's second element. Nodes link to their predecessors."""
    pile_tops = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda node: node[0][1])
        pile_tops[pile : pile + 1] = [(pair, pile_tops[pile - 1] if pile else None)]
    subsequence, node = [], pile_tops[-1] if pile_tops else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
