"""Find the runs (maximal repetitions) of a sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than each of its proper suffixes. Under either an alphabet order or its
reverse, one period of a run is the longest Lyndon word at some position within it (Bannai et al. 2017, "The 'Runs'
Theorem"). The two arrays therefore contain a root of every run, and extending each root both ways finds all runs.
"""

from collections.abc import Hashable, Sequence
from itertools import compress, count
from math import ceil
from operator import eq


def find_runs(
    symbols: Sequence[Hashable], min_length: int, min_exponent: float
) -> list[tuple[int, int, int]]:
    """Return ``start, length, period`` for each run that meets both minimums, sorted by start and then period.

    Three periods contain two full roots, so a Lyndon word is extended only if followed by one of the same length.
    Longest Lyndon words nest, so a position is in at most log n such pairs, and all extensions take O(n log n) steps.
    This bound does not hold for ``min_exponent`` below 3.
    """
    positions = {}
    for pos, symbol in enumerate(symbols):
        positions.setdefault(symbol, []).append(pos)
    letters = list(map(dict(zip(positions, count())).__getitem__, symbols))
    size, runs = len(letters), set()
    letter_at = [*letters, None].__getitem__

    for reverse in (False, True):
        ends = lyndon_ends(letters, list(positions.values()), reverse)
        stop_by_period = {}
        # Extend only a run's first root. It starts within the first period, so its first letter recurs right after it.
        for root in compress(count(), map(eq, letters, map(letter_at, ends))):
            period = ends[root] - root
            required_length = max(min_length, ceil(min_exponent * period))
            probe = root + required_length - period
            if (
                probe >= size
                or letters[probe] != letters[probe - period]
                or ends[root] < stop_by_period.get(period, 0)
            ):
                continue
            if (
                required_length >= 3 * period
                and ends[root + period] != root + 2 * period
            ):
                continue
            start = root - _extension(letters, root - 1, period, -1, root)
            stop = stop_by_period[period] = ends[root] + _extension(
                letters, root, period, 1, size - ends[root]
            )
            if stop - start >= required_length:
                runs.add((start, period, stop - start))
    return [(start, length, period) for start, period, length in sorted(runs)]


def lyndon_ends(
    letters: list[int], positions: list[list[int]], reverse: bool = False
) -> list[int]:
    """Return the end of the longest Lyndon word at each position, using phase 1 of Baier's suffix sorter (2016).

    Suffixes are grouped by a prefix, called their context, which is initially one letter. Groups are processed in
    descending order, and a processed suffix's context is its longest Lyndon word. That word is appended to the context
    of the nearest preceding unprocessed suffix, which moves to a new group just above its old one. Runs in linear time.

    Args:
        letters: The sequence, encoded as dense integer ids starting at 0.
        positions: The positions of each id, in ascending order.
        reverse: Reverse the alphabet order, making 0 the greatest letter.
    """
    size, n_letters = len(letters), len(positions)
    # Position -1 is a sentinel before the text. It is the only member of group ``n_letters``, which is never processed.
    ends = list(range(1, size + 2))
    prev_unprocessed = list(range(-1, size))
    group_of = [*letters, n_letters]
    members = [*positions, [-1]]
    prev_group = [n_letters, *range(n_letters)]
    next_group = [*range(1, n_letters + 1), 0]
    if reverse:
        prev_group, next_group = next_group, prev_group

    group = prev_group[n_letters]
    n_groups = n_letters + 1
    while group != n_letters:
        first_new_group = n_groups
        for pos in members[group]:
            if (
                group_of[pos] != group
            ):  # Stale entry: the suffix has moved to another group.
                continue
            parent = prev_unprocessed[pos]
            end = ends[parent] = ends[pos]
            prev_unprocessed[end] = parent
            old_group = group_of[parent]
            if (
                len(members[old_group]) == 1 and old_group < first_new_group
            ):  # Singleton groups need no splitting.
                continue
            successor = next_group[old_group]
            if successor >= first_new_group:
                members[successor].append(parent)
                group_of[parent] = successor
            else:
                members.append([parent])
                prev_group.append(old_group)
                next_group.append(successor)
                group_of[parent] = next_group[old_group] = prev_group[successor] = (
                    n_groups
                )
                n_groups += 1
        group = prev_group[group]
    return ends[:-1]


def _extension(
    letters: list[int], start: int, period: int, step: int, limit: int
) -> int:
    """Return the longest common extension of two positions one period apart, scanning forwards or backwards."""
    for length, pos in enumerate(range(start, start + step * limit, step)):
        if letters[pos] != letters[pos + period]:
            return length
    return limit
