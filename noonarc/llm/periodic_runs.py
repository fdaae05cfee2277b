"""Detect and collapse periodic word repetitions, such as those in scraped menus and looping generated text."""

import re
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.llm.cutting import RANGES_SCHEMA
from noonarc.llm.documents import select_texts
from noonarc.llm.lyndon import find_runs
from noonarc.llm.tasks import map_rows

RUNS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"
WORD_PATTERN = re.compile(r"\S+", re.ASCII)


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_exponent: float = 4
) -> DataFrame:
    """Find periodic runs of words, of any period, in each text and keep only the first period of each run.

    A run is a maximal span in which words ``period`` positions apart are identical, and which has no smaller period.
    Runs may overlap and nest; a word is dropped if it lies in any run after that run's first period. Words are split on
    ASCII whitespace.

    Null or empty texts have no runs and are returned as empty strings. Each text is searched in full, using memory
    proportional to its length. Runs with the same start are ordered by period. Duplicate input rows produce duplicate
    output rows. No shuffle is required.

    Args:
        min_words: Minimum run length in words.
        min_exponent: Minimum number of periods in a run; must be at least 2.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``runs`` (0-based ``start``, ``length`` and ``period``, in
        words), ``dropped_words``, and ``text`` with the remaining words joined by single spaces.
    """
    if min_exponent < 2:
        raise ValueError("A run spans at least two periods")

    def collapse(text: bytes) -> tuple:
        words = text.split()
        runs = find_runs(words, min_words, min_exponent)
        kept_words = list(_collapse_runs(words, runs)) if runs else words
        return len(words), runs, len(words) - len(kept_words), b" ".join(kept_words)

    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return map_rows(
        texts,
        collapse,
        ["text"],
        f"n_words BIGINT, runs {RUNS_SCHEMA}, dropped_words BIGINT, text STRING",
    )


def cut_runs(docs: DataFrame, min_words: int = 6, min_exponent: float = 4) -> DataFrame:
    """Drop the same words as ``collapse_runs``, but preserve line breaks, indentation and other whitespace.

    Each word is removed with its preceding whitespace, so the text after a run directly follows the run's first period.
    Texts without runs are unchanged, and null texts become empty strings. Long texts and duplicate rows are handled as
    in ``collapse_runs``.

    Returns:
        One row per input row: ``doc_id``, the remaining ``text``, ``removed_chars`` and the ``removed`` ranges in code
        points.
    """
    if min_exponent < 2:
        raise ValueError("A run spans at least two periods")

    def remove_repeats(text: str) -> tuple:
        runs = find_runs(text.encode().split(), min_words, min_exponent)
        removed = _repeated_ranges(text, runs) if runs else []
        cleaned = "".join(
            text[start:stop]
            for (_, start), (stop, _) in pairwise([(0, 0), *removed, (None, None)])
        )
        return cleaned, len(text) - len(cleaned), removed

    return map_rows(
        select_texts(docs),
        remove_repeats,
        ["text"],
        f"text STRING, removed_chars BIGINT, removed {RANGES_SCHEMA}",
    )


def max_exponent_run(runs: Column | str) -> Column:
    """Return the run with the most periods, or null if there is none. Comparison is exact; ties keep the first run."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def _collapse_runs(
    words: list[bytes], runs: list[tuple[int, int, int]]
) -> Iterator[bytes]:
    position = 0
    for start, stop in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        yield from words[position:start]
        position = max(position, stop)
    yield from words[position:]


def _repeated_ranges(
    text: str, runs: list[tuple[int, int, int]]
) -> list[tuple[int, int]]:
    """Return the sorted, merged code point ranges that cover each run after its first period."""
    word_ends = [word.end() for word in WORD_PATTERN.finditer(text)]
    ranges = []
    repeats = (
        (word_ends[first + period - 1], word_ends[first + length - 1])
        for first, length, period in runs
    )
    for start, end in sorted(repeats):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(ranges[-1][1], end)
        else:
            ranges.append((start, end))
    return ranges
