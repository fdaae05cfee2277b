"""Span extraction for corpus-wide deduplication: sliding sentence windows and fragments of long sentences.

A passage that starts and ends mid-sentence may contain no complete window, and unpunctuated text has none at all.
Only in those cases are spans selected by winnowing (Schleimer, Wilkerson and Aiken 2003). The selection depends only on
the passage itself, so it is the same wherever the passage occurs.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# A sentence ends at a newline, a full-width terminator, or a terminator plus optional closing marks and whitespace.
SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=[\n。！？])\s*|["'”’»)\]]*+\s+)"""
)
WORD_PATTERN = re.compile(r"\S+")
WINDOWS_PER_CHUNK = 1 << 14


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset and the last one's end offset. Sentences include trailing whitespace."""
    start = len(text) - len(text.lstrip())
    boundaries = [
        start,
        *(match.end() for match in SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def extract_spans(
    text: str,
    span_sentences: int,
    passage_words: int | None,
    guarantee_words: int | None,
) -> Iterator[tuple[str, int, int]]:
    """Yield each span's space-joined words and its range in code points, ordered by start offset."""
    boundaries = find_sentence_boundaries(text)
    sentences = [text[start:end].split() for start, end in pairwise(boundaries)]
    words = [*chain.from_iterable(sentences)]
    sentence_starts = [0, *accumulate(map(len, sentences))]
    spans = {*_iter_sentence_windows(sentence_starts, span_sentences, passage_words)}
    offsets = dict(zip(sentence_starts, boundaries, strict=True))
    if (
        passage_words
        and guarantee_words
        and (
            winnowed := {
                *_winnow_spans(words, sentence_starts, passage_words, guarantee_words)
            }
        )
    ):
        spans |= winnowed
        offsets = [
            word.start()
            for sentence in pairwise(boundaries)
            for word in WORD_PATTERN.finditer(text, *sentence)
        ]
        offsets.append(len(text))
    for start_word, end_word in sorted(spans):
        yield " ".join(words[start_word:end_word]), offsets[start_word], offsets[
            end_word
        ]


def _iter_sentence_windows(
    sentence_starts: list[int], span_sentences: int, passage_words: int | None
) -> Iterator[tuple[int, int]]:
    """For each starting sentence, yield the word range of the shortest window with enough sentences or words."""
    start = 0
    for end in range(1, len(sentence_starts)):
        while end - start >= span_sentences or sentence_starts[end] - sentence_starts[
            start
        ] >= (passage_words or np.inf):
            yield sentence_starts[start], sentence_starts[end]
            start += 1


def _winnow_spans(
    words: list[str],
    sentence_starts: list[int],
    passage_words: int,
    guarantee_words: int,
) -> Iterator[tuple[int, int]]:
    """Winnow the windows of ``guarantee_words`` words that have too few words in complete sentences.

    Each window selects its half-length span with the smallest sum of word hashes. These spans are long enough that
    those of adjacent windows touch or overlap, so they cover a long passage without gaps.
    """
    window_starts = np.arange(len(words) - guarantee_words + 1)
    boundaries = np.array(sentence_starts)
    covered_words = (
        boundaries[boundaries.searchsorted(window_starts + guarantee_words) - 1]
        - boundaries[boundaries.searchsorted(window_starts, "right")]
    )
    uncovered_starts = window_starts[covered_words < passage_words]
    if not len(uncovered_starts):
        return
    span_length = max(passage_words, guarantee_words // 2 + 1)
    prefix_sums = np.fromiter(
        chain([0], map(xxhash.xxh3_64_intdigest, map(str.encode, words))), np.uint64
    ).cumsum()
    candidates = sliding_window_view(
        prefix_sums[span_length:] - prefix_sums[:-span_length],
        guarantee_words - span_length + 1,
    )
    for offset in range(0, len(uncovered_starts), WINDOWS_PER_CHUNK):
        chunk = uncovered_starts[offset : offset + WINDOWS_PER_CHUNK]
        for start in set((chunk + candidates[chunk].argmin(axis=1)).tolist()):
            yield start, start + span_length
