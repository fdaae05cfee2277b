"""Substring deduplication using sliding sentence windows (Raffel et al. 2020, section 2.2)."""

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.llm.cutting import remove_ranges
from noonarc.llm.documents import select_texts
from noonarc.llm.skew import group_sizes, salted_join
from noonarc.llm.spans import extract_spans
from noonarc.llm.tasks import map_rows
from noonarc.workspace import new_folder_path, staged

SPAN_KEY = ["high", "low"]
SPAN_FIELDS = {
    "high": "BIGINT",
    "low": "BIGINT",
    "start": "INT",
    "end": "INT",
    "again": "BOOLEAN",
}


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    passage_words: int | None = 20,
    sure_words: int | None = 51,
) -> DataFrame:
    """Remove every sentence in a span that already occurred in a smaller ``doc_id`` or earlier in the same document.

    Spans are compared by a 128-bit hash after whitespace normalisation. The first occurrence of a span never triggers
    a removal. Texts too short to form a span are unchanged, and null texts become empty strings. Duplicate rows are
    preserved and do not count as repeats of each other.

    Args:
        span_sentences: Number of consecutive sentences per span.
        passage_words: Word count at which fewer sentences also form a span. None disables this and ``sure_words``.
        sure_words: Verbatim repeats of this many words are guaranteed to be removed, regardless of punctuation.
            Sentence fragments are used as spans where complete sentences cannot ensure this. None disables it.

    Returns:
        ``doc_id``, the remaining ``text``, ``removed_chars`` and the ``removed`` ranges for every input row.
    """
    if span_sentences < 1:
        raise ValueError("A span needs a sentence")
    if passage_words and sure_words and sure_words < passage_words:
        raise ValueError(
            "sure_words cannot be less than passage_words, the least that a part of a sentence needs"
        )

    def hash_spans(text: str) -> tuple:
        return _hash_spans(
            extract_spans(text, span_sentences, passage_words, sure_words)
        )

    texts = select_texts(docs)
    schema = ", ".join(
        f"{name} ARRAY<{data_type}>" for name, data_type in SPAN_FIELDS.items()
    )
    hashed = map_rows(texts, hash_spans, ["text"], schema)
    with staged(hashed.select("doc_id", F.inline(F.arrays_zip(*SPAN_FIELDS)))) as spans:
        first_in_doc = spans.where("NOT again")
        owners = group_sizes(
            first_in_doc, SPAN_KEY, F.min("doc_id").alias("owner")
        ).where("n > 1")
        cross_doc_duplicates = salted_join(
            first_in_doc, new_folder_path(owners), SPAN_KEY, ["doc_id"]
        ).where("doc_id > owner")
        range_cols = ["doc_id", "start", "end"]
        duplicate_ranges = new_folder_path(
            cross_doc_duplicates.select(range_cols).union(
                spans.where("again").select(range_cols)
            )
        )
    return remove_ranges(texts, duplicate_ranges)


def _hash_spans(spans: Iterable[tuple[str, int, int]]) -> tuple:
    """Hash a text's spans into ``SPAN_FIELDS`` arrays.

    Duplicates within the text are flagged as ``again``, and merged if they are adjacent or overlap.
    """
    digests = []
    starts = []
    ends = []
    is_duplicate = []
    seen = set()
    for span_text, start, end in spans:
        digest = xxhash.xxh3_128_digest(span_text.encode())
        if digest in seen and is_duplicate[-1] and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
            continue
        digests.append(digest)
        starts.append(start)
        ends.append(end)
        is_duplicate.append(digest in seen)
        seen.add(digest)
    hash_halves = np.frombuffer(b"".join(digests), "<i8").tolist()
    return hash_halves[::2], hash_halves[1::2], starts, ends, is_duplicate
