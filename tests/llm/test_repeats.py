"""Tests for deduplicating repeated sentences and shared blocks of lines."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from noonarc.llm import jobs
from noonarc.llm.cutting import remove_ranges
from noonarc.llm.line_dedup import (
    line_shingles,
    build_alignment_batches,
    remove_aligned_blocks,
)
from noonarc.llm.patience import align, find_common_blocks
from noonarc.llm.spans import find_sentence_boundaries, extract_spans
from noonarc.llm.substring_dedup import remove_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm.brute_force import merge_intervals
from tests.llm.made_up import documents, make_prose
from tests.made_up import make_df
from tests.plans import recorded_plans


def collect_texts(df) -> list[str]:
    return [row.text for row in df.orderBy("doc_id").collect()]


def reference_spans(text: str) -> list[tuple[int, int]]:
    boundaries = find_sentence_boundaries(text)
    spans = set()
    for first, start in enumerate(boundaries):
        for count, end in enumerate(boundaries[first + 1 : first + 4], start=1):
            if count == 3 or len(text[start:end].split()) >= 20:
                spans.add((start, end))
                break
    words = list(re.finditer(r"\S+\s*", text))
    hashes = [xxhash.xxh3_64_intdigest(word[0].strip().encode()) for word in words]
    sentence_starts = list(
        accumulate(len(text[start:end].split()) for start, end in pairwise(boundaries))
    )
    for window in range(len(words) - 50):
        inner_starts = sentence_starts[
            bisect_right(sentence_starts, window) : bisect_left(
                sentence_starts, window + 51
            )
        ]
        if not inner_starts or inner_starts[-1] - inner_starts[0] < 20:
            first = min(
                range(window, window + 26),
                key=lambda i: sum(hashes[i : i + 26]) % 2**64,
            )
            spans.add((words[first].start(), words[first + 25].end()))
    return sorted(spans)


def test_span_dedup_job_matches_sequential_reference(spark, corpus_dir, corpus):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(corpus)):
        duplicate_mask = bytearray(len(text))
        for start, end in reference_spans(text):
            words = tuple(text[start:end].split())
            if words in seen:
                duplicate_mask[start:end] = b"x" * (end - start)
            seen.add(words)
        for match in reversed(list(re.finditer(b"x+", duplicate_mask))):
            text = text[: match.start()] + text[match.end() :]
        deduplicated[doc_id] = text
    expected = [
        (doc_id, deduplicated[doc_id], len(text) - len(deduplicated[doc_id]))
        for doc_id, text in corpus
    ]
    assert any(removed for _, _, removed in expected)
    assert_same_rows(
        jobs.texts_without_repeated_spans(spark, corpus_dir).drop("removed"), expected
    )


def test_sentences_split_at_terminal_punctuation_and_line_breaks():
    sentences = [
        "Pi is 3.14. ",
        'He said "Stop!"  ',
        "A title\n\n",
        "好。",
        "Well... ",
        "no stop",
    ]
    text = "\n " + "".join(sentences)
    assert [
        text[start:end] for start, end in pairwise(find_sentence_boundaries(text))
    ] == sentences


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = make_prose(0, 6)
    unique_texts = [make_prose(seed, 2) for seed in range(1, 301)]
    texts = [
        f"{text} {passage.replace(' ', '  ', i % 3)} {unique_texts[i - 1]}"
        for i, text in enumerate(unique_texts)
    ]
    expected = [
        texts[0],
        *(f"{text} {previous}" for previous, text in pairwise(unique_texts)),
    ]
    boilerplate = "Yes. No. Maybe. "
    repeated = make_prose(500, 3) + "\n"
    texts += [
        boilerplate + make_prose(501),
        boilerplate + make_prose(502),
        repeated * 3,
    ]
    assert collect_texts(remove_repeated_spans(documents(spark, texts))) == [
        *expected,
        texts[-3],
        make_prose(502),
        repeated,
    ]


def test_keeps_short_three_sentence_footer_only_in_first_document(spark):
    # The footer is synthetic test data.
    footer = "Thanks for reading. Share this page. All rights reserved."
    bodies = [make_prose(seed) + "\n" for seed in range(30)]
    result = remove_repeated_spans(documents(spark, [text + footer for text in bodies]))
    assert collect_texts(result) == [bodies[0] + footer, *bodies[1:]]


def test_removes_duplicate_passage_without_whitespace(spark):
    # The sentences are synthetic test data.
    passage = "".join(f"这是第{number}句话。" for number in range(40))
    result = remove_repeated_spans(
        documents(spark, [passage, passage, f"开头。{passage}结尾。"])
    )
    rows = result.orderBy("doc_id").select("text", "removed_chars").collect()
    assert rows == [(passage, 0), ("", len(passage)), ("开头。结尾。", len(passage))]


def test_removes_only_covered_sentences_when_passage_words_is_none(spark):
    docs = documents(spark, ["A. B. C. D.", "😀. B. C. D. E.", "A. B. X."])
    rows = (
        remove_repeated_spans(docs, passage_words=None)
        .orderBy("doc_id")
        .select("text", "removed")
        .collect()
    )
    assert rows == [("A. B. C. D.", []), ("😀. E.", [(3, 12)]), ("A. B. X.", [])]


@settings(max_examples=1000)
@given(
    st.lists(st.integers(1, 45), max_size=12),
    st.integers(0, 60),
    st.integers(0, 60),
    st.integers(0, 999),
)
def test_passage_over_fifty_words_shares_spans_across_occurrences(
    sentence_lengths, n_before, n_after, seed
):
    sentence_ends = set(accumulate(sentence_lengths))
    words = [
        f"w{seed}x{i}" + "." * (i in sentence_ends)
        for i in range(n_before + 51 + n_after)
    ]
    passage = " ".join(words[n_before : n_before + 51])
    seen = {span for span, _, _ in extract_spans(" ".join(words), 3, 20, 51)}
    for text in (
        passage,
        f"{make_prose(seed)} and {passage} so {make_prose(seed + 1)}",
    ):
        covered = merge_intervals(
            (start, end)
            for span, start, end in extract_spans(text, 3, 20, 51)
            if span in seen
        )
        assert any(len(text[start:end].split()) >= 20 for start, end in covered)


def test_removes_unpunctuated_passage_as_single_range(spark):
    passage, *unique = (
        make_prose(seed, 1, words=words).rstrip(".")
        for seed, words in enumerate([40_000, 70, 80, 90, 60])
    )
    texts = [
        f"{unique[0]} {passage} {unique[1]}",
        f"{unique[2]} {passage} {unique[3]}",
        "la " * 100_000,
    ]
    first, second, repetitive = (
        remove_repeated_spans(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert first.text == texts[0] and len(second.removed) == 1
    assert (
        second.text.startswith(unique[2])
        and second.text.endswith(unique[3])
        and len(second.text.split()) <= 90 + 50 + 60
    )
    assert repetitive.text == "la " * 26
    assert (
        collect_texts(remove_repeated_spans(documents(spark, texts), sure_words=None))
        == texts
    )


def reference_runs(lines: list[str]) -> set[tuple[str, ...]]:
    runs = {tuple(lines)} if len("".join(lines)) >= 40 else set()
    for i in (i for i, line in enumerate(lines) if line):
        forward = [lines[i:stop] for stop in range(i + 1, len(lines) + 1)]
        backward = [lines[start : i + 1] for start in range(i, -1, -1)]
        for candidates, min_lines in ((forward, 2), (forward, 3), (backward, 2)):
            runs.update(
                [
                    tuple(run)
                    for run in candidates
                    if len("".join(run)) >= 40 and sum(map(bool, run)) >= min_lines
                ][:1]
            )
    return runs


def test_line_dedup_job_matches_reference_alignment_with_first_occurrences(
    spark, corpus_dir, corpus
):
    lines_by_doc = {
        doc_id: [line.strip(" \t\r\v\f") for line in text.split("\n")]
        for doc_id, text in corpus
    }
    inverted_index, expected = defaultdict(set), []
    for doc_id, lines in lines_by_doc.items():
        for key in (*lines, *reference_runs(lines)):
            inverted_index[key].add(doc_id)
    for doc_id, text in corpus:
        lines, shared_by_doc, removed_indices = (
            lines_by_doc[doc_id],
            defaultdict(set),
            set(),
        )
        candidate_ids = {min(inverted_index[run]) for run in reference_runs(lines)} - {
            doc_id
        }
        is_duplicate = {line: min(inverted_index[line]) < doc_id for line in lines}
        for duplicate_run in (
            list(group)
            for duplicated, group in groupby(filter(None, lines), is_duplicate.get)
            if duplicated
        ):
            if len("".join(duplicate_run)) >= 40:
                candidate_ids.add(
                    min(min(map(inverted_index.get, duplicate_run), key=len))
                )
            for line in duplicate_run:
                shared_by_doc[min(inverted_index[line])].add(line)
        candidate_ids.update(
            earlier_id
            for earlier_id, shared in shared_by_doc.items()
            if len("".join(shared)) >= 40
        )
        for earlier_id in candidate_ids:
            blocks = find_common_blocks(lines_by_doc[earlier_id], lines)
            removed_indices.update(
                *(block for block in blocks if sum(len(lines[i]) for i in block) >= 40)
            )
        remaining = "".join(
            line
            for i, line in enumerate(re.split("(?<=\n)", text))
            if i not in removed_indices
        )
        expected.append((doc_id, remaining, len(text) - len(remaining)))
    assert any(removed for _, _, removed in expected)
    assert_same_rows(
        jobs.texts_without_shared_blocks(spark, corpus_dir).drop("removed"), expected
    )


def test_removes_short_lines_only_within_aligned_blocks(spark):
    a, b, c, d, new = (make_prose(seed, 1, words=14) + "\n" for seed in range(5))
    cases = [
        (a + "}\n" + b + c, None),
        (d, None),
        (new + a + "  }\r\n" + b + "own\n" + d, new + "own\n"),
    ]
    cases += [("Back to the top\n" + make_prose(seed), None) for seed in range(10, 40)]
    cases += (
        [(a + "}\n" + b + c, "")] * 15
        + [(make_prose(7), None)]
        + [(make_prose(7), "")] * 200
    )
    result = remove_aligned_blocks(documents(spark, [text for text, _ in cases]))
    assert collect_texts(result) == [
        text if remaining is None else remaining for text, remaining in cases
    ]


def test_keeps_only_first_occurrence_of_line_at_any_document_frequency(spark):
    cases = [
        (f"{n_docs:068}\n", f"{n_docs} {i} {make_prose(i)}", i)
        for n_docs in (20, 21, 1000)
        for i in range(n_docs)
    ]
    result = remove_aligned_blocks(
        documents(spark, [line + body for line, body, _ in cases])
    )
    assert collect_texts(result) == [
        body if i else line + body for line, body, i in cases
    ]


@pytest.mark.parametrize("max_broadcast_ranges", [0, 10_000])
def test_merges_and_removes_ranges_without_python_udfs(spark, max_broadcast_ranges):
    rng = random.Random(0)
    texts = [f"😀{make_prose(seed, 30, 'fr')}é" for seed in range(40)]
    ranges_by_doc = [
        [
            (start, min(start + rng.randint(1, 9), len(text)))
            for start in rng.choices(range(len(text)), k=i * 5)
        ]
        for i, text in enumerate(texts)
    ]
    ranges_by_doc[1], ranges_by_doc[2] = [(0, len(texts[1]))], [(0, 3), (3, 5), (0, 3)]
    expected = []
    for i, (text, ranges) in enumerate(zip(texts, ranges_by_doc, strict=True)):
        removed_offsets = {
            offset for start, end in ranges for offset in range(start, end)
        }
        remaining = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in removed_offsets
        )
        expected.append(
            (
                i,
                remaining,
                len(removed_offsets),
                list(map(tuple, merge_intervals(ranges))),
            )
        )
    ranges_df = make_df(
        spark,
        "doc_id BIGINT, start INT, end INT",
        [(i, *span) for i in range(40) for span in ranges_by_doc[i]],
    )
    with recorded_plans() as plans:
        assert (
            sorted(
                remove_ranges(
                    documents(spark, texts), ranges_df, max_broadcast_ranges
                ).collect()
            )
            == expected
        )
    assert not re.search("Python|Arrow", "".join(plans))


def test_removes_block_of_short_lines_when_total_length_meets_threshold(spark):
    lines = [f"{number:035}\n" for number in range(500)]
    prefix = make_prose(1) + "\n"
    suffix = make_prose(2)
    texts = [
        "".join(lines),
        "".join(lines),
        "".join([prefix, *lines[7:9], suffix]),
        lines[20] + make_prose(3),
    ]
    assert collect_texts(remove_aligned_blocks(documents(spark, texts))) == [
        texts[0],
        "",
        prefix + suffix,
        texts[3],
    ]


@pytest.mark.parametrize("copies", [19, 1000])
def test_removes_duplicates_whose_lines_first_occur_in_different_documents(
    spark, copies
):
    long, short = (
        [f"{number:0{width}}\n" for number in range(count)]
        for width, count in ((80, 5), (6, 12))
    )
    fragments = long + ["".join(short[start : start + 3]) for start in range(10)]
    sources = [fragment + make_prose(seed) for seed, fragment in enumerate(fragments)]
    bodies = [make_prose(seed) for seed in range(100, 100 + copies)]
    texts = [
        *sources,
        *["".join(long)] * copies,
        *("".join(short) + text for text in bodies),
    ]
    expected = [*sources, *[""] * copies, "".join(short) + bodies[0], *bodies[1:]]
    assert collect_texts(remove_aligned_blocks(documents(spark, texts))) == expected


@given(st.lists(st.sampled_from([0, 1, 7, 20, 39, 40, 90]), max_size=12))
def test_multiline_blocks_meeting_threshold_are_covered_by_contained_shingles(
    line_lengths,
):
    shingles = line_shingles(line_lengths, 40)
    assert len(shingles) <= 3 * len(line_lengths)
    for first, last in combinations(
        (index for index, length in enumerate(line_lengths) if length), 2
    ):
        if sum(line_lengths[first : last + 1]) >= 40:
            covered = {
                i
                for start, stop in shingles
                if first <= start and stop <= last + 1
                for i in range(start, stop)
            }
            assert all(
                index in covered
                for index in range(first, last + 1)
                if line_lengths[index]
            )


def test_aligns_very_long_documents_in_full(spark):
    lines = [f"{number:050}\n" for number in range(100_000)]
    texts = [
        "".join(lines),
        "".join([*lines[:70_000], "inserted\n", *lines[70_000:], "added"]),
    ]
    assert collect_texts(remove_aligned_blocks(documents(spark, texts))) == [
        texts[0],
        "inserted\nadded",
    ]


@pytest.mark.parametrize("comes_first", [True, False])
def test_aligns_composite_document_with_each_of_its_many_sources(spark, comes_first):
    parts = [f"{number:050}\n" for number in range(20_000)]
    composite = "".join(f"{part}* * *\n" for part in reversed(parts))
    sources = [f"{part}Fin" for part in parts]
    texts = [composite, *sources] if comes_first else [*sources, composite]
    expected = (
        [composite, *["Fin"] * len(parts)]
        if comes_first
        else [*sources, "* * *\n" * len(parts)]
    )
    assert collect_texts(remove_aligned_blocks(documents(spark, texts))) == expected


def test_alignment_batches_cover_each_pair_once_and_are_sized_by_host_length(spark):
    line_counts = {0: 5000, 1: 4} | dict.fromkeys(range(2, 3002), 4)
    pairs = [
        (doc_id, earlier_id, 4, line_counts[earlier_id])
        for earlier_id in (0, 1)
        for doc_id in range(2, 3002)
    ]
    pairs_df = make_df(
        spark, "doc_id BIGINT, earlier BIGINT, n_lines INT, earlier_lines INT", pairs
    )
    rows = build_alignment_batches(
        pairs_df, make_df(spark, "doc_id BIGINT, size INT", line_counts.items())
    ).collect()
    batched_pairs = [
        (doc.doc_id, row.host.doc_id, doc.size, row.host.size)
        for row in rows
        for doc in row.guests
    ]
    assert sorted(batched_pairs) == sorted(pairs)
    assert sum(row.host.doc_id == 0 for row in rows) == 3
    assert max(len(row.guests) for row in rows if row.host.doc_id == 1) < 100


@given(*[st.lists(st.integers(0, 9), max_size=9)] * 2)
def test_alignment_is_common_subsequence_and_longest_for_unique_lines(old, new):
    pairs = align(old, new)
    assert all(old[i] == new[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )
    old, new = list(dict.fromkeys(old)), list(dict.fromkeys(new))
    next_length = len(align(old, new)) + 1
    assert not set(combinations(old, next_length)) & set(combinations(new, next_length))


def test_patience_diff_prefers_unique_lines_over_frequent_lines():
    assert align("x}}}Uy", "zU}}}w") == [(4, 1)]
    assert find_common_blocks("aXbcYd", "-a+bcd") == [
        range(1, 2),
        range(3, 5),
        range(5, 6),
    ]
