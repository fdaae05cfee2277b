"""Tests for Lyndon arrays and for detecting and collapsing periodic runs."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noonarc.llm import jobs, lyndon
from noonarc.llm.documents import read_corpus_table
from noonarc.llm.lyndon import find_runs, lyndon_ends
from noonarc.llm.periodic_runs import collapse_runs, cut_runs, max_exponent_run
from tests.llm import brute_force
from tests.llm.made_up import documents
from tests.plans import explain_plan

PERIODIC_SEQUENCES = st.builds(
    lambda root, size: (root * 30)[:size],
    st.lists(st.integers(0, 2), max_size=6),
    st.integers(0, 30),
)
REPETITIVE_SEQUENCES = st.lists(PERIODIC_SEQUENCES, max_size=5).map(
    lambda parts: sum(parts, [])
)


@settings(max_examples=300)
@given(REPETITIVE_SEQUENCES, st.booleans())
def test_lyndon_ends_finds_next_smaller_suffix_in_both_orders(symbols, reverse):
    alphabet = sorted(set(symbols))
    ranks = [alphabet.index(symbol) for symbol in symbols]
    positions = [
        [i for i, rank in enumerate(ranks) if rank == target]
        for target in range(len(alphabet))
    ]
    text = [-rank if reverse else rank for rank in ranks]
    expected = [
        next(j for j in range(i + 1, len(text) + 1) if text[j:] < text[i:])
        for i in range(len(text))
    ]
    assert lyndon_ends(ranks, positions, reverse) == expected


@settings(max_examples=500)
@given(
    REPETITIVE_SEQUENCES,
    st.integers(1, 4),
    st.sampled_from([(2, 2), (6, 4), (1, 2.5), (9, 2)]),
)
def test_find_runs_matches_brute_force(symbols, repeats, thresholds):
    assert find_runs(symbols * repeats, *thresholds) == brute_force.find_periodic_runs(
        symbols * repeats, *thresholds
    )


def test_find_runs_detects_cubic_runs_in_all_short_binary_strings():
    for symbols in product("ab", repeat=12):
        assert find_runs(symbols, 1, 3) == brute_force.find_periodic_runs(symbols, 1, 3)


@pytest.mark.parametrize("root", ["a", "ab", "aab"])
def test_find_runs_stays_linear_when_a_long_run_is_interrupted(monkeypatch, root):
    original_extension = lyndon._extension
    extension_lengths = []

    def spy_extension(*args) -> int:
        extension_lengths.append(original_extension(*args))
        return extension_lengths[-1]

    monkeypatch.setattr(lyndon, "_extension", spy_extension)
    prefix, suffix = root * 2000, root * 8000
    runs = find_runs(f"{prefix}x{suffix}", 6, 4)
    assert runs == [
        (0, len(prefix), len(root)),
        (len(prefix) + 1, len(suffix), len(root)),
    ]
    assert sum(extension_lengths) < 4 * len(prefix + suffix)


def test_fibonacci_word_run_count_matches_known_formula():
    words = ["a", "ab"]
    while len(words) < 22:
        words.append(words[-1] + words[-2])
    assert len(find_runs(words[-1], 2, 2)) == 2 * len(words[-3]) - 3


def test_job_matches_brute_force_without_a_shuffle(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        words = re.findall("[^ \t-\r]+", text)
        retained_words = brute_force.collapse_periodic_runs(
            words, runs := brute_force.find_periodic_runs(words)
        )
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(retained_words),
                " ".join(retained_words),
            )
        )
    result_df = jobs.texts_without_runs(spark, corpus_dir)
    assert sorted(result_df.collect()) == sorted(
        expected
    ) and "Exchange" not in explain_plan(result_df)


def test_nested_overlapping_and_long_runs_collapse_to_first_period(spark):
    cases = [
        (None, "", None),
        ("a a a a a", "a a a a a", None),
        (
            "x a\ta\na  a\x0ba\x0ca A a\N{NO-BREAK SPACE}a",
            "x a A a\N{NO-BREAK SPACE}a",
            (1, 6, 1),
        ),
        ("a a a a a a b " * 4, "a b", (0, 6, 1)),
        ("a b " * 4 + "b " * 5, "a b", (7, 6, 1)),
        ("a b " * 6 + "c " * 6, "a b c", (0, 12, 2)),
        ("so " + "on and " * 300_000 + "on", "so on and", (1, 600_001, 2)),
    ]
    result_df = collapse_runs(documents(spark, [text for text, _, _ in cases])).orderBy(
        "doc_id"
    )
    assert result_df.select("text", max_exponent_run("runs")).collect() == [
        case[1:] for case in cases
    ]


def test_cut_runs_keeps_same_words_as_brute_force(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        words = re.findall("[^ \t-\r]+", text)
        expected.append(
            (
                doc_id,
                brute_force.collapse_periodic_runs(
                    words, brute_force.find_periodic_runs(words)
                ),
                len(text),
            )
        )
    rows = cut_runs(read_corpus_table(spark, corpus_dir)).collect()
    actual = [
        (
            row.doc_id,
            re.findall("[^ \t-\r]+", row.text),
            len(row.text) + row.removed_chars,
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)


def test_cut_runs_preserves_whitespace_and_reports_code_point_offsets(spark):
    cases = [
        (None, "", []),
        ("  no\r\n\tloop  here ", "  no\r\n\tloop  here ", []),
        ("😀:\n  é é\té é é é\n\nend ", "😀:\n  é\n\nend ", [(6, 16)]),
        ("a a a a a a b\n" * 4, "a b\n", [(1, 11), (13, 55)]),
        ("a b " * 4 + "b " * 5, "a b ", [(3, 25)]),
        ("so\n" + "on and " * 100_000, "so\non and ", [(9, 700_002)]),
    ]
    result_df = cut_runs(documents(spark, [text for text, _, _ in cases])).orderBy(
        "doc_id"
    )
    assert result_df.select("text", "removed").collect() == [case[1:] for case in cases]
    assert cut_runs(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("operator", [collapse_runs, cut_runs])
def test_rejects_min_exponent_below_two(spark, operator):
    with pytest.raises(ValueError, match="two periods"):
        operator(documents(spark, []), min_exponent=1.5)
