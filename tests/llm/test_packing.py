"""Tests for tokenization, bin-packing plans and sequence packing."""

import struct
import zlib
from collections import Counter, defaultdict
from math import ceil

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from noonarc.llm import jobs, tokens
from noonarc.llm.packing import assemble_sequences, pack_pieces
from noonarc.llm.packing_plan import best_fit_patterns, exact_patterns, plan_packing
from tests.llm.made_up import documents, make_prose
from tests.made_up import make_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aeAÉßİΣ's1.,\t\n   ̣́가\0", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return sorted(free_space)


def test_job_packs_all_tokens_contiguously_with_near_minimal_sequence_count(
    spark, corpus_dir, corpus, tokenizer
):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
        )
        for doc_id, text in corpus
        for ids in [[*tokenizer.encode(text, add_special_tokens=False).ids, 0]]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    rows = jobs.packed_sequences(spark, corpus_dir).collect()
    sequence_lengths = defaultdict(int)
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [make_prose(i, i % 5) for i in range(30)] + ["Same  text"] * 200
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, texts), path, max_tokens=32, end_id=50256
    )
    packed_df = pack_pieces(pieces_df, 32).checkpoint()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        restored[row.doc_id] += struct.unpack_from(
            f"<{row.length}I", sequences[row.sequence_id], 4 * row.offset
        )
    encode = Tokenizer.from_file(path).encode
    assert restored == {
        doc_id: [*encode(text).ids, 50256] for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10 tokens"):
        pack_pieces(
            make_df(spark, "doc_id BIGINT, piece INT, length BIGINT", [(1, 0, length)]),
            10,
        )


@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
            "".join
        ),
        min_size=1,
        max_size=20,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokens.supports_wordwise_encoding(tokenizer)
    batches = [pa.array(texts[start : start + 7]) for start in range(0, len(texts), 7)]
    assert list(tokens.encode_by_words(tokenizer, batches)) == list(
        tokens.encode_whole(tokenizer, batches)
    )


@pytest.mark.parametrize("added", ["pyspark", "new york", "<|user|>"])
def test_tokenization_respects_added_tokens(spark, tokenizer, tmp_path, added):
    extended = Tokenizer.from_str(tokenizer.to_str())
    text = "Use PySpark, in new  york.<|user|>Hi <|USER|>"
    extended.add_tokens([added])
    extended.save(f"{tmp_path}/extended.json")
    (piece,) = tokens.tokenize_into_pieces(
        documents(spark, [text]), f"{tmp_path}/extended.json"
    ).collect()
    assert list(struct.unpack(f"<{piece.length}I", piece.ids)) == [
        *extended.encode(text).ids,
        0,
    ]
    assert extended.encode(text).ids != tokenizer.encode(text).ids


def test_shuffle_and_broadcast_give_same_placements_and_passthrough_columns(spark):
    rows = [(i // 2, 0, 1 + i // 2 % 9, f"own {i // 2}", -1) for i in range(60)]
    pieces_df = make_df(
        spark, "doc_id BIGINT, piece INT, length BIGINT, _row STRING, rank INT", rows
    )
    shuffle_rows, broadcast_rows = (
        sorted(pack_pieces(pieces_df, 10, limit).collect()) for limit in (0, 1000)
    )
    assert shuffle_rows == broadcast_rows and [row[:5] for row in shuffle_rows] == rows


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=15))
def test_plan_packs_all_pieces_in_no_more_sequences_than_best_fit(counts):
    plan = plan_packing(counts, 40)
    free_space = reference_best_fit(list(Counter(counts).elements()), 40)
    sequences = [
        list(pattern.contents.elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    ]
    assert Counter(length for sequence in sequences for length in sequence) == counts
    assert all(0 < sum(sequence) <= 40 for sequence in sequences) and len(
        sequences
    ) <= len(free_space)
    assert all(
        sum(pattern.contents.elements()) == 40 for pattern in exact_patterns(counts, 40)
    )
    assert [
        pattern.free
        for pattern in best_fit_patterns(counts, 40)
        for _ in range(pattern.sequences)
    ] == free_space


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit_at_scale():
    counts = {
        length: count * 10**9 for length, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert (
        sum(pattern.sequences for pattern in best_fit_patterns(counts, 100))
        == 11 * 10**9
    )
    assert [
        (pattern.free, pattern.sequences) for pattern in plan_packing(counts, 100)
    ] == [(0, 6e9), (0, 3e9)]
