"""Test token IDs and offsets against the SentencePiece library, using the provided model and synthetic variants."""

import hashlib
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from noonarc.llm import jobs
from noonarc.llm.piece_model import PieceModel
from noonarc.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    mask_pieces,
    pieces_overlapping,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, make_prose
from tests.made_up import make_df

EDGE_CASE_FRAGMENTS = [
    *"  aAeßİ1.\t\r\n\0▁ﬁ㍿½¨ｶﾞ𝔘😀",
    *"̣́각 ​　",
    "<s>",
    "<Ｘ>",
    "<Ｘ>>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)
MARKED_SCHEMA = "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>"


def field(number: int, value: int | bytes) -> bytes:
    """Serialize a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, int):
        return encode_varint(8 * number) + encode_varint(value)
    return encode_varint(8 * number + 2) + encode_varint(len(value)) + value


def make_normalizer_spec(rule_name: str, trims: int = 1, adds_blank: int = 1) -> bytes:
    serialized_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return field(
        3, serialized_spec + field(3, adds_blank) + field(4, trims) + field(5, 1)
    )


def piece(spelling: str, kind: int = 1) -> bytes:
    return field(1, field(1, spelling.encode()) + field(3, kind))


MODEL_VARIANTS = {
    "given": lambda base: base,
    "trimming": lambda base: base + field(3, field(4, 1)),
    "composing": lambda base: base + make_normalizer_spec("nmt_nfkc"),
    "folding": lambda base: base
    + make_normalizer_spec("nfkc_cf", trims=0, adds_blank=0),
    "blank_last": lambda base: base
    + make_normalizer_spec("nmt_nfkc")
    + field(2, field(24, 1)),
    "own_symbols": lambda base: base
    + make_normalizer_spec("nmt_nfkc_cf")
    + piece("<Ｘ>", 4)
    + piece("<Ｘ>>", 4),
    "with_unknowns": lambda _: piece("<unk>", 2)
    + b"".join(map(piece, ["▁", "a", "▁a", "fi", "e"]))
    + make_normalizer_spec("nfkc"),
    "merging_unknowns": lambda base: MODEL_VARIANTS["with_unknowns"](base)
    + field(2, field(3, 2)),
    "unknown_blank": lambda _: piece("<unk>", 2)
    + piece("a")
    + make_normalizer_spec("nfkc")
    + field(2, field(3, 2)),
    "across_words": lambda base: base + piece("a▁") + piece("a▁e"),
}


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/{jobs.PIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def variant_file(model_file, tmp_path_factory):
    def write_variant(name: str) -> str:
        path = tmp_path_factory.mktemp("models") / f"{name}.model"
        path.write_bytes(MODEL_VARIANTS[name](Path(model_file).read_bytes()))
        return str(path)

    return write_variant


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def model(request, variant_file) -> PieceModel:
    return PieceModel.read(variant_file(request.param))


@settings(max_examples=400)
@given(text=TEXTS)
def test_ids_and_offsets_match_sentencepiece(model, text):
    expected = model.processor.encode_as_offset_mapping(text)
    ids, offsets = model.encode(text.encode())
    assert model.normaliser.normalise(text.encode())[
        0
    ].decode() == model.processor.normalize(text)
    assert ids.tolist() == expected["ids"]
    assert (
        list(pairwise(len(text.encode()[:offset].decode()) for offset in offsets))
        == expected["offsets"]
    )


@settings(max_examples=200)
@given(texts=st.lists(TEXTS, max_size=4), part_bytes=st.integers(1, 12))
def test_chunked_encoding_preserves_ids_and_offsets(model, texts, part_bytes):
    text = "a e ".join(texts)
    ids, offsets = model.encode(text.encode(), part_bytes)
    assert ids.tolist() == model.processor.encode(text)
    assert offsets.tolist() == model.encode(text.encode())[1].tolist()


def test_long_text_is_tokenized_in_small_chunks(model_file):
    model = PieceModel.read(model_file)
    text = make_prose(2, 30_000).replace(". ", ".   \n ")
    chunk_sizes = list(
        map(len, model._parts(model.normaliser.normalise(text.encode())[0], 1000))
    )
    assert len(chunk_sizes) > 100 and max(chunk_sizes) < 1100
    assert model.encode(text.encode())[0].tolist() == model.processor.encode(text)


def test_round_trip_job_matches_sentencepiece_on_full_texts(
    spark, corpus_dir, corpus, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )
        for doc_id, text in corpus
        for ids in [processor.encode(text)]
        for hash_inputs in [(",".join(map(str, ids)), processor.decode(ids) or "")]
    ]
    assert_same_rows(jobs.piece_round_trips(spark, corpus_dir), expected)


def test_offsets_cover_text_and_ids_round_trip(spark, model_file):
    texts = ["", " ", "  Two\tblanks \0 𝔘😀\r\n", make_prose(1, 3000, "fr")]
    encoded_df = encode_pieces(documents(spark, [*texts, None]), model_file)
    for row, text in zip(
        decode_pieces(encoded_df, model_file).orderBy("doc_id").collect(),
        [*texts, ""],
        strict=True,
    ):
        assert row.decoded == text
        assert (
            b"".join(text.encode()[start:end] for start, end in pairwise(row.edges))
            == text.encode()
        )


def test_source_span_maps_to_tokens_after_normalization_shifts_offsets(
    spark, variant_file
):
    path = variant_file("composing")
    prefix = "  ﬁne   ㍿ "
    target = "Ｗｏｒｌｄ𓀀"
    encoded_df = encode_pieces(documents(spark, [f"{prefix}{target} again"]), path)
    overlap_mask = pieces_overlapping(
        F.lit(len(prefix.encode())), F.lit(len((prefix + target).encode()))
    )
    masked_df = encoded_df.select(
        F.zip_with(
            "ids", overlap_mask, lambda piece_id, keep: F.when(keep, piece_id)
        ).alias("ids")
    )
    assert decode_pieces(masked_df, path).first().decoded == "World𓀀"


def test_decoding_handles_nulls_and_preserves_other_columns(spark, model_file):
    df = make_df(
        spark,
        "n INT, decoded INT, ids ARRAY<BIGINT>",
        [(1, 0, None), (2, 0, [None]), (None, 0, [1, 337, 2])],
    )
    assert_same_rows(decode_pieces(df, model_file), [(1, ""), (2, ""), (None, "y")])


@pytest.mark.parametrize("variant", ["given", "composing"])
def test_masks_match_brute_force_overlap_with_sentencepiece_offsets(
    spark, variant_file, variant
):
    rng = random.Random(0)
    path = variant_file(variant)
    cases = [(None, [(0, 5)]), ("", []), ("a b", None), ("a b", [None, (None, 2)])]
    cases.append((make_prose(1, 9000, "fr"), [(9, 20_000)]))
    for _ in range(300):
        spans = [
            (rng.randint(-3, 40), rng.randint(-3, 40)) for _ in range(rng.randint(0, 3))
        ]
        cases.append(("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=25)), spans))
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows.append(rows[-1])

    processor = SentencePieceProcessor(model_file=path)
    expected = []
    for doc_id, text, spans in rows:
        pieces = processor.encode_as_offset_mapping(text or "")
        valid_spans = [span for span in spans or [] if span and None not in span]
        masked_offsets = {
            offset
            for span in valid_spans
            for offset in range(*span)
            if offset < len(text or "")
        }
        masks = [
            not masked_offsets.isdisjoint(range(start, max(end, start + 1)))
            for start, end in pieces["offsets"]
        ]
        expected.append((doc_id, pieces["ids"], masks))
    assert_same_rows(
        mask_pieces(
            make_df(spark, MARKED_SCHEMA, rows).withColumn("masked", F.lit(0)), path
        ),
        expected,
    )
    assert mask_pieces(make_df(spark, MARKED_SCHEMA, []), path).isEmpty()
