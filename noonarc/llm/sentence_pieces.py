"""SentencePiece encoding with offset mapping, and decoding.

Normalisation records the source offset of every byte. The pieces cover the normalised text contiguously, so their
boundaries map back to spans of the original. Any span detected in the original text, such as a secret or a duplicate
passage, can then be masked in the token ids.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import select_texts
from noonarc.llm.piece_model import PieceModel
from noonarc.llm.tasks import map_rows, broadcast_model

ENCODED_SCHEMA = "ids ARRAY<INT>, edges ARRAY<INT>"


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Encode each text to token ids, exactly matching the ``sentencepiece`` library without sampling or BOS/EOS ids.

    Piece ``i`` maps to the UTF-8 byte range ``[edges[i], edges[i + 1])`` of the text. If several pieces share a source
    character, it is assigned to the last one and the others get empty ranges. A null or empty text has no ids and
    decodes to an empty string. Texts are never truncated, and segmentation ties are broken as in ``sentencepiece``.
    Duplicate rows are preserved. No shuffle is required.

    Args:
        model_file: Path to a ``.model`` file on the machine that submits the job.
        decode: Also return the decoded text as ``decoded``, which avoids a separate ``decode_pieces`` pass.

    Returns:
        ``doc_id``, ``ids`` and ``edges`` for every input row.
    """
    model = broadcast_model(docs.sparkSession, PieceModel.read(model_file))

    def encode(text: bytes) -> tuple:
        ids, offsets = model.value.encode(text)
        return (ids, offsets, model.value.decode(ids)) if decode else (ids, offsets)

    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return map_rows(
        texts,
        encode,
        ["text"],
        f"{ENCODED_SCHEMA}, decoded STRING" if decode else ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace each row's ``ids`` with the ``decoded`` text. Null arrays are treated as empty, and null ids are skipped.

    Other columns pass through unchanged. An out-of-vocabulary id fails the job.
    """
    model = broadcast_model(encoded.sparkSession, PieceModel.read(model_file))
    compacted = encoded.drop("decoded").withColumn("ids", F.array_compact("ids"))
    return map_rows(
        compacted,
        lambda ids: [model.value.decode(ids or [])],
        ["ids"],
        "decoded STRING",
    )


def mask_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode texts and mask the pieces that overlap their ``spans``, for example to exclude secrets from the loss.

    Each span has a ``start`` and an ``end`` in code points, as reported by the other operators. Spans may overlap, be
    unsorted or extend beyond the text; null, empty and reversed spans are ignored. All pieces of a masked character
    are masked. Texts and rows are handled as in ``encode_pieces``.

    Returns:
        ``doc_id``, ``ids`` and ``masked`` (one flag per id) for every input row.
    """
    model = broadcast_model(docs.sparkSession, PieceModel.read(model_file))

    def encode(text: bytes, spans: list[list[int]] | None) -> tuple:
        ids, offsets = model.value.encode(text)
        return ids, (
            _overlap_mask(offsets, _to_byte_spans(text, spans))
            if spans
            else np.zeros(len(ids), bool)
        )

    spans = F.transform(
        F.filter("spans", lambda span: span.start < span.end),
        lambda span: F.array(span.start, span.end),
    )
    texts = select_texts(docs, spans.alias("spans")).withColumn(
        "text", F.col("text").cast("binary")
    )
    return map_rows(
        texts, encode, ["text", "spans"], "ids ARRAY<INT>, masked ARRAY<BOOLEAN>"
    )


def pieces_overlapping(start: Column, end: Column) -> Column:
    """Return a boolean array marking the pieces of an encoded row that overlap the byte range ``[start, end)``."""
    ends = F.slice("edges", 2, F.size("edges"))

    def overlaps(piece_end: Column, index: Column) -> Column:
        piece_start = F.get("edges", index)
        return F.greatest(piece_start, start) < F.least(
            F.greatest(piece_end, piece_start + 1), end
        )

    return F.transform(ends, overlaps)


def _to_byte_spans(text: bytes, spans: list[list[int]]) -> np.ndarray:
    """Convert code point spans to byte spans, dropping those that lie outside the text."""
    char_offsets = np.flatnonzero(np.frombuffer(text + b"\0", np.uint8) & 0xC0 != 0x80)
    byte_spans = char_offsets.take(spans, mode="clip")
    return byte_spans[byte_spans[:, 0] < byte_spans[:, 1]]


def _overlap_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Flag each piece that overlaps a span, i.e. more spans start before its end than have ended by its start."""
    starts, ends = np.sort(spans, axis=0).T
    return starts.searchsorted(
        np.maximum(offsets[1:], offsets[:-1] + 1)
    ) > ends.searchsorted(offsets[:-1], "right")
