"""A SentencePiece model taken apart into its normaliser and its vocabulary, so that offsets can be followed."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from noonarc.llm.piece_normaliser import (
    SPACE,
    SPACE_SYMBOL,
    CharacterMap,
    Normaliser,
    compile_symbol_pattern,
)

# The numbers of the fields in a model file: of the file itself, of a piece, of the trainer and of the normaliser.
PIECES, TRAINER, NORMALISER = 1, 2, 3
SPELLING, KIND = 1, 3
ALGORITHM, BLANK_FOLLOWS = 3, 24
CHARACTER_MAP = 2
ADDS_BLANK = 3
TRIMS = 4
MARKS_BLANKS = 5
# Three of the kinds of pieces, and one of the algorithms.
USER_DEFINED, UNUSED, BYTE = 4, 5, 6
BPE_MODEL_TYPE = 2
# Later fields override earlier ones, so this ending turns a model's normaliser off.
NO_NORMALISER = bytes(
    [
        NORMALISER << 3 | 2,
        8,
        CHARACTER_MAP << 3 | 2,
        0,
        ADDS_BLANK << 3,
        0,
        TRIMS << 3,
        0,
        MARKS_BLANKS << 3,
        0,
    ]
)
# Segmenting takes dozens of bytes for each byte of text, and slows down once those outgrow the processor's caches.
CHUNK_BYTES = 16 * 1024


class PieceModel(NamedTuple):
    """What tasks need of a model.

    Attributes:
        processor: The model as it is, for decoding.
        segmenter: The model without its normaliser, which splits normalised text into pieces.
        widths: For each id but that of unknown text, the bytes of normalised text that it stands for.
        seams: Finds the places where normalised text can be cut without changing its ids, if the model has such.
    """

    normaliser: Normaliser
    processor: SentencePieceProcessor
    segmenter: SentencePieceProcessor
    widths: np.ndarray
    seams: re.Pattern | None

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """From a ``.model`` file."""
        stored = Path(model_file).read_bytes()
        parts = defaultdict(list)
        processor, segmenter = (
            SentencePieceProcessor(model_proto=model)
            for model in (stored, stored + NO_NORMALISER)
        )
        for number, value in _fields(stored):
            parts[number].append(value)
        pieces = [dict(_fields(piece)) for piece in parts[PIECES]]
        trainer, rules = (
            dict(_fields(b"".join(parts[number]))) for number in (TRAINER, NORMALISER)
        )
        normaliser = Normaliser(
            CharacterMap.parse(rules.get(CHARACTER_MAP, b"")),
            compile_symbol_pattern(
                [piece[SPELLING] for piece in pieces if piece.get(KIND) == USER_DEFINED]
            ),
            adds_blank=bool(rules.get(ADDS_BLANK, True)),
            blank_follows=bool(trainer.get(BLANK_FOLLOWS)),
            trims=bool(rules.get(TRIMS, True)),
            blank=SPACE_SYMBOL if rules.get(MARKS_BLANKS, True) else SPACE,
        )
        widths = np.array(
            [1 if piece.get(KIND) == BYTE else len(piece[SPELLING]) for piece in pieces]
        )
        seams = (
            _build_split_pattern(pieces, normaliser.blank)
            if trainer.get(ALGORITHM) == BPE_MODEL_TYPE
            else None
        )
        return cls(normaliser, processor, segmenter, widths, seams)

    def encode(
        self, text: bytes, part_bytes: int = CHUNK_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids, and the offsets in it at which their pieces begin and the last one ends."""
        normal, origins = self.normaliser.normalise(text)
        ids, widths = map(
            np.concatenate,
            zip(*map(self._segment, self._parts(normal, part_bytes)), strict=True),
        )
        return ids, origins[np.append(0, widths.cumsum())]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of some ids."""
        return self.processor.decode(ids) if len(ids) else ""

    def _parts(self, normal: bytes, part_bytes: int) -> Iterator[bytes]:
        """Each part ends at the first seam beyond its least size."""
        start = 0
        while self.seams and (seam := self.seams.search(normal, start + part_bytes)):
            yield normal[start : seam.start()]
            start = seam.start()
        yield normal[start:]

    def _segment(self, normal: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = self.segmenter.encode_as_numpy(normal)
        if self.segmenter.unk_id() not in ids:
            return ids, self.widths[ids]
        return ids, np.array(
            [
                len(piece.encode())
                for piece in self.segmenter.encode(normal.decode(), out_type=str)
            ]
        )


def _build_split_pattern(pieces: list[dict], blank: bytes) -> re.Pattern | None:
    """The first blank after a word, unless a piece reaches across such a place. Every merge gives a piece.

    The blank must be known, since neighbouring unknown characters share one id. No piece may be unused, since such a
    piece is taken apart in the way in which it was last merged anywhere in the text.
    """
    seam = re.compile(b"(?s)(?<=.)(?<!%b)%b" % (blank, blank))
    spellings = [piece[SPELLING] for piece in pieces]
    has_unused = any(piece.get(KIND) == UNUSED for piece in pieces)
    return (
        None
        if has_unused or blank not in spellings or any(map(seam.search, spellings))
        else seam
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The number and value of each field of a protocol buffer."""
    stream = iter(message)

    def varint(first: int) -> int:
        return first if first < 0x80 else first & 0x7F | varint(next(stream)) << 7

    for tag in map(varint, stream):
        number, wire_type = divmod(tag, 8)
        value = {1: 8, 5: 4}.get(wire_type) or varint(next(stream))
        yield number, bytes(islice(stream, value)) if wire_type else value
