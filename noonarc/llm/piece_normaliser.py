"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE = b" "
SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class CharacterMap(NamedTuple):
    """A compiled character map: a double-array trie over UTF-8 bytes, whose leaves point into the replacements."""

    units: np.ndarray
    replacements: bytes

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        """Parse a compiled map: the trie size in bytes, then the trie, then the null-terminated replacements."""
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        return cls(
            np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64),
            compiled[trie_end:],
        )

    def longest_matches(self, text: bytes) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Yield ``(start, (end, replacement))`` for the longest match at each offset, using a vectorised trie traversal."""
        if not len(self.units):
            return
        byte_values = np.append(
            np.frombuffer(text, np.uint8), 0xFF
        )  # Sentinel: invalid in UTF-8, so it ends every traversal.
        starts = np.flatnonzero(byte_values[:-1] & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._children(0))
        depth = 0
        ends, leaves = np.zeros((2, len(text)), np.int64)
        while len(starts):
            labels = byte_values[starts + depth]
            depth = depth + 1
            nodes = nodes ^ labels
            has_transition = self.units[nodes] & 0x800000FF == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            has_leaf = self.units[nodes] & 0x100 != 0
            nodes = self._children(nodes)
            matched = starts[has_leaf]
            ends[matched], leaves[matched] = (
                matched + depth,
                self.units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
        for start in np.flatnonzero(ends).tolist():
            leaf = leaves[start]
            yield start, (
                int(ends[start]),
                self.replacements[leaf : self.replacements.index(0, leaf)],
            )

    def _children(self, nodes: np.ndarray | int) -> np.ndarray:
        units = self.units[nodes]
        return nodes ^ (units >> 10) << ((units & 0x200) >> 6)


class Normaliser(NamedTuple):
    """The normalisation rules of a SentencePiece model.

    Attributes:
        protected: Pattern matching the longest user-defined symbol at each offset, or None if the model has none.
            These symbols are exempt from the replacement rules.
        adds_blank: Whether to prepend a space to each text, or append it if ``blank_follows`` is set.
        trims: Whether to strip leading and trailing spaces and collapse consecutive ones.
        blank: The bytes that represent a space in the output.
    """

    characters: CharacterMap
    protected: re.Pattern | None
    adds_blank: bool
    blank_follows: bool
    trims: bool
    blank: bytes

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset in ``text`` of each output byte, plus the end offset."""
        parts = []
        part_offsets = []
        after_space = self.trims
        has_started = False
        for start, end, replacement in self._stretches(text):
            part = text[start:end] if replacement is None else replacement
            if not has_started and not (self.trims and part == SPACE):
                has_started = True
                if self.adds_blank and not self.blank_follows:
                    parts.append(SPACE)
                    part_offsets.append([start])
            if part := part.lstrip(SPACE) if after_space else part:
                parts.append(part)
                part_offsets.append(
                    start + _character_starts(part)
                    if replacement is None
                    else [start] * len(part)
                )
                after_space = self.trims and part.endswith(SPACE)

        unescaped = b"".join(parts)
        widths = np.where(
            np.frombuffer(unescaped + b"\0", np.uint8) == ord(SPACE), len(self.blank), 1
        )
        offsets = np.concatenate([*part_offsets, [len(text)]], dtype=np.int32).repeat(
            widths
        )
        normalised = unescaped.replace(SPACE, self.blank)
        end = len(normalised)
        while self.trims and normalised.endswith(self.blank, 0, end):
            end -= len(self.blank)
        normalised = normalised[:end]
        offsets = offsets[: end + 1]
        if has_started and self.adds_blank and self.blank_follows:
            return normalised + self.blank, np.pad(
                offsets, (0, len(self.blank)), "edge"
            )
        return normalised, offsets

    def _stretches(self, text: bytes) -> Iterator[tuple[int, int, bytes | None]]:
        """Split ``text`` into ``(start, end, replacement)`` spans by leftmost-longest match. Unmatched spans get None."""
        matches = (
            {space.start(): (space.end(), SPACE) for space in re.finditer(SPACE, text)}
            if self.trims
            else {}
        )
        matches.update(self.characters.longest_matches(text))
        if self.protected:
            matches.update(
                (symbol.start(), (symbol.end(1), symbol[1]))
                for symbol in self.protected.finditer(text)
            )
        position = 0
        for start, (end, replacement) in sorted(matches.items()):
            if start > position:
                yield position, start, None
            if start >= position:
                yield start, end, replacement
                position = end
        if position < len(text):
            yield position, len(text), None


def compile_symbol_pattern(symbols: list[bytes]) -> re.Pattern | None:
    """Compile the pattern for ``Normaliser.protected``, or return None if there are no symbols."""
    longest_first = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
    return re.compile(b"(?=(%b))" % longest_first) if symbols else None


def _character_starts(text: bytes) -> np.ndarray:
    """Return, for each byte, the start offset of the UTF-8 character that contains it."""
    is_lead_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    return np.maximum.accumulate(np.arange(len(text), dtype=np.int32) * is_lead_byte)
