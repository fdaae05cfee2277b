"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from noonarc.llm.documents import select_texts
from noonarc.llm.tasks import Batches, map_batches, split_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_VOCABULARY = 32 << 20
LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
BARE_WORD = f"^{LATIN_LETTER_PATTERN}+$"
PLAIN_WORD = f"^{LATIN_LETTER_PATTERN}+[.,]?$"
# With these preprocessing steps, a word's token ids do not depend on case, whitespace or a trailing period or comma.
WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
SPECIAL_TOKEN_PATTERN = r"<[!-~]+>"  # Added tokens of this form cannot span words or occur inside a plain word.


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``max_tokens`` ids.

    Null or empty text produces one piece containing only ``end_id``. Input rows are not deduplicated.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the machine that submits the job.

    Returns:
        A DataFrame with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
        ``length``, ``ids_crc32`` (checksum) and ``ids`` (packed little-endian uint32 values).
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = encode_by_words if supports_wordwise_encoding(tokenizer) else encode_whole
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_into_pieces(ids: pa.ListScalar) -> list[bytes]:
        tokens = np.append(ids.values, end_id).astype(TOKEN_ID_DTYPE)
        return [
            tokens[start : start + max_tokens].tobytes()
            for start in range(0, len(tokens), max_tokens)
        ]

    def tokenize(batches: Batches) -> Batches:
        doc_ids = deque()
        for first_batch in batches:
            for encoded in encode(
                tokenizer_bc.value,
                _read_text_chunk(chain([first_batch], batches), doc_ids),
            ):
                pieces = pa.array(
                    map(split_into_pieces, encoded), pa.list_(pa.binary())
                )
                yield pa.record_batch({"doc_id": doc_ids.popleft(), "pieces": pieces})

    tokenized_df = map_batches(
        select_texts(docs), tokenize, "doc_id BIGINT, pieces ARRAY<BINARY>"
    )
    return tokenized_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "ids",
    )


def supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether ``encode_by_words`` is exact for this tokenizer's configuration and added tokens."""
    config = json.loads(tokenizer.to_str())
    return (
        config["normalizer"]
        == {"type": "Sequence", "normalizers": WORDWISE_NORMALISERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": WORDWISE_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(SPECIAL_TOKEN_PATTERN, token["content"])
            for token in config["added_tokens"]
        )
    )


def encode_whole(
    tokenizer: Tokenizer, parts: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode each text in full, yielding one array of token id lists per input array."""
    for texts in parts:
        ids = (
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        yield pa.array(ids, pa.list_(pa.uint32()))


def encode_by_words(
    tokenizer: Tokenizer, parts: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode texts, tokenizing each distinct word once. Matches ``encode_whole`` if ``supports_wordwise_encoding``."""

    def normalise(words: pa.Array) -> pa.Array:
        normalised = pc.utf8_lower(
            pc.replace_substring(pc.replace_substring(words, ".", " ."), ",", " ,")
        )
        return pc.if_else(
            pc.match_substring_regex(words, PLAIN_WORD), normalised, words
        )

    def encode_vocabulary(words: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            list(
                _encode_with_shared_vocabulary(
                    map(normalise, split_by_size(words)),
                    partial(_encode_each_word, tokenizer),
                )
            )
        )

    return _encode_with_shared_vocabulary(parts, encode_vocabulary)


def _encode_with_shared_vocabulary(
    parts: Iterable[pa.Array], encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield token ids for each text array using one shared vocabulary. Texts are buffered only as word indices."""
    offsets, dict_arrays = [], []
    for words in map(pc.ascii_split_whitespace, parts):
        offsets.append(words.offsets)
        dict_arrays.append(words.flatten().dictionary_encode())
    index_maps = (
        pa.chunked_array([chunk.dictionary for chunk in dict_arrays])
        .dictionary_encode()
        .chunks
    )
    word_indices = [chunk.indices for chunk in dict_arrays]
    del dict_arrays
    pa.default_memory_pool().release_unused()  # The tokenizer cannot reuse memory held by Arrow's allocator.
    vocabulary_ids = encode(index_maps[0].dictionary)
    for text_offsets, local_indices, index_map in zip(
        offsets, word_indices, index_maps, strict=True
    ):
        ids = vocabulary_ids.take(index_map.indices.take(local_indices))
        yield pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _encode_each_word(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids. Words of only Latin letters need no splitting and go directly to the model."""
    tokenize = tokenizer.model.tokenize
    translation_table = _build_letter_translation(tokenizer)
    ids, offsets = array("I"), array("i", [0])
    for chunk in split_by_size(words):
        for word, is_latin in zip(
            chunk.to_pylist(),
            pc.match_substring_regex(chunk, BARE_WORD).to_pylist(),
            strict=True,
        ):
            if is_latin:
                ids.extend(
                    [token.id for token in tokenize(word.translate(translation_table))]
                )
            else:
                ids.extend(tokenizer.encode(word, add_special_tokens=False).ids)
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table mapping each Latin letter to its normalised, pre-tokenized form."""

    def preprocess(text: str) -> str:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer:
            text = "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    return {
        code: preprocess(chr(code))
        for code in range(256)
        if re.match(LATIN_LETTER_PATTERN, chr(code))
    }


def _read_text_chunk(batches: Batches, doc_ids: deque) -> Iterator[pa.Array]:
    """Yield text arrays until the vocabulary byte limit is hit. Copy ids to ``doc_ids`` so batches can be freed."""
    bytes_read = 0
    for batch in batches:
        doc_ids.append(np.array(batch["doc_id"]))
        yield batch["text"]
        bytes_read += batch.nbytes
        if bytes_read >= TEXT_BYTES_PER_VOCABULARY:
            return
