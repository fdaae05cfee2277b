"""Shared corpus fixtures for the tests in this subpackage."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Write the ``odd_corpus`` tables to a temporary folder."""
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), odd_corpus())


@pytest.fixture(scope="session", params=["delivered_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over both corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for each row with a non-null ID, replacing null text with an empty string."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return [
        (row["doc_id"], row["text"] or "") for row in rows if row["doc_id"] is not None
    ]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the folder containing the public tokenizers."""
    return os.environ["TOKENIZER_DIR"]
