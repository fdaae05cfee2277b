"""Synthetic texts, pages and vectors for the tests."""

import random
from collections.abc import Iterable, Mapping
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}
SYLLABLES = {
    "en": ["the", "ing", "sh", "wh", "ed", "ly", "ou", "and", "of", "ea"],
    "de": ["sch", "ung", "ein", "ß", "ü", "keit", "pf", "zu", "ver", "ö"],
    "fr": ["eau", "é", "que", "oi", "ç", "è", "ment", "aux", "le", "ai"],
}
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "n",
    "kept",
    "size",
    "length",
    "count",
    "fingerprint",
    "votes",
    "start",
    "offset",
    "rank",
    "_salt",
]


def make_prose(seed: int, sentences: int = 8, lang: str = "en", words: int = 9) -> str:
    """Generate a single line of pseudo-random sentences unique to the seed."""
    rng = random.Random(f"{lang}{seed}")

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))

    return " ".join(
        " ".join(make_word() for _ in range(words)).capitalize() + "."
        for _ in range(sentences)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with one language, one source and IDs starting at 0."""
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    return make_df(spark, SCHEMAS["documents"], rows[::-1])


def odd_corpus() -> dict[str, list[tuple]]:
    """Build typical rows plus edge cases: nulls in every column, empty and very long texts, ties and duplicates."""
    docs = [
        (i, make_prose(i, lang=lang), lang, f"src{i % 2}", 1)
        for i, lang in enumerate(["en", "de", "fr"] * 6)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "the",
        "12 + 3",
        "\0😀́ the end",
        docs[0][1],
        make_prose(99, 12_000),
    ]
    docs += [
        (100 + i, text, "en", "src0", None) for i, text in enumerate(edge_case_texts)
    ]
    docs += [
        (None, make_prose(50), "en", "src0", 1),
        (-(2**63), make_prose(51), None, None, None),
        docs[1],
    ]
    pages = [
        (
            1,
            "https://a.example.de/x/1",
            f'<html lang="de"><p>{make_prose(1, lang="de")}</p>',
        ),
        (2, None, None),
        (3, "not an address", "<html lang=''><script>never closed"),
        (None, "https://a.example.de/", "<p>the</p>"),
    ]
    labels = [
        (0, 1, 0),
        (0, 0, 0),
        (1, 1, None),
        (2, None, 1),
        (100, 0, 0),
        (104, 0, 0),
        (None, 1, 0),
        (999, 7, 0),
    ]
    vectors = [[1.0, 2.0]] * 3 + [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0],
        [3e38, -3e38],
    ]
    embeddings = [(100 * i, vector, None) for i, vector in enumerate(vectors)] + [
        (None, [1.0, 1.0], 0)
    ]
    return {
        "documents": docs,
        "pages": pages + pages[:1],
        "labels": labels,
        "embeddings": embeddings + embeddings[:1],
    }


def write_corpus(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the tables to ``data_dir`` with extra columns to test name collisions. Omitted tables are written empty."""
    extra_columns = "".join(f", `{name}` STRING" for name in COLLIDING_COLUMN_NAMES)
    for name, schema in SCHEMAS.items():
        rows = [(*row, *COLLIDING_COLUMN_NAMES) for row in tables.get(name, [])]
        pq.write_table(
            make_arrow_table(schema + extra_columns, rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
