"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with the schema unchanged,
including extra columns. Every stage treats null text as empty, drops rows with a null ``doc_id``, and returns an
empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from noonarc.llm import jobs
from noonarc.llm.documents import read_corpus_table
from noonarc.llm.exact_dedup import drop_exact_duplicates
from noonarc.llm.language import drop_unidentified
from noonarc.llm.mixing import cycling_weights, mix_sources, resample_documents
from noonarc.llm.packing import pack_pieces
from noonarc.llm.simhash import drop_near_duplicates
from noonarc.llm.tokens import tokenize_into_pieces, tokenizer_path
from noonarc.sources.results import publish_table
from noonarc.workspace import resolve_output_folder, scratch_scope

logger = logging.getLogger("noonarc.corpus_pipeline")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no labelled language with a probability of at least 0.5.

    A row's ``lang`` or ``source`` may be null, but languages with no labelled rows are dropped. Long texts are not
    truncated. Ties are broken by language name, and the threshold is inclusive. Duplicate rows are kept once.
    """
    return drop_unidentified(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id per group.

    Null and empty texts are duplicates of each other. Long texts are compared in full.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash distance, keeping one row with the smallest id per connected component.

    Texts without words form one cluster. Long texts are fingerprinted in full.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Each document appears zero, one or two times.

    Null is treated as its own source. Texts without words are dropped, and duplicate rows count once. Long texts are
    never split or truncated. Documents of equal size are sampled in a deterministic pseudorandom order.
    """
    return resample_documents(
        docs, mix_sources(docs, cycling_weights(*jobs.SOURCE_WEIGHTS))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and pack them into sequences. Duplicate rows are packed once per occurrence.

    An empty text yields one piece with only the end token. A long text is split into full sequences plus a remainder.
    Pieces of equal length are packed in a deterministic pseudorandom order. Extra columns are dropped.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(jobs.TOKENIZER_FILE), jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (default: a new folder in the shared checkpoint directory), which
    the next stage reads. Input and output row counts are logged and intermediate tables removed after each stage.
    """
    output_dir = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    n_rows = docs.count()
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = publish_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        n_before, n_rows = n_rows, docs.count()
        level = logging.WARNING if n_rows < n_before else logging.INFO
        logger.log(level, "Stage %s took %d rows and gave %d", name, n_before, n_rows)
    return docs
