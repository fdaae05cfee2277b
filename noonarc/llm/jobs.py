"""Jobs that run the operators on the full tables of a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.llm.documents import read_corpus_table
from noonarc.llm.exact_dedup import find_exact_duplicates
from noonarc.llm.language import fit_text_model, identify_languages
from noonarc.llm.line_dedup import remove_aligned_blocks
from noonarc.llm.mixing import cycling_weights, mix_sources, count_sampled_words
from noonarc.llm.neighbours import find_nearest_neighbours
from noonarc.llm.packing import pack_pieces
from noonarc.llm.periodic_runs import collapse_runs
from noonarc.llm.quality import fit_quality_model, score_quality
from noonarc.llm.secret_scan import SECRET_PATTERNS, find_secrets
from noonarc.llm.sentence_pieces import encode_pieces
from noonarc.llm.simhash import find_near_duplicates
from noonarc.llm.substring_dedup import remove_repeated_spans
from noonarc.llm.tokens import tokenize_into_pieces, tokenizer_path
from noonarc.llm.web import from_documents, from_pages
from noonarc.llm.whitening import whiten

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (3, 1, 2)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WHITENED_COMPONENTS = 8
QUERY_ID_MODULUS = 100
TEXT_ID_COLUMNS = ("doc_id", "page_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, with a digest for auditing."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), audit=True)


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report the removed ranges."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir))


def texts_without_shared_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the line blocks each document shares with an earlier one and report the removed ranges."""
    return remove_aligned_blocks(read_corpus_table(spark, data_dir))


def texts_without_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs of words and collapse each run to its first period."""
    return collapse_runs(read_corpus_table(spark, data_dir))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    model = fit_text_model(read_corpus_table(spark, data_dir))
    return identify_languages(
        _read_documents_and_pages(spark, data_dir), model, TEXT_ID_COLUMNS
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    model = fit_quality_model(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(
        _read_documents_and_pages(spark, data_dir), model, TEXT_ID_COLUMNS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of the pattern-based matches."""
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Project each embedding onto the table's leading principal components, scaled to unit variance."""
    return whiten(read_corpus_table(spark, data_dir, "embeddings"), components).rows()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    plan = mix_sources(
        read_corpus_table(spark, data_dir), cycling_weights(*SOURCE_WEIGHTS)
    )
    return count_sampled_words(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids.

    The tokenizer directory defaults to ``$TOKENIZER_DIR``.
    """
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def piece_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text.

    The model directory defaults to ``$TOKENIZER_DIR``.
    """
    model_file = tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = encode_pieces(read_corpus_table(spark, data_dir), model_file, decode=True)
    # Serializing to JSON avoids creating a separate string for each id.
    return encoded.withColumn("listed", F.to_json("ids").cast("binary")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.substring("listed", 2, F.length("listed") - 2), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = from_pages(read_corpus_table(spark, data_dir, "pages"))
    return from_documents(read_corpus_table(spark, data_dir)).unionByName(
        pages, allowMissingColumns=True
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
