"""Language identification by Bayesian fusion of a page's text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The text model is naive Bayes on byte trigrams. The other two factors need no labels: they are estimated from the text
model's predictions on the corpus itself. They decide short or ambiguous texts, while long texts outweigh them.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import aggregate_elementwise, elementwise_product, total
from noonarc.llm.documents import filter_documents, sanitized_text
from noonarc.llm.site_priors import with_site_priors
from noonarc.llm.tasks import Batches, map_batches, map_rows, broadcast_model
from noonarc.llm.web import from_documents
from noonarc.workspace import new_folder_path

UNDETERMINED = "und"
PRIOR_LEVELS = ["suffix", "domain", "host"]
MIN_BUCKET_BITS, MAX_BUCKET_BITS = 10, 16
MAX_MODEL_BYTES = 128 << 20
LOG_LIKELIHOOD_DTYPE = np.dtype(np.float32)
LANGUAGES_PER_FLUSH = 64
HASH_MULTIPLIER = 2_654_435_761
BYTES_PER_CHUNK = 1 << 13
LETTERS_ONLY_TABLE = bytes(
    code if code >= 128 or chr(code).isalpha() else ord(" ") for code in range(256)
)
NOISE_SHARE = 0.1  # Fraction of a text's trigrams assumed to be noise, such as names and quotations.
TRIGRAM_OVERLAP = 3  # Each byte appears in three trigrams, so its evidence would otherwise be triple-counted.
DECLARED_LANG_ACCURACY = (
    0.9  # Prior accuracy of a declared language, before updating on the corpus.
)


class TextModel(NamedTuple):
    """Language labels (``und`` last) and their log-likelihood ratios against random bytes, per trigram bucket."""

    languages: list[str]
    evidence: np.ndarray

    def votes(self, text: str) -> list[float]:
        """Return each language's probability given the text alone, or all zeros if the text has no letters."""
        chunks = _iter_trigram_buckets(text, len(self.evidence).bit_length() - 1)
        chunk_scores = [
            np.ones(len(chunk), LOG_LIKELIHOOD_DTYPE)
            @ self.evidence.take(chunk, axis=0)
            for chunk in chunks
            if len(chunk)
        ]
        if not chunk_scores:
            return [0.0] * len(self.languages)
        scores = np.sum(chunk_scores, axis=0, dtype=float)
        likelihood = np.exp((scores - scores.max()) / TRIGRAM_OVERLAP)
        return (likelihood / likelihood.sum()).tolist()


def fit_text_model(
    labelled_docs: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> TextModel:
    """Fit the model on the trigram counts of all rows that have both ``text`` and ``lang``.

    Args:
        max_model_bytes: Maximum size of the broadcast model. By default, up to 511 languages get the full number of
            buckets, and up to 32,767 fit with fewer buckets. That is four times the number of language codes.

    Raises:
        ValueError: If the labels do not fit even with the minimum number of buckets.
    """
    training_rows = labelled_docs.select(
        sanitized_text(), F.lower(F.col("lang").cast("string")).alias("lang")
    )
    training_rows = training_rows.where(~F.col("lang").isin("", UNDETERMINED))
    max_cells = max_model_bytes // LOG_LIKELIHOOD_DTYPE.itemsize
    labels = (
        training_rows.select("lang")
        .distinct()
        .orderBy("lang")
        .take(max_cells >> MIN_BUCKET_BITS)
    )
    lang_to_index = {lang: index for index, (lang,) in enumerate(labels)}
    n_classes = len(lang_to_index) + 1
    bucket_bits = min((max_cells // n_classes).bit_length() - 1, MAX_BUCKET_BITS)
    if bucket_bits < MIN_BUCKET_BITS:
        raise ValueError(
            f"A model of {max_model_bytes} bytes cannot hold {len(lang_to_index)} or more languages"
        )

    def flush_counts(counts: dict[str, np.ndarray]) -> Batches:
        while counts:
            lang, lang_counts = counts.popitem()
            buckets = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": buckets * n_classes + lang_to_index[lang],
                    "count": lang_counts[buckets],
                }
            )

    def count_trigrams(batches: Batches) -> Batches:
        counts = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for batch in batches:
            for text, lang in zip(
                batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True
            ):
                for buckets in _iter_trigram_buckets(text, bucket_bits):
                    np.add.at(counts[lang], buckets, 1)
                if len(counts) > LANGUAGES_PER_FLUSH:
                    yield from flush_counts(counts)
        yield from flush_counts(counts)

    cell_counts = (
        map_batches(training_rows, count_trigrams, "cell BIGINT, count BIGINT")
        .groupBy("cell")
        .sum("count")
    )
    cells, counts = (
        cell_counts.selectExpr("int(cell)", "float(`sum(count)`)").toArrow().columns
    )
    ratios = np.zeros((1 << bucket_bits, n_classes), LOG_LIKELIHOOD_DTYPE)
    ratios.ravel()[cells.to_numpy()] = counts.to_numpy()
    ratios *= (1 - NOISE_SHARE) * len(ratios) / ratios.sum(axis=0, dtype=float).clip(1)
    ratios += NOISE_SHARE
    ratios[:, -1] = 1
    return TextModel([*lang_to_index, UNDETERMINED], np.log(ratios, out=ratios))


def identify_languages(
    texts: DataFrame,
    model: TextModel,
    id_columns: Collection[str] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    strength: float = 10.0,
) -> DataFrame:
    """Predict each row's most probable ``language``, with its ``confidence`` and a ``kept`` flag.

    Texts that match no known language are labelled ``und``, as are texts without letters, which get confidence 0.
    Both are rejected, along with low-confidence and unwanted languages. A model with no languages rejects only texts
    without letters. A null declared language or URL component is ignored. Ties are broken by language name.
    Duplicate rows each contribute to the estimates and are all returned.

    Args:
        texts: Rows produced by ``web.from_documents`` or ``web.from_pages``.
        id_columns: The columns that identify a row.
        wanted: The languages to keep. Defaults to all languages in the model.
        strength: Prior strength, as the number of documents a group needs to outweigh its prior.

    Returns:
        The id columns, ``language, confidence, kept``, and the evidence: ``text_language, declared, host``.
    """
    spark = texts.sparkSession
    languages = model.languages
    inputs = texts.select(*id_columns, "declared", *PRIOR_LEVELS, sanitized_text())
    model_broadcast = broadcast_model(spark, model)
    scored = new_folder_path(
        map_rows(
            inputs,
            lambda text: [model_broadcast.value.votes(text)],
            ["text"],
            "votes ARRAY<DOUBLE>",
        )
    )

    markup = F.when(F.col("declared").isin(languages), F.col("declared")).when(
        F.isnotnull("declared"), UNDETERMINED
    )
    likelihoods = _markup_likelihoods(
        scored.select(markup.alias("markup"), "votes"), languages, strength
    )
    posteriors = (
        with_site_priors(scored, PRIOR_LEVELS, len(languages), strength)
        .join(
            F.broadcast(spark.createDataFrame(likelihoods)),
            markup == F.col("markup"),
            "left",
        )
        .withColumn(
            "belief",
            elementwise_product(
                elementwise_product("votes", "prior"),
                F.nvl("likelihood", F.lit([1.0] * len(languages))),
            ),
        )
    )
    prediction_columns = {
        output_column: F.when(
            F.array_max(score_column) > 0,
            F.get(
                F.lit(languages),
                F.array_position(score_column, F.array_max(score_column)) - 1,
            ),
        ).otherwise(UNDETERMINED)
        for output_column, score_column in (
            ("language", "belief"),
            ("text_language", "votes"),
        )
    }
    allowed_languages = (
        list(wanted) if wanted is not None else languages[:-1] or languages
    )
    is_confident = (F.col("confidence") > 0) & (F.col("confidence") >= min_confidence)
    return (
        posteriors.withColumns(prediction_columns)
        .withColumn(
            "confidence",
            F.nvl(F.try_divide(F.array_max("belief"), total("belief")), F.lit(0.0)),
        )
        .withColumn("kept", F.col("language").isin(allowed_languages) & is_confident)
        .select(
            *id_columns,
            "language",
            "confidence",
            "kept",
            "text_language",
            "declared",
            "host",
        )
    )


def drop_unidentified(
    docs: DataFrame, model: TextModel | None = None, **options
) -> DataFrame:
    """Return the rows kept by ``identify_languages``, unchanged. By default, fit the model on their ``lang``."""
    predictions = identify_languages(
        from_documents(docs), model or fit_text_model(docs), **options
    )
    return filter_documents(docs, predictions)


def _markup_likelihoods(
    scored: DataFrame, languages: list[str], strength: float
) -> pa.Table:
    """Estimate P(declared | language) for every pair of declared and actual language."""
    n_classes = len(languages)
    observed_counts = dict(
        scored.dropna()
        .groupBy("markup")
        .agg(aggregate_elementwise("sum", "votes", n_classes))
        .collect()
    )
    prior = (
        DECLARED_LANG_ACCURACY * np.eye(n_classes)
        + (1 - DECLARED_LANG_ACCURACY) / n_classes
    )
    counts = (
        np.array([observed_counts.get(lang, [0.0] * n_classes) for lang in languages])
        + strength * prior
    )
    return pa.table(
        {"markup": languages, "likelihood": (counts / counts.sum(axis=0)).tolist()}
    )


def _iter_trigram_buckets(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the trigrams centred on each letter byte, in chunks of bounded size."""
    normalized = b" " + text.lower().encode().translate(LETTERS_ONLY_TABLE) + b" "
    for start in range(0, len(normalized) - 2, BYTES_PER_CHUNK):
        codes = np.frombuffer(
            normalized[start : start + BYTES_PER_CHUNK + 2], np.uint8
        ).astype(np.uint32)
        trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).compress(
            codes[1:-1] != ord(" ")
        )
        yield (trigrams * HASH_MULTIPLIER >> (32 - bucket_bits)).astype(np.intp)
