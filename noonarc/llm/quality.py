"""Document quality scoring with hierarchical empirical Bayes: a text classifier combined with a site-level prior.

    odds(good | document)  =  likelihood ratio of its text  *  odds(good | host, path section)

The classifier uses structural features rather than vocabulary, so it transfers across languages.
"""

import math
from collections import Counter
from collections.abc import Collection
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import select_texts, sanitized_text
from noonarc.llm.site_priors import with_site_priors
from noonarc.llm.tasks import map_rows
from noonarc.workspace import new_folder_path

PRIOR_LEVELS = ["host", "section"]
# Byte classes: uppercase letters, digits, prose punctuation, and other ASCII symbols.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
SHORT_WORD_BYTES = 3
KNOT_QUANTILES = (0.0, 0.03, 0.2, 0.5, 0.8, 0.97)
NEWTON_STEPS = 50
MAX_LOG_ODDS = 30.0


class QualityModel(NamedTuple):
    """Logistic regression that is piecewise linear in each feature, with the base rate of positive training labels."""

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_rate: float

    def probability(self, text: str) -> float | None:
        """Return the probability that a text is high quality, or None if it has no words."""
        features = extract_text_features(text)
        if features is None:
            return None
        logit = self.intercept + (
            _hinge_features(np.array([features]), self.knots)[0] @ self.weights
            if len(self.knots)
            else 0
        )
        return float(_sigmoid(logit))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the classifier on documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels and texts without words are ignored. Multiple labels for a document are averaged. If the training set
    is empty, the model predicts 0.5 for every text.

    Args:
        max_training_rows: Maximum number of labelled documents to train on, sampled by a hash of their id.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("good"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    features_df = map_rows(
        examples,
        lambda text: [extract_text_features(text)],
        ["text"],
        "features ARRAY<DOUBLE>",
    )
    sample = features_df.dropna().dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    if not len(sample):
        return QualityModel(np.zeros(0), np.zeros(0), 0.0, 0.5)

    targets = sample["good"].to_numpy()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    basis = _hinge_features(features, knots)
    mean = basis.mean(axis=0)
    scale = np.tile(features.std(axis=0).clip(1e-3), len(knots))
    intercept, *slopes = _fit_logistic_regression(
        np.column_stack([np.ones(len(targets)), (basis - mean) / scale]),
        targets,
        penalty,
    )
    weights = slopes / scale
    return QualityModel(
        knots,
        weights,
        intercept - mean @ weights,
        float((targets.sum() + 1) / (len(targets) + 2)),
    )


def score_quality(
    texts: DataFrame,
    model: QualityModel,
    id_cols: Collection[str] = ("doc_id",),
    min_quality: float = 0.5,
) -> DataFrame:
    """Compute each row's posterior quality probability and flag it as ``kept`` if that is at least ``min_quality``.

    Shrinkage of hosts and sections toward the corpus mean is estimated from their between-group variance.
    A null host or section adds no evidence. A text without words gets a null ``text_score`` and quality 0, and does not
    contribute to its site's prior. Duplicate rows are each counted and returned.

    Args:
        texts: Output of ``web.from_documents`` or ``web.from_pages``.
        id_cols: Columns that identify a row.

    Returns:
        The id columns, ``quality, kept``, and the supporting columns ``text_score, site_prior, host, section``.
    """
    projected = texts.select(*id_cols, *PRIOR_LEVELS, sanitized_text())
    scored = new_folder_path(
        map_rows(
            projected,
            lambda text: [model.probability(text)],
            ["text"],
            "text_score DOUBLE",
        )
    )
    score = F.col("text_score")
    votes = F.when(score.isNotNull(), F.array(score, 1 - score)).otherwise(
        F.lit([0.0, 0.0])
    )
    pos_weight = score / model.base_rate * F.col("prior")[0]
    neg_weight = (1 - score) / (1 - model.base_rate) * F.col("prior")[1]
    return (
        with_site_priors(scored.withColumn("votes", votes), PRIOR_LEVELS, 2)
        .withColumns(
            {
                "quality": F.nvl(pos_weight / (pos_weight + neg_weight), F.lit(0.0)),
                "site_prior": F.col("prior")[0],
            }
        )
        .withColumn("kept", score.isNotNull() & (F.col("quality") >= min_quality))
        .select(*id_cols, "quality", "kept", "text_score", "site_prior", *PRIOR_LEVELS)
    )


def extract_text_features(text: str) -> list[float] | None:
    """Return length, character and word composition, and repetition features, or None if the text has no words."""
    raw = text.encode()
    words = raw.lower().split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, raw.split(b"\n")) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_bytes = int(lengths.sum())
    word_counts = Counter(words)
    ratios = [
        *(
            (len(raw) - len(raw.translate(None, char_class))) / word_bytes
            for char_class in CHARACTER_CLASSES
        ),
        np.count_nonzero(lengths <= SHORT_WORD_BYTES) / len(words),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line[-1] not in b".!?" for line in lines) / len(lines),
    ]
    return [
        *map(math.log, (len(words), word_bytes / len(words), len(words) / len(lines))),
        *map(math.sqrt, ratios),
    ]


def _hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return (features[:, None, :] - knots).clip(0).reshape(len(features), -1)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge-penalised logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError("The quality classifier did not converge; raise the penalty")
