"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Corpora contain many duplicates, and so do their embeddings, so vectors are deduplicated first. Each distinct vector
contributes to the covariance once, weighted by its occurrence count or by 1, and is whitened once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from noonarc.llm.skew import salted_join
from noonarc.llm.tasks import (
    Batches,
    as_list_array,
    as_matrix,
    map_batches,
    broadcast_model,
)
from noonarc.sources.results import publish_table
from noonarc.workspace import new_folder_path

VECTOR_KEY = ["high", "low"]
PARTIAL_SUMS_SCHEMA = "size BIGINT, cells ARRAY<DOUBLE>"
MODEL_SCHEMA = "weight BIGINT, sums ARRAY<DOUBLE>, explained ARRAY<DOUBLE>, components ARRAY<ARRAY<DOUBLE>>"
MERGE_TASKS = (
    8  # Partial sums are merged in at most this many partitions before being collected.
)
MIN_VARIANCE_RATIO = 1e-11  # Relative to the first component. Smaller variances count as rounding noise and are not scaled.


class Moments(NamedTuple):
    """Total weight, weighted sum and covariance (normalised by the total weight) of a set of vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """A fitted whitening model for vectors of one dimensionality.

    Attributes:
        weight, sums: See ``Moments``.
        explained: Explained variance ratio of each requested component, in descending order.
        projection: One column per requested component with non-zero variance: eigenvector / standard deviation.
    """

    weight: int
    sums: np.ndarray
    explained: np.ndarray
    projection: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None) -> "Whitening":
        """Fit the leading components, making each one's largest-magnitude entry positive for reproducibility."""
        variances, eigenvectors = np.linalg.eigh(moments.covariance)
        variances, eigenvectors = (
            variances[::-1][:components],
            eigenvectors[:, ::-1][:, :components],
        )
        has_variance = variances > MIN_VARIANCE_RATIO * variances.max(initial=0)
        signs = np.array(
            [
                np.sign(max(eigenvector, key=abs))
                for eigenvector in eigenvectors.T[has_variance]
            ]
        )
        explained = np.where(has_variance, variances, 0.0) / (
            moments.covariance.trace() or 1
        )
        return cls(
            moments.weight,
            moments.sums,
            explained,
            eigenvectors[:, has_variance] * signs / np.sqrt(variances[has_variance]),
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.sums / self.weight) @ self.projection


class WhiteningResult(NamedTuple):
    """The result of ``whiten``. The dictionaries are keyed by vector dimensionality.

    Attributes:
        members: Each row's ``vec_id`` and the ``VECTOR_KEY`` of its vector.
        distinct: One row per distinct ``vector``, with its key, ``dimensions``, ``copies`` and ``whitened``.
        identity_errors: Maximum absolute difference between the whitened vectors' measured covariance and the identity.
    """

    members: DataFrame
    distinct: DataFrame
    models: dict[int, Whitening]
    identity_errors: dict[int, float]

    def rows(self) -> DataFrame:
        """Return ``vec_id, dimensions, copies, whitened`` for every valid input row."""
        return self.expand(
            self.distinct.select(*VECTOR_KEY, "dimensions", "copies", "whitened")
        )

    def expand(self, per_vector_df: DataFrame) -> DataFrame:
        """Join a DataFrame derived from ``distinct`` back to ``members``, salting heavily duplicated keys."""
        key_counts_df = self.distinct.select(*VECTOR_KEY, F.col("copies").alias("n"))
        return salted_join(
            self.members, per_vector_df, VECTOR_KEY, ["vec_id"], sizes=key_counts_df
        ).drop(*VECTOR_KEY)


def whiten(
    vectors: DataFrame, components: int | None = None, count_copies: bool = True
) -> WhiteningResult:
    """Fit and apply PCA whitening to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Null vectors and vectors with null or non-finite entries are dropped; zero vectors are kept. A separate model is
    fitted for each dimensionality. Zero-variance components are omitted from ``whitened``, so it is empty for an empty
    vector or for the only vector of its dimensionality. Components with equal variance have an arbitrary rotation
    that is the same for all rows. Repeated rows count as duplicates and are preserved in the output. The driver holds
    a few covariance matrices per dimensionality and never collects the vectors.

    Args:
        components: Number of leading components to keep. Defaults to all.
        count_copies: Weight each vector by its occurrence count. If false, use 1 so boilerplate cannot bias the fit.
    """
    if components is not None and components < 1:
        raise ValueError("At least one component must be kept")
    valid_df = _filter_valid_vectors(vectors)
    counts_df = valid_df.groupBy("vector").agg(F.count("*").alias("copies"))
    distinct_df = new_folder_path(
        counts_df.withColumns({"dimensions": F.size("vector"), **_vector_key_columns()})
    )

    weight = F.col("copies") if count_copies else F.lit(1)
    moments = weighted_moments(distinct_df, "vector", weight)
    models = {dim: Whitening.of(moments[dim], components) for dim in moments}
    models_bc = broadcast_model(vectors.sparkSession, models)

    def project(batches: Batches) -> Batches:
        for dim, batch in _split_by_dimensions(batches):
            yield batch.append_column(
                "whitened",
                as_list_array(models_bc.value[dim].apply(as_matrix(batch["vector"]))),
            )

    schema = distinct_df.schema.toNullable().add("whitened", ArrayType(DoubleType()))
    whitened_df = new_folder_path(map_batches(distinct_df, project, schema))
    errors = {
        dim: float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
        for dim, (_, _, covariance) in weighted_moments(
            whitened_df, "whitened", weight
        ).items()
    }
    return WhiteningResult(
        valid_df.withColumns(_vector_key_columns()).drop("vector"),
        whitened_df,
        models,
        errors,
    )


def apply_whitening(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """Apply fitted whitening models, projecting queries and new vectors into the same space as their corpus.

    Rows are filtered as in ``whiten``, and duplicates are preserved. No shuffle is required.

    Returns:
        A DataFrame with ``vec_id``, ``dimensions`` and ``whitened`` (null if no model matches the dimensionality).
    """
    models_bc = broadcast_model(vectors.sparkSession, models)

    def project(batches: Batches) -> Batches:
        for dim, batch in _split_by_dimensions(batches):
            whitened = pa.nulls(len(batch), pa.list_(pa.float64()))
            if dim in models_bc.value:
                whitened = as_list_array(
                    models_bc.value[dim].apply(as_matrix(batch["vector"]))
                )
            yield batch.drop_columns("vector").append_column("whitened", whitened)

    valid_df = _filter_valid_vectors(vectors).withColumn("dimensions", F.size("vector"))
    return map_batches(
        valid_df, project, "vec_id BIGINT, dimensions INT, whitened ARRAY<DOUBLE>"
    )


def write_whitening(
    spark: SparkSession, models: dict[int, Whitening], path: str
) -> None:
    """Write the models losslessly to a new Parquet table with one row per dimensionality."""
    rows = [
        (
            model.weight,
            model.sums.tolist(),
            model.explained.tolist(),
            model.projection.T.tolist(),
        )
        for model in models.values()
    ]
    publish_table(spark.createDataFrame(rows, MODEL_SCHEMA), path)


def read_whitening(spark: SparkSession, path: str) -> dict[int, Whitening]:
    """Load the models saved by ``write_whitening``."""
    models = {}
    for weight, sums, explained, components in (
        spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
    ):
        projection = np.array(components).reshape(len(components), len(sums)).T
        models[len(sums)] = Whitening(
            weight, np.array(sums), np.array(explained), projection
        )
    return models


def weighted_moments(
    df: DataFrame, vector_col: str, weight: Column
) -> dict[int, Moments]:
    """Compute the weighted moments of a vector column, grouped by ``dimensions``.

    The mean is computed in a separate pass so vectors can be centred first, which avoids catastrophic cancellation.
    """
    weighted_df = df.select(
        "dimensions", weight.alias("weight"), F.col(vector_col).alias("vector")
    )
    totals = _sum_by_dimensions(
        weighted_df,
        lambda _, weights, matrix: np.append(weights.sum(), weights @ matrix),
    )
    means = {dim: total[1:] / total[0] for dim, total in totals.items()}

    def compute_scatter_matrix(
        dim: int, weights: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        # The column of ones accumulates the residual mean caused by rounding error.
        centred = np.column_stack([matrix - means[dim], np.ones(len(matrix))])
        return (centred.T * weights) @ centred

    moments = {}
    for dim, flat_scatter in _sum_by_dimensions(
        weighted_df, compute_scatter_matrix
    ).items():
        weight = round(totals[dim][0])
        sums = totals[dim][1:]
        products = flat_scatter.reshape(len(sums) + 1, -1) / weight
        residual_mean = products[-1, :-1]
        second_moments = products[:-1, :-1]
        covariance = second_moments - np.outer(residual_mean, residual_mean)
        moments[dim] = Moments(
            weight,
            sums,
            covariance
            * (covariance.trace() > MIN_VARIANCE_RATIO * second_moments.trace()),
        )
    return moments


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and only finite entries."""
    is_valid = F.isnotnull("vec_id") & F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    as_doubles = F.transform(
        "embedding", lambda value: value.cast("double") + 0.0
    )  # Normalise -0.0 to 0.0.
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), as_doubles.alias("vector")
    )


def _sum_by_dimensions(
    df: DataFrame, compute_terms: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the flattened output of ``compute_terms`` over all batches, grouped by dimensionality."""

    def sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
        sums = {}
        for dim, terms in pairs:
            sums[dim] = sums.get(dim, 0) + terms.ravel()
        return sums

    def merge_sums(batches: Batches) -> dict[int, np.ndarray]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns, strict=True))
        return sum_by_key(
            (dim.as_py(), terms.values.to_numpy()) for dim, terms in pairs
        )

    def to_record_batches(sums: dict[int, np.ndarray]) -> Batches:
        return (
            pa.record_batch({"size": [dim], "cells": [terms]})
            for dim, terms in sums.items()
        )

    def sum_partition(batches: Batches) -> Batches:
        blocks = (
            (dim, batch["weight"].to_numpy(), as_matrix(batch["vector"]))
            for dim, batch in _split_by_dimensions(batches)
        )
        return to_record_batches(
            sum_by_key(
                (dim, compute_terms(dim, weights, matrix))
                for dim, weights, matrix in blocks
            )
        )

    partial_sums_df = map_batches(df, sum_partition, PARTIAL_SUMS_SCHEMA).repartition(
        MERGE_TASKS
    )
    return merge_sums(
        map_batches(
            partial_sums_df,
            lambda batches: to_record_batches(merge_sums(batches)),
            PARTIAL_SUMS_SCHEMA,
        )
        .toArrow()
        .to_batches()
    )


def _split_by_dimensions(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dims = batch["dimensions"].to_numpy()
        for dim in np.unique(dims).tolist():
            yield dim, batch.filter(dims == dim)


def _vector_key_columns() -> dict[str, Column]:
    """Build a 128-bit hash of ``vector`` as a join key, so rows can be joined without carrying their vectors."""
    return {
        name: F.xxhash64(F.lit(name), F.size("vector"), "vector") for name in VECTOR_KEY
    }
