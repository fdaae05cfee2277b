"""Cluster the fleet's days into sky regimes, from clear to overcast."""

import warnings

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import in_time_window
from noonarc.functions.values import is_valid_variability, has_variation
from noonarc.layout import DAY_KEY, SKY
from noonarc.operators.screening import is_steady
from noonarc.settings import DEFAULTS, Settings
from noonarc.workspace import cached, run_concurrently, new_folder_path

PROFILE_COLUMNS = ["clear_share", "mean_variability", "std_variability"]
RESTARTS = 8
MAX_ITERATIONS = 100


def sky_profiles(sky: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each day's clear share and variability mean and standard deviation over all valid mid-day samples."""
    return (
        sky.where(
            in_time_window(settings.sky_window) & is_valid_variability("variability")
        )
        .groupBy(DAY_KEY)
        .agg(
            F.avg(is_steady(SKY, settings).cast("double")).alias("clear_share"),
            F.avg("variability").alias("mean_variability"),
            F.stddev_pop("variability").alias("std_variability"),
        )
    )


def cluster_regimes(
    profiles: DataFrame, n_clusters: int, restarts: int = RESTARTS
) -> DataFrame:
    """Add ``regime``: the k-means cluster of the standardised profile, numbered by ascending mean variability.

    A single run can converge to a poor local optimum, so the best of several is used. There are fewer regimes
    than ``n_clusters`` only if there are fewer distinct profiles.
    """
    profiles = new_folder_path(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("regime", F.lit(1))

    points = profiles.withColumn("features", _standardised_profile(profiles))
    predictions = _fit_best_kmeans(
        points.select("features"), n_clusters, restarts
    ).transform(points)
    cluster_means = (
        predictions.groupBy("prediction")
        .agg(F.avg("mean_variability").alias("level"))
        .collect()
    )
    sorted_cluster_ids = [
        row["prediction"] for row in sorted(cluster_means, key=lambda row: row["level"])
    ]
    regime = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*profiles.columns, regime.alias("regime"))


def _standardised_profile(profiles: DataFrame) -> Column:
    """Return a row's profile as a vector of fleet-wide z-scores. Constant features become 0."""
    stats = profiles.agg(
        *(
            F.array(F.avg(name), _deviation(name)).alias(name)
            for name in PROFILE_COLUMNS
        )
    ).first()
    scaled = (
        (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in stats.asDict().items()
    )
    return array_to_vector(F.array(*scaled))


def _deviation(name: str) -> Column:
    return F.when(has_variation(F.min(name), F.max(name)), F.stddev_pop(name))


def _fit_best_kmeans(points: DataFrame, n_clusters: int, restarts: int) -> KMeansModel:
    def fit_with_seed(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS).fit(points)

    with cached(points):
        models = run_concurrently(points.sparkSession, fit_with_seed, range(restarts))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"The regimes may still have been moving after {MAX_ITERATIONS} steps",
            RuntimeWarning,
            3,
        )
    return best_model
