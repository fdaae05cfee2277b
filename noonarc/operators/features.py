"""Build one feature vector per site and day.

A day's features come in blocks: a cosine fit and a ratio summary per channel, and one sky summary. A block
is a row of ``BLOCK_SCHEMA``. Its ``position`` is the index of its first value in ``FEATURE_NAMES``, and its
``values`` are null if it is unusable. A single aggregation assembles the vectors, avoiding a join per block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs, name_at
from noonarc.layout import (
    CHANNELS,
    DAY_KEY,
    DIFFUSE,
    FAMILIES,
    FEATURE_NAMES,
    RATIO,
    SITE_KEY,
    SKY,
    SampleFamily,
    Samples,
)
from noonarc.operators.curves import fit_daily_curves
from noonarc.operators.daily import summarise_steady_days
from noonarc.settings import DEFAULTS, Settings

BLOCK_KEY = [*DAY_KEY, "position"]
BLOCK_SCHEMA = "site_id BIGINT, day_no BIGINT, position INT, values ARRAY<DOUBLE>"


def daily_features(
    samples: Samples, settings: Settings = DEFAULTS, fits: DataFrame | None = None
) -> DataFrame:
    """Aggregate the samples into one feature vector per complete day. See ``daily_blocks`` and ``complete_days``."""
    return complete_days(daily_blocks(samples, settings, fits))


def daily_blocks(
    samples: Samples, settings: Settings = DEFAULTS, fits: DataFrame | None = None
) -> DataFrame:
    """Compute all feature blocks, scanning each sample series once.

    Args:
        fits: Precomputed cosine fits to use instead of fitting the diffuse samples.
    """
    daily_tables = (
        fit_daily_curves(samples.diffuse, settings) if fits is None else fits,
        summarise_steady_days(samples.ratio, RATIO, settings),
        summarise_steady_days(samples.sky, SKY, settings),
    )
    return reduce(DataFrame.union, map(family_blocks, FAMILIES, daily_tables))


def family_blocks(family: SampleFamily, daily: DataFrame) -> DataFrame:
    """Convert a family's daily values to feature blocks, dropping unknown channels. Supports streaming input."""
    if family.has_channel:
        daily = daily.where(F.col("channel").between(CHANNELS[0], CHANNELS[-1]))
    return daily.select(
        *DAY_KEY,
        block_position(family).alias("position"),
        block_values(family).alias("values"),
    )


def block_position(family: SampleFamily, channel: Column | None = None) -> Column:
    """Return the start index of a family's block in ``FEATURE_NAMES``. ``channel`` defaults to the row's channel."""
    start_idx = FEATURE_NAMES.index(family.feature_names[0])
    if not family.has_channel:
        return F.lit(start_idx)
    return start_idx + len(family.values) * (
        (F.col("channel") if channel is None else channel) - CHANNELS[0]
    )


def block_values(family: SampleFamily) -> Column:
    """Return a family's daily values as an array, or null if missing. They are either all present or all null."""
    return F.when(F.col(family.values[0]).isNotNull(), F.array(*family.values))


def feature_vector() -> Column:
    """Return an aggregate that concatenates a day's blocks in ``FEATURE_NAMES`` order; null if any is missing."""
    values = F.flatten(
        collect_sorted_structs("position", "values", where=F.col("values").isNotNull())[
            "values"
        ]
    )
    return F.when(F.size(values) == len(FEATURE_NAMES), values)


def assemble_days(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks into one ``features`` vector per site and day, which is null for incomplete days.

    Repartitioning by site lets training and scoring run without another shuffle. A site has
    13 blocks per day regardless of its sampling rate, so high-volume sites cause no skew here.
    """
    return (
        blocks.repartition(*SITE_KEY)
        .groupBy(DAY_KEY)
        .agg(feature_vector().alias("features"))
    )


def complete_days(blocks: DataFrame) -> DataFrame:
    """Return the days that have every block, each with its ``features`` vector."""
    return assemble_days(blocks).where(F.col("features").isNotNull())


def wide_features(days: DataFrame) -> DataFrame:
    """Convert complete days to wide format, with one named column per feature."""
    return days.selectExpr(
        *DAY_KEY, *(f"features[{i}] AS {name}" for i, name in enumerate(FEATURE_NAMES))
    )


def long_features(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per available feature, numbered from 1. Includes incomplete days."""
    return (
        blocks.select(
            *BLOCK_KEY, F.posexplode("values").alias("offset", "feature_value")
        )
        .withColumn("position", F.col("position") + F.col("offset"))
        .select(
            *DAY_KEY,
            (F.col("position") + 1).alias("feature_no"),
            name_at(FEATURE_NAMES, "position").alias("feature_name"),
            "feature_value",
        )
    )


def label_days(days: DataFrame, channel: Column | int) -> DataFrame:
    """Split ``features`` into a channel's amplitude as ``label`` and the remaining features as ``predictors``."""
    position = block_position(DIFFUSE, F.lit(channel))
    predictors = F.concat(
        F.slice("features", 1, position),
        F.slice("features", position + 2, len(FEATURE_NAMES)),
    )
    return days.withColumns(
        {"label": F.col("features")[position], "predictors": predictors}
    ).drop("features")


def is_training_day(settings: Settings = DEFAULTS) -> Column:
    """Return whether the day is in the training range. All other days, earlier or later, are test days."""
    return F.col("day_no").between(*settings.train_days)
