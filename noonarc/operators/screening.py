"""Filter samples to those taken around mid-day under a steady sky.

Each sample is checked independently, and a null or NaN in a checked field fails. Readings are not range-checked
or deduplicated here: ``quality`` reports ranges and duplicates, and ``versions`` resolves the duplicates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import in_time_window
from noonarc.layout import SKY, SKY_CHANNEL, SampleFamily, Samples
from noonarc.settings import DEFAULTS, Settings


def midday_window(
    family: SampleFamily, settings: Settings = DEFAULTS
) -> tuple[float, float]:
    """Return the time window in which a family's samples are used, as fractions of the day."""
    return settings.sky_window if family == SKY else settings.fit_window


def is_steady(family: SampleFamily, settings: Settings = DEFAULTS) -> Column:
    """Check that a sample's variability is within the limit, which is exclusive for sky and inclusive otherwise."""
    variability = F.col(family.variability)
    return (
        variability < settings.max_sky_var
        if family == SKY
        else variability <= settings.max_sample_var
    )


def passes_screen(family: SampleFamily, settings: Settings = DEFAULTS) -> Column:
    """Check that a sample has a day and a reading, falls in the mid-day window, and is steady."""
    is_midday = in_time_window(midday_window(family, settings))
    return is_midday & F.col(family.reading).isNotNull() & is_steady(family, settings)


def screen(
    samples: DataFrame, family: SampleFamily, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the samples that pass screening, without the ``received_at`` column."""
    return samples.where(passes_screen(family, settings)).drop("received_at")


def family_keys(family: SampleFamily) -> list[Column]:
    """Return the key columns that identify a series across families: ``family``, ``site_id`` and ``channel``."""
    channel = (
        F.col("channel") if family.has_channel else F.lit(SKY_CHANNEL).alias("channel")
    )
    return [F.lit(family.name).alias("family"), F.col("site_id"), channel]


def summarise_families(
    samples: Samples,
    summarise: Callable[[DataFrame], DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project each family to a common schema, apply ``summarise``, and union the results.

    ``summarise`` receives the columns ``family``, ``site_id``, ``channel``, ``day_no``, ``frac``, ``reading``,
    ``variability``, ``received_at``, and the nullable screening flags ``midday`` and ``kept``. Unused
    columns are pruned. Applying the union last keeps each scan and its aggregation in one codegen stage.
    """
    projected = (
        series.select(
            *family_keys(family),
            "day_no",
            "frac",
            F.col(family.reading).alias("reading"),
            F.col(family.variability).alias("variability"),
            "received_at",
            in_time_window(midday_window(family, settings)).alias("midday"),
            passes_screen(family, settings).alias("kept"),
        )
        for family, series in samples.by_family()
    )
    return reduce(DataFrame.unionByName, map(summarise, projected))
