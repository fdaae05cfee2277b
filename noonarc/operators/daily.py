"""Daily mean and standard deviation of the direct-to-diffuse ratio and of sky variability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.functions.values import is_finite
from noonarc.layout import CURVE_KEY, DAY_KEY, SKY, SampleFamily
from noonarc.operators.screening import screen
from noonarc.settings import DEFAULTS, Settings

# Merging partial moments of identical readings can leave a tiny standard deviation from floating-point error.
# Standardising would amplify it into a spurious predictor, so values below this fraction of the mean are set to 0.
SPREAD_RESOLUTION = 1e-14


def moment_aggregates(reading: Column | str) -> list[Column]:
    """Return the aggregates ``n``, ``mean`` and ``std`` (population standard deviation) over non-null readings."""
    return [
        F.count(reading).alias("n"),
        F.avg(reading).alias("mean"),
        F.stddev_pop(reading).alias("std"),
    ]


def family_aggregates(
    family: SampleFamily, condition: Column | None = None
) -> list[Column]:
    """Alias ``mean`` and ``std`` from ``moment_aggregates`` to the family's column names.

    Both are null if any reading is NaN or infinite.

    Args:
        condition: An optional extra predicate. Both columns are null unless it is true.
    """
    mean, std = F.col("mean"), F.col("std")
    is_valid = is_finite(mean) & is_finite(std)
    if condition is not None:
        is_valid &= condition
    cleaned_std = F.when(std > SPREAD_RESOLUTION * F.abs(mean), std).otherwise(0.0)
    return [
        F.when(is_valid, value).alias(name)
        for value, name in zip((mean, cleaned_std), family.values, strict=True)
    ]


def has_min_coverage(family: SampleFamily, settings: Settings = DEFAULTS) -> Column:
    """Return whether a day's sample count ``n`` meets the minimum for reliable statistics."""
    return F.col("n") >= (
        settings.min_sky_samples if family == SKY else settings.min_ratio_samples
    )


def summarise_readings(
    samples: DataFrame, family: SampleFamily, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute count, mean and standard deviation for each day with enough samples, per channel if applicable."""
    keys = CURVE_KEY if family.has_channel else DAY_KEY
    return (
        samples.groupBy(keys)
        .agg(*moment_aggregates(family.reading))
        .where(has_min_coverage(family, settings))
        .select(*keys, "n", *family_aggregates(family))
    )


def summarise_steady_days(
    samples: DataFrame, family: SampleFamily, settings: Settings = DEFAULTS
) -> DataFrame:
    """Screen and summarise ratio or sky samples. Only samples that pass screening count towards coverage."""
    return summarise_readings(screen(samples, family, settings), family, settings)
