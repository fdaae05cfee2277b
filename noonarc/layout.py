"""Data model definitions: key columns, sample families and daily feature order."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame

CHANNELS = (1, 2, 3, 4, 5, 6)
SKY_CHANNEL = (
    0  # Placeholder channel for sky samples in tables shared with the other families.
)
MISSING_SENTINEL = -9999.0  # Written by the data logger for a missing value.
NOON = 0.5
FIRST_DATE = "2025-01-01"  # The date of day 1.
SECONDS_PER_DAY = 86_400

SITE_KEY = ["site_id"]
DAY_KEY = ["site_id", "day_no"]
CHANNEL_KEY = ["site_id", "channel"]
CURVE_KEY = ["site_id", "day_no", "channel"]

FIT_VALUES = ("amplitude", "omega", "phase", "fit_error")


class SampleFamily(NamedTuple):
    """Metadata for one sample type.

    Attributes:
        reading: Name of the measurement column.
        variability: Name of the column holding sky variability during the measurement.
        values: Names of the daily aggregates, computed per channel if the family has channels.
    """

    name: str
    reading: str
    variability: str
    values: tuple[str, ...]
    has_channel: bool

    @property
    def table(self) -> str:
        """The name of the table that holds these samples."""
        return f"{self.name}_samples"

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The names of the daily features derived from these samples."""
        if not self.has_channel:
            return self.values
        return tuple(
            f"{value}_{channel}" for channel in CHANNELS for value in self.values
        )


DIFFUSE = SampleFamily(
    "diffuse", "diffuse", "diffuse_var", FIT_VALUES, has_channel=True
)
RATIO = SampleFamily(
    "ratio", "ratio", "ratio_var", ("ratio_mean", "ratio_std"), has_channel=True
)
SKY = SampleFamily(
    "sky", "variability", "variability", ("sky_mean", "sky_std"), has_channel=False
)
FAMILIES = (DIFFUSE, RATIO, SKY)

FEATURE_NAMES = tuple(name for family in FAMILIES for name in family.feature_names)


class Samples(NamedTuple):
    """A fleet's three sample DataFrames, in ``FAMILIES`` order."""

    diffuse: DataFrame
    ratio: DataFrame
    sky: DataFrame

    def by_family(self) -> list[tuple[SampleFamily, DataFrame]]:
        """Return ``(family, DataFrame)`` pairs."""
        return list(zip(FAMILIES, self, strict=True))

    def where(self, condition: Column) -> "Samples":
        """Filter all three DataFrames by the same condition."""
        return Samples(*(df.where(condition) for df in self))


def label_index(channel: int) -> int:
    """Return the zero-based index of a channel's amplitude in ``FEATURE_NAMES``."""
    return FEATURE_NAMES.index(f"amplitude_{channel}")


def predictor_names(channel: int) -> tuple[str, ...]:
    """Return the predictors for a channel's amplitude: all other features, in ``FEATURE_NAMES`` order."""
    return tuple(name for name in FEATURE_NAMES if name != f"amplitude_{channel}")
