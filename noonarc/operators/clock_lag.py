"""Estimate the clock lag between an instrument's series by cross-correlating their cloudy periods.

Each series is encoded as a bitmap with one bit per second, set if any sample in that second was cloudy. Spark ORs the
bits before the shuffle, so a day takes at most 11 kB at any sampling rate. Partitioning by site and day limits skew
from high-volume sites. The bitmaps are cross-correlated per day, and only the counts per lag are summed.
"""

from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs
from noonarc.functions.clock import WHOLE_DAY, second_of_day, in_time_window
from noonarc.functions.udfs import group_udf
from noonarc.layout import (
    DAY_KEY,
    FAMILIES,
    SECONDS_PER_DAY,
    SITE_KEY,
    SKY,
    SampleFamily,
    Samples,
)
from noonarc.operators.screening import is_steady
from noonarc.settings import DEFAULTS, Settings

WORD_BITS = 64
COMPARISONS_PER_STEP = 1 << 22
MATCH_COUNTS_SCHEMA = (
    "families ARRAY<STRUCT<family: STRING, n_cloudy: BIGINT, matches: ARRAY<INT>>>"
)


def clock_lags(
    samples: Samples, max_lag_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's lags at which the diffuse and ratio series share the most cloudy seconds with the sky series.

    Ties go to the lag closest to 0, then to the positive lag. Series with no matches are omitted.
    """
    counts = match_counts(samples, max_lag_seconds, settings)
    best_lag = F.max(F.struct("n_matched", -F.abs("lag_seconds"), "lag_seconds")).alias(
        "best"
    )
    lags = counts.groupBy(*SITE_KEY, "family").agg(
        F.sum("n_cloudy").alias("n_cloudy"), best_lag
    )
    return lags.select(
        *SITE_KEY, "family", "n_cloudy", "best.lag_seconds", "best.n_matched"
    ).where("n_matched > 0")


def match_counts(
    samples: Samples, max_lag_seconds: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the correlogram per site and family: ``n_matched`` by ``lag_seconds``, with ``n_cloudy`` set at lag 0."""
    if not 0 <= max_lag_seconds <= SECONDS_PER_DAY:
        raise ValueError(
            f"The greatest lag must be from 0 to a day, not {max_lag_seconds} seconds"
        )
    n_lags = 2 * max_lag_seconds + 1
    sky_family_no = FAMILIES.index(SKY)

    @group_udf(MATCH_COUNTS_SCHEMA)
    def cross_correlate_udf(
        family_nos: np.ndarray, word_nos: np.ndarray, words: np.ndarray
    ) -> tuple:
        word_idx, bit_idx = np.divmod(
            np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")),
            WORD_BITS,
        )
        seconds = word_nos[word_idx] * WORD_BITS + bit_idx
        bit_family_nos = family_nos[word_idx]
        sky_mask = np.zeros(SECONDS_PER_DAY + n_lags, bool)
        sky_mask[seconds[bit_family_nos == sky_family_no] + max_lag_seconds] = True
        sky_windows = sliding_window_view(sky_mask, n_lags)
        family_counts = []
        for family_no in np.setdiff1d(family_nos, sky_family_no):
            cloudy_seconds = seconds[bit_family_nos == family_no]
            chunks = np.array_split(
                cloudy_seconds, 1 + len(cloudy_seconds) * n_lags // COMPARISONS_PER_STEP
            )
            matches = sum(
                sky_windows[chunk].sum(axis=0, dtype=np.int32) for chunk in chunks
            )
            family_counts.append(
                (FAMILIES[family_no].name, len(cloudy_seconds), matches[::-1].copy())
            )
        return (family_counts,)

    bitmaps = reduce(
        DataFrame.union,
        (
            _build_cloud_bitmaps(series, family, settings)
            for family, series in samples.by_family()
        ),
    )
    is_zero_lag = F.col("lag_seconds") == 0
    return (
        bitmaps.groupBy(DAY_KEY)
        .agg(collect_sorted_structs("family_no", "word_no", "word").alias("words"))
        .select(
            *SITE_KEY,
            cross_correlate_udf("words.family_no", "words.word_no", "words.word").alias(
                "day"
            ),
        )
        .select(*SITE_KEY, F.inline("day.families"))
        .select(
            *SITE_KEY,
            "family",
            "n_cloudy",
            F.posexplode("matches").alias("lag_no", "n_matched"),
        )
        .withColumn("lag_seconds", F.col("lag_no") - max_lag_seconds)
        .where(is_zero_lag | (F.col("n_matched") > 0))
        .groupBy(*SITE_KEY, "family", "lag_seconds")
        .agg(
            F.sum("n_matched").alias("n_matched"),
            F.sum(F.when(is_zero_lag, F.col("n_cloudy"))).alias("n_cloudy"),
        )
    )


def _build_cloud_bitmaps(
    series: DataFrame, family: SampleFamily, settings: Settings
) -> DataFrame:
    """Encode each day's cloudy seconds as a sparse bitmap of indexed words, omitting all-zero words."""
    is_cloudy = ~is_steady(family, settings) & ~F.isnan(family.variability)
    return (
        series.where(in_time_window(WHOLE_DAY) & is_cloudy)
        .withColumn("second", second_of_day().cast("int"))
        .groupBy(*DAY_KEY, F.expr(f"second div {WORD_BITS}").alias("word_no"))
        .agg(F.expr(f"bit_or(shiftleft(1L, second % {WORD_BITS}))").alias("word"))
        .withColumn("family_no", F.lit(FAMILIES.index(family)))
    )
