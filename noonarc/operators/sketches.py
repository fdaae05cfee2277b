"""Approximate quantiles and distinct counts using mergeable sketches, whose size does not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noonarc.functions.clock import WHOLE_DAY, in_time_window
from noonarc.functions.values import is_finite, is_valid_variability
from noonarc.layout import CURVE_KEY, DAY_KEY, RATIO, Samples
from noonarc.operators.daily import has_min_coverage
from noonarc.operators.screening import summarise_families, screen
from noonarc.settings import DEFAULTS, Settings

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
QUARTILE_ACCURACY = 400  # A rank error of 0.25%.
CUTOFF_ACCURACY = 2000  # A rank error of 0.05%.
DISTINCT_BITS = 14  # A standard error of 0.8%.


def ratio_quartiles(ratio: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate quartiles of finite, steady ratios per day and channel with enough coverage, within 1% rank error."""
    quartiles = F.approx_percentile(
        "ratio", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        screen(ratio, RATIO, settings)
        .where(is_finite("ratio"))
        .groupBy(CURVE_KEY)
        .agg(
            F.count("*").alias("n"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES))
        )
        .where(has_min_coverage(RATIO, settings))
    )


def variability_cutoffs(
    samples: Samples, keep_percents: Sequence[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate fleet-wide percentiles of mid-day variability per family and channel, within 0.2% rank error."""
    cutoffs = F.approx_percentile(
        "variability", [percent / 100 for percent in keep_percents], CUTOFF_ACCURACY
    )

    def estimate_cutoffs(series_df: DataFrame) -> DataFrame:
        valid_df = series_df.where(
            F.col("midday") & is_valid_variability("variability")
        )
        return valid_df.groupBy("family", "channel").agg(
            F.count("*").alias("n"), cutoffs.alias("cutoff")
        )

    return (
        summarise_families(samples, estimate_cutoffs, settings)
        .withColumn("keep_percent", F.lit(list(keep_percents)))
        .select(
            "family", "channel", "n", F.inline(F.arrays_zip("keep_percent", "cutoff"))
        )
        .select("family", "channel", "keep_percent", "n", "cutoff")
    )


def distinct_instants(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sample keys per site, per day and overall. A null key marks a rollup row.

    Sites and days each get their own HyperLogLog pass, reading only the key columns. A single pass would need a sketch
    per site and day, which is no smaller than that day's samples. The overall estimate is the sum of the daily ones.
    """
    valid_df = df.where(in_time_window(WHOLE_DAY))
    sketch = F.hll_sketch_agg(F.xxhash64("channel", "frac", *DAY_KEY), DISTINCT_BITS)
    by_site_df, by_day_df = (
        valid_df.groupBy(key).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(sketch).alias("n_instants"),
        )
        for key in DAY_KEY
    )
    rollup_df = by_day_df.rollup("day_no").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_instants").alias("n_instants")
    )
    return by_site_df.unionByName(rollup_df, allowMissingColumns=True).select(
        *DAY_KEY, "n_rows", "n_instants"
    )
