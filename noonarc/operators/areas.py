"""Comparisons between instruments in the same area, which observe the same weather.

Area sizes can be heavily skewed, so an area's sites are never joined pairwise or collected into a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noonarc.functions.arrays import collect_sorted_structs
from noonarc.functions.udfs import group_udf
from noonarc.layout import CHANNEL_KEY, CURVE_KEY, SITE_KEY
from noonarc.numerics.effects import absorb, solve_effects
from noonarc.operators.curves import filter_fitted_curves
from noonarc.operators.joins import join_lookup
from noonarc.operators.medians import with_peer_median
from noonarc.workspace import new_folder_path

PANEL_KEY = ["area_id", "channel"]
ROWS_PER_BLOCK = 200_000


def area_amplitudes(fits: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the daily amplitudes of the sites that are assigned to an area."""
    areas = sites.where(F.col("area_id").isNotNull()).select(*SITE_KEY, "area_id")
    return (
        filter_fitted_curves(fits)
        .join(areas, SITE_KEY)
        .select(*CURVE_KEY, "area_id", "amplitude")
    )


def compare_with_neighbours(amplitudes: DataFrame) -> DataFrame:
    """Normalise each amplitude by its channel's median, then divide by the median of the area's other sites.

    On an anomalous day, a ``disagreement`` near 1 points to the weather, and any other value to the instrument.
    """
    channel_median = F.median("amplitude").over(Window.partitionBy(CHANNEL_KEY))
    relative = amplitudes.select(
        *CURVE_KEY,
        "area_id",
        (F.col("amplitude") / channel_median).alias("relative_amplitude"),
    )
    return with_peer_median(
        new_folder_path(relative), [*PANEL_KEY, "day_no"], "relative_amplitude"
    ).select(
        *CURVE_KEY,
        "area_id",
        "n_peers",
        "relative_amplitude",
        "peer_median",
        (F.col("relative_amplitude") / F.col("peer_median")).alias("disagreement"),
    )


def calibration_factors(
    amplitudes: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Estimate each site's channel gain relative to its area's other sites, even if they cover different days.

    Log amplitudes are modelled as a site fixed effect plus a day fixed effect. Sites are comparable only if
    shared days connect them, directly or transitively; the factors of each connected component multiply to 1.

    The normal equations are built over an area's sites or its days, whichever are fewer, so their size
    is bounded by the number of days. Blocks of the absorbed dimension contribute their entries independently.
    """
    log_amplitudes = new_folder_path(
        amplitudes.select(
            *PANEL_KEY, "site_id", "day_no", F.log("amplitude").alias("log")
        )
    )
    panel_stats = log_amplitudes.groupBy(PANEL_KEY).agg(
        (
            F.approx_count_distinct("site_id", 0.2)
            <= F.approx_count_distinct("day_no", 0.2)
        ).alias("by_site"),
        F.ceil(F.count("*") / rows_per_block).alias("n_blocks"),
    )
    observations = join_lookup(log_amplitudes, panel_stats, PANEL_KEY).withColumns(
        {
            "level": F.expr("if(by_site, site_id, day_no)"),
            "absorbed": F.expr("if(by_site, day_no, site_id)"),
        }
    )
    site_effects = new_folder_path(
        join_lookup(
            observations, _fit_fixed_effects(observations), [*PANEL_KEY, "level"]
        )
        .groupBy(*PANEL_KEY, "group", "site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("avg(if(by_site, effect, log - effect))").alias("effect"),
        )
    )
    component_stats = site_effects.groupBy(*PANEL_KEY, "group").agg(
        F.count("*").alias("n_linked"), F.avg("effect").alias("mean_effect")
    )
    factor = F.exp(F.col("effect") - F.col("mean_effect"))
    return join_lookup(site_effects, component_stats, [*PANEL_KEY, "group"]).select(
        *CHANNEL_KEY, "area_id", "n_days", "n_linked", factor.alias("factor")
    )


def _fit_fixed_effects(observations: DataFrame) -> DataFrame:
    """Return each level's fixed ``effect`` and its connected component, ``group``."""
    absorb_udf = group_udf(
        "level ARRAY<BIGINT>, other_level ARRAY<BIGINT>, weight ARRAY<DOUBLE>, total ARRAY<DOUBLE>"
    )(absorb)
    solve_udf = group_udf(
        "level ARRAY<BIGINT>, effect ARRAY<DOUBLE>, group ARRAY<BIGINT>"
    )(solve_effects)
    entry_columns = ["level", "other_level", "weight", "total"]
    entries = (
        observations.groupBy(*PANEL_KEY, F.pmod(F.xxhash64("absorbed"), "n_blocks"))
        .agg(collect_sorted_structs("level", "absorbed", "log").alias("block"))
        .withColumn(
            "equations", absorb_udf("block.level", "block.absorbed", "block.log")
        )
        .select(
            *PANEL_KEY,
            F.inline(F.arrays_zip(*(f"equations.{name}" for name in entry_columns))),
        )
        .groupBy(*PANEL_KEY, "level", "other_level")
        .agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"))
    )
    return (
        entries.groupBy(PANEL_KEY)
        .agg(collect_sorted_structs(*entry_columns).alias("equations"))
        .withColumn(
            "solution", solve_udf(*(f"equations.{name}" for name in entry_columns))
        )
        .select(
            *PANEL_KEY,
            F.inline(
                F.arrays_zip("solution.level", "solution.effect", "solution.group")
            ),
        )
    )
