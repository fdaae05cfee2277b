"""Persisted daily cosine fits, updated incrementally from batches of new samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noonarc.layout import CURVE_KEY, FIT_VALUES
from noonarc.operators.curve_sums import (
    CURVE_SUMS_SCHEMA,
    basis_for,
    curve_sum_merge_aggregates,
    summarise_curves,
)
from noonarc.operators.curves import FIT_COLUMNS, with_running_cosines
from noonarc.operators.short_curves import local_frame, compute_local_sums
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.keyed_table import KeyedTable
from noonarc.workspace import staged

CURVE_STATE_SCHEMA = (
    f"site_id BIGINT, day_no BIGINT, channel INT, {CURVE_SUMS_SCHEMA}, close_up ARRAY<DOUBLE>, status STRING, "
    + ", ".join(f"{name} DOUBLE" for name in FIT_VALUES)
)


class CurveStore:
    """Incremental cosine fits that match ``fit_daily_curves`` over all samples so far, even for short curves.

    Each curve is stored as one fixed-size row. A batch reads and rewrites only the affected rows, and executors
    hold no state between batches. A streaming aggregation would not work here: it sees each sample only once, and
    a short curve's local coordinate frame is known only after its samples have been aggregated.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        self._curves = KeyedTable(spark, folder, CURVE_STATE_SCHEMA, CURVE_KEY)

    def fits(self) -> DataFrame:
        """Return the current fit of every curve."""
        return self._curves.read().select(FIT_COLUMNS)

    def revised_fits(self) -> DataFrame:
        """Return the fits updated by the latest batch."""
        return self._curves.read_last_batch().select(FIT_COLUMNS)

    def add_batch(self, batch_id: int, screened_df: DataFrame) -> None:
        """Merge screened diffuse samples into their curves. Does nothing if the batch is already committed."""
        if batch_id <= self._curves.last_batch():
            return
        with staged(
            summarise_curves(screened_df, basis_for(self._settings))
        ) as sums_df:
            state_df = self._curves.read_matching(sums_df.select(CURVE_KEY)).drop(
                "status", *FIT_VALUES
            )
            long_curves_df = state_df.where(F.isnull("close_up"))
            frames_df = sums_df.withColumn("frame", local_frame(self._settings)).join(
                long_curves_df, CURVE_KEY, "left_anti"
            )
            merged_df = (
                state_df.unionByName(sums_df, allowMissingColumns=True)
                .unionByName(
                    compute_local_sums(screened_df, frames_df).drop("n"),
                    allowMissingColumns=True,
                )
                .groupBy(CURVE_KEY)
                .agg(*curve_sum_merge_aggregates())
            )
            self._curves.upsert(
                batch_id, with_running_cosines(merged_df, self._settings)
            )
