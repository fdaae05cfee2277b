"""Upsert delivered samples into a table of the latest diffuse readings."""

from pyspark.sql import DataFrame, SparkSession

from noonarc.layout import CURVE_KEY
from noonarc.operators.sieves import hour_hash
from noonarc.operators.versions import (
    DIFFUSE_VERSION_SCHEMA,
    INSTANT_KEY,
    get_latest_versions,
    diffuse_versions,
    with_origin,
    drop_superseded_versions,
)
from noonarc.sources.keyed_table import MAX_LIVE_FOLDERS, KeyedTable
from noonarc.workspace import staged


class DiffuseStore:
    """A table of the most recently received reading per site, channel, day and instant.

    Conflict resolution depends only on the records themselves, so merges are order-independent and
    idempotent. A merge reads and rewrites only the day partitions that have received deliveries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_live_folders: int = MAX_LIVE_FOLDERS
    ) -> None:
        locality_hash = hour_hash(CURVE_KEY)
        self._table = KeyedTable(
            spark,
            folder,
            DIFFUSE_VERSION_SCHEMA,
            INSTANT_KEY,
            max_live_folders,
            by_day=True,
            stretch=locality_hash,
        )

    def merge(self, samples_df: DataFrame) -> None:
        """Upsert stored samples, or delivered samples with a ``line_id``. Only the affected keys are written."""
        batch_id = self._table.last_batch() + 1
        incoming_df = drop_superseded_versions(diffuse_versions(samples_df))
        if batch_id == 0:
            self._table.upsert(batch_id, incoming_df)
            return
        with staged(incoming_df) as incoming_df:
            existing_df = self._table.read_matching(incoming_df.select(INSTANT_KEY))
            self._table.upsert(
                batch_id, get_latest_versions(existing_df.unionByName(incoming_df))
            )

    def read(self) -> DataFrame:
        """Return the current readings with an ``origin`` column."""
        return with_origin(self._table.read())
