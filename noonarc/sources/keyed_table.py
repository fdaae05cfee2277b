"""Merge-on-read upserts on plain Parquet, for jobs that update results incrementally.

Each batch writes only its changed rows to a new folder, then commits that folder by creating a marker file.
Readers take the latest row for each key. A crash therefore never exposes a partial write, replayed batches
are skipped, and existing files are never moved or deleted.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noonarc.operators.sieves import split_by_bloom_filter
from noonarc.sources.filesystem import (
    create_marker,
    list_names,
    read_lines,
    write_lines,
)
from noonarc.sources.results import create_empty_df
from noonarc.sources.tables import prune_to_days

MAX_LIVE_FOLDERS = 64
PARTITION_MANIFEST = "_parts"


class KeyedTable:
    """A table with one row per key. Supports a single writer at a time, with increasing batch IDs.

    When the live folder count reaches ``max_live_folders``, the deltas are compacted into the base (oldest) data,
    starting a new generation of commit markers. Superseded folders are listed by ``unused_folders``. Use ``by_day``
    for tables with one row per sample: each folder is partitioned by day, and only changed partitions are rewritten.

    ``stretch`` is an optional 64-bit locality hash, derived from the keys and shared by rows that tend to change
    together. A Bloom filter on it lets rows bypass the joins when no changed or requested key has the same hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: list[str],
        max_live_folders: int = MAX_LIVE_FOLDERS,
        by_day: bool = False,
        stretch: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(
            f"{schema}, _batch_id BIGINT, _present BOOLEAN"
        )
        self._keys = keys
        self._max_live_folders = max_live_folders
        self._by_day = by_day
        self._stretch = stretch

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        _, names = self._live()
        return _parse_batch_id(names[-1]) if names else -1

    def upsert(
        self, batch_id: int, updates_df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert a batch of rows by key. Does nothing if the batch is already committed.

        Args:
            updates_df: Rows to upsert. Keys must be unique and contain no nulls.
            delete_where: Condition selecting the rows whose keys should be deleted instead.
        """
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        generation, names = self._live()
        if len(names) >= self._max_live_folders:
            generation += 1
            unchanged_parts, merged_df = self._apply_changes(names)
            self._write(
                generation,
                last_batch_id,
                _drop_tombstones(merged_df),
                F.lit(True),
                unchanged_parts,
            )
        self._write(
            generation,
            batch_id,
            updates_df,
            F.lit(True) if delete_where is None else ~delete_where,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        unchanged_parts, merged_df = self._apply_changes(self._live()[1])
        return _drop_tombstones(
            merged_df.unionByName(self._scan(unchanged_parts))
            if unchanged_parts
            else merged_df
        )

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Read the current rows that match a row of ``wanted``, whose columns must be a subset of the keys."""
        _, names = self._live()
        versions_df = self._scan(self._parts(names))
        if names and "day_no" in wanted.columns:
            versions_df = prune_to_days(versions_df, wanted)
        versions_df, _ = self._split_near(versions_df, wanted)
        versions_df = versions_df.join(
            self._joinable(wanted), wanted.columns, "left_semi"
        ).select(self._schema.names)
        return _drop_tombstones(self._latest(versions_df, names))

    def read_last_batch(self) -> DataFrame:
        """Read the rows upserted by the latest batch."""
        return _drop_tombstones(self._scan(self._parts(self._live()[1][-1:])))

    def unused_folders(self) -> list[str]:
        """List earlier batches' folders that the current snapshot does not reference. Cleanup is up to the caller."""
        last_batch_id = self.last_batch()
        live_parts = set(self._parts(self._live()[1]))
        names = (
            name for name in list_names(self._spark, self._folder) if name[0].isdigit()
        )
        old_parts = (
            part
            for name in names
            if _parse_batch_id(name) < last_batch_id
            for part in self._own_parts(name)
        )
        return [
            f"{self._folder}/{part}" for part in old_parts if part not in live_parts
        ]

    def _live(self) -> tuple[int, list[str]]:
        """Return the current generation and its committed folder names, oldest first."""
        for generation in sorted(
            map(int, list_names(self._spark, f"{self._folder}/_markers")), reverse=True
        ):
            if names := list_names(
                self._spark, f"{self._folder}/_markers/{generation}"
            ):
                return generation, sorted(names)
        return 0, []

    def _write(
        self,
        generation: int,
        batch_id: int,
        df: DataFrame,
        is_present: Column,
        reused_parts: Sequence[str] = (),
    ) -> None:
        name = f"{batch_id:019d}-{uuid.uuid4().hex}"
        path = f"{self._folder}/{name}"
        batch_df = df.withColumns(
            {"_batch_id": F.lit(batch_id), "_present": is_present}
        ).to(self._schema)
        if self._by_day:
            batch_df.withColumn("day", F.col("day_no")).hint(
                "rebalance", "day"
            ).write.partitionBy("day").parquet(path)
            write_lines(
                self._spark,
                f"{path}/{PARTITION_MANIFEST}",
                [*reused_parts, *self._own_parts(name)],
            )
        elif "day_no" in self._keys:
            # Sorting lets queries for a few days skip most row groups in a long history.
            batch_df.sortWithinPartitions("day_no").write.parquet(path)
        else:
            batch_df.write.parquet(path)
        create_marker(self._spark, f"{self._folder}/_markers/{generation}/{name}")

    def _apply_changes(self, names: list[str]) -> tuple[list[str], DataFrame]:
        """Return the base partitions that have no deltas, and the latest version of every key outside them.

        The base folder is usually by far the largest, so it is anti-joined instead of deduplicated with a window.
        """
        base_parts = self._parts(names[:1])
        delta_parts = self._parts(names[1:])
        delta_days = set(map(_parse_day_partition, delta_parts))
        unchanged_parts = [
            part
            for part in base_parts
            if self._by_day and _parse_day_partition(part) not in delta_days
        ]
        df = self._scan(sorted(set(base_parts) - set(unchanged_parts)))
        if delta_parts:
            delta_df = self._scan(delta_parts)
            candidate_df, remaining_df = self._split_near(df, delta_df)
            retained_df = candidate_df.join(
                self._joinable(delta_df), self._keys, "left_anti"
            ).unionByName(remaining_df)
            df = retained_df.unionByName(self._latest(delta_df, names[1:]))
        return unchanged_parts, df

    def _split_near(
        self, df: DataFrame, other_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key in ``other_df`` and rows that definitely do not."""
        if self._stretch is None or not set(self._keys) <= set(other_df.columns):
            return df, df.where(F.lit(False))
        keys_df = other_df.select(
            *(
                F.col(key).try_cast(self._schema[key].dataType).alias(key)
                for key in self._keys
            )
        )
        return split_by_bloom_filter(df, self._stretch, keys_df.select(self._stretch))

    def _parts(self, names: list[str]) -> list[str]:
        """Return the relative data paths for these folders, including day partitions reused from earlier ones."""
        if not self._by_day:
            return names
        return [
            part
            for name in names
            for part in read_lines(
                self._spark, f"{self._folder}/{name}/{PARTITION_MANIFEST}"
            )
        ]

    def _own_parts(self, name: str) -> list[str]:
        if not self._by_day:
            return [name]
        return [
            f"{name}/{day}"
            for day in list_names(self._spark, f"{self._folder}/{name}")
            if day.startswith("day=")
        ]

    def _scan(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{part}" for part in parts)
        )

    def _joinable(self, df: DataFrame) -> DataFrame:
        # Force a sort-merge join: samples compress so well that Spark would otherwise broadcast millions of rows.
        return df.hint("merge") if self._by_day else df

    def _latest(self, versions_df: DataFrame, names: list[str]) -> DataFrame:
        """Return the latest version of each key, given rows read from the folders in ``names``."""
        if len(names) < 2:
            return versions_df
        row_number = F.row_number().over(
            Window.partitionBy(self._keys).orderBy(F.desc("_batch_id"))
        )
        return (
            versions_df.withColumn("_age", row_number)
            .where(F.col("_age") == 1)
            .drop("_age")
        )


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.split("-")[0])


def _parse_day_partition(part: str) -> str:
    return part.partition("/")[2]


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("_present").drop("_batch_id", "_present")
