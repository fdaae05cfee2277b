"""Test storage round trips and idempotent writes."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from noonarc import workspace
from noonarc.layout import DIFFUSE
from noonarc.sources import archive, keyed_table
from noonarc.sources.archive import read_archive, write_archive
from noonarc.sources.keyed_table import KeyedTable
from noonarc.sources.tables import SCHEMAS, read_samples
from noonarc.streaming.deliveries import DiffuseStore
from tests.comparing import assert_same_rows
from tests.made_up import (
    arrival_time,
    make_samples,
    make_diffuse_rows,
    make_df,
    union_tables,
    make_low_rate_days,
)
from tests.plans import count_shuffled_rows

SCHEMA = "day_no BIGINT, value INT"


def test_archive_round_trip_preserves_all_samples(spark, odd_dir, tmp_path):
    samples = read_samples(spark, odd_dir)
    write_archive(samples, f"{tmp_path}/archive")
    for archived_df, original_df in zip(
        read_archive(spark, f"{tmp_path}/archive"), samples, strict=True
    ):
        assert_same_rows(archived_df, original_df, tolerance=0)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, f"{tmp_path}/elsewhere")


def test_day_overwrite_is_atomic_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    def get_other_partition_mtimes() -> dict[Path, float]:
        return {path: path.stat().st_mtime for path in tmp_path.rglob("day_no=[13]/*")}

    write_archive(make_samples(spark, make_low_rate_days(1, [1, 2, 3])), str(tmp_path))
    mtimes_before = get_other_partition_mtimes()
    corrected_tables = make_low_rate_days(2, [2])
    for _ in range(2):
        write_archive(make_samples(spark, corrected_tables), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive, "create_marker", Mock(side_effect=OSError))
        write_archive(make_samples(spark, make_low_rate_days(3, [2, 4])), str(tmp_path))

    expected = make_samples(
        spark, union_tables(make_low_rate_days(1, [1, 3]), corrected_tables)
    )
    for archived_df, expected_df in zip(
        read_archive(spark, str(tmp_path)), expected, strict=True
    ):
        assert_same_rows(archived_df, expected_df, tolerance=0)
    assert get_other_partition_mtimes() == mtimes_before != {}


@pytest.mark.parametrize(("by_day", "n_unused"), [(False, 6), (True, 8)])
def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, tmp_path, by_day, n_unused
):
    batches = [
        {1: 1, 2: 2, 3: 3},
        {2: 20, 4: None},
        {1: None},
        {},
        {1: 100, 3: None},
        {5: 5},
    ]
    table, expected = (
        KeyedTable(
            spark, str(tmp_path), SCHEMA, ["day_no"], max_live_folders=3, by_day=by_day
        ),
        {},
    )
    assert_same_rows(table.read(), [])
    for batch_id, batch in enumerate(batches):
        table.upsert(
            batch_id,
            make_df(spark, SCHEMA, batch.items()),
            delete_where=F.col("value").isNull(),
        )
        table.upsert(batch_id, make_df(spark, SCHEMA, [(2, -1)]))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        lookup_keys = make_df(spark, "day_no BIGINT", [(1,), (1,), (3,), (9,)])
        assert table.last_batch() == batch_id
        assert dict(table.read().collect()) == expected
        assert_same_rows(
            table.read_matching(lookup_keys),
            [row for row in expected.items() if row[0] in (1, 3)],
        )
        assert_same_rows(
            table.read_last_batch(),
            [row for row in batch.items() if row[1] is not None],
        )

    assert len(table.unused_folders()) == n_unused
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert dict(table.read().collect()) == expected


def test_uncommitted_batch_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day_no"])
    table.upsert(0, make_df(spark, SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "create_marker", Mock(side_effect=OSError))
        table.upsert(1, make_df(spark, SCHEMA, [(1, 2), (2, 2)]))
    assert_same_rows(table.read(), [(1, 1)])
    table.upsert(1, make_df(spark, SCHEMA, [(1, 2), (2, 2)]))
    assert_same_rows(table.read(), [(1, 2), (2, 2)])


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_delivery_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    def make_row(
        frac: float, diffuse: float, received_day: int, *line_id: int
    ) -> tuple:
        return (1, 1, 5, frac, 0.01, diffuse, arrival_time(received_day), *line_id)

    delivery_schema = f"{SCHEMAS[DIFFUSE.table]}, line_id BIGINT"
    batches = [
        make_df(
            spark,
            DIFFUSE.table,
            [
                make_row(0.1, 1, 7),
                make_row(0.1, 2, 7),
                make_row(0.2, 9, 6),
                make_row(0.3, 3, 5),
            ],
        ),
        make_df(
            spark,
            delivery_schema,
            [make_row(0.1, 4, 6, 1), make_row(0.2, 8, 6, 2), make_row(0.4, 5, 6, 3)],
        ),
        make_df(
            spark, delivery_schema, [make_row(0.2, 7, 6, 4), make_row(1.5, 6, 6, 5)]
        ),
    ]
    for batch_index in order:
        DiffuseStore(spark, str(tmp_path)).merge(batches[batch_index])
    expected = [
        (0.1, 2.0, "stored"),
        (0.2, 7.0, "updated"),
        (0.3, 3.0, "stored"),
        (0.4, 5.0, "inserted"),
    ]
    assert_same_rows(
        DiffuseStore(spark, str(tmp_path)).read().select("frac", "diffuse", "origin"),
        expected,
    )


def test_single_day_merge_preserves_other_partitions_across_compactions(
    spark, tmp_path
):
    def get_partition_mtimes(day_glob: str) -> dict[Path, float]:
        return {
            path: path.stat().st_mtime
            for path in tmp_path.rglob(f"day={day_glob}/*.parquet")
        }

    store = DiffuseStore(spark, str(tmp_path), max_live_folders=2)
    stored_rows = make_low_rate_days(1, [1, 2, 3])[DIFFUSE.table]
    store.merge(make_df(spark, DIFFUSE.table, stored_rows))
    mtimes_before = get_partition_mtimes("[13]")
    incoming_rows = [
        (1, 1, 2, frac, 0.01, 7.0, arrival_time(9)) for frac in (0.01, 0.02, 0.03)
    ]
    for row in incoming_rows:
        store.merge(make_df(spark, DIFFUSE.table, [row]))
    assert sorted(path.name for path in (tmp_path / "_markers").iterdir()) == [
        "0",
        "1",
        "2",
    ]
    assert get_partition_mtimes("[13]") == mtimes_before != {}
    assert_same_rows(
        store.read().drop("origin"), [row[:-1] for row in stored_rows + incoming_rows]
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_checkpoint_folder(cluster_session) == "hdfs:///shared"


def test_merge_shuffles_only_affected_hours(spark, tmp_path):
    def merge_and_read():
        store.merge(make_df(spark, DIFFUSE.table, [incoming_row]))
        return store.read()

    stored_rows = make_diffuse_rows([i / 2400 for i in range(2400)], [1.0] * 2400)
    store = DiffuseStore(spark, str(tmp_path))
    incoming_row = (1, 1, 1, 0.0, 0.01, 7.0, arrival_time(9))
    store.merge(make_df(spark, DIFFUSE.table, stored_rows))
    assert count_shuffled_rows(merge_and_read) < len(stored_rows) / 5
    assert_same_rows(
        store.read().drop("origin"),
        [row[:-1] for row in [incoming_row, *stored_rows[1:]]],
    )
