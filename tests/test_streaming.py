"""Test that streaming output is unaffected by arrival order, batch boundaries, restarts and crashes."""

from itertools import compress
from math import nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from noonarc.operators.baselines import train_site_baselines, site_models, site_scores
from noonarc.operators.features import daily_features
from noonarc.plans import streams
from noonarc.sources import keyed_table
from noonarc.sources.tables import stream_table
from noonarc.streaming import daily
from noonarc.streaming.refresh import ScoreStore
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    LOW_RATE_SETTINGS,
    arrival_time,
    make_arrow_table,
    make_samples,
    make_diffuse_rows,
    append_tables,
    union_tables,
    make_edge_case_fleet,
    make_low_rate_days,
)


def delete_last_commits(root_dir) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in root_dir.rglob("checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def inject_failure_before_commit(patch: pytest.MonkeyPatch, table: str) -> None:
    """Make writes to the given table fail just before the commit marker is created."""
    create_marker = keyed_table.create_marker

    def create_marker_or_fail(spark, location: str) -> None:
        if f"/{table}/" in location:
            raise OSError("Crash made up for the test")
        create_marker(spark, location)

    patch.setattr(keyed_table, "create_marker", create_marker_or_fail)


def make_invalidating_sample(site_id: int, day_no: int) -> dict:
    """Build a late-arriving NaN ratio sample that makes the given day incomplete."""
    return {
        "ratio_samples": [
            (site_id, 3, day_no, 0.5, nan, 0.01, arrival_time(day_no + 9))
        ]
    }


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_line_ingest,
        streams.stream_distinct_samples,
        streams.stream_ratio_daily,
        streams.stream_settled_ratio_days,
        streams.stream_silent_instruments,
        streams.stream_cosine_fit,
        streams.stream_sky_day_closing,
        streams.stream_sky_windows,
        streams.stream_diffuse_sky_match,
    ],
)
def test_out_of_order_batches_with_replay_match_reference_sql(spark, tmp_path, job):
    rng = np.random.default_rng(0)
    early_tables = {}
    late_tables = {}
    for name, rows in make_edge_case_fleet().items():
        is_early = rng.random(len(rows)) < (0.01 if name == "sky_samples" else 0.5)
        early_tables[name], late_tables[name] = list(compress(rows, is_early)), list(
            compress(rows, ~is_early)
        )

    job(
        spark,
        append_tables(tmp_path / "data", early_tables),
        output_dir=f"{tmp_path}/out",
    )
    delete_last_commits(tmp_path / "out")
    result = job(
        spark,
        append_tables(tmp_path / "data", late_tables),
        output_dir=f"{tmp_path}/out",
    )
    assert_same_rows(result, run_sql(job.__name__, f"{tmp_path}/data"))


def test_diffuse_sky_join_updates_when_only_one_side_has_new_rows(spark, tmp_path):
    steps = [
        (
            {"diffuse_samples": make_diffuse_rows([0.4, 0.5, 0.5, 0.6], [1.0] * 4)},
            (0, 0, 4),
        ),
        ({"sky_samples": [(1, 1, 0.501, 0.2, arrival_time(1))]}, (2, 0, 2)),
        (
            {
                "sky_samples": [
                    (1, 1, 0.502, 1.0, arrival_time(1)),
                    (1, 1, 0.7, 0.2, arrival_time(1)),
                ]
            },
            (0, 2, 2),
        ),
        ({"diffuse_samples": make_diffuse_rows([0.7], [1.0])}, (1, 2, 2)),
    ]
    for tables, expected_counts in steps:
        data_dir = append_tables(tmp_path / "data", tables)
        matches = streams.stream_diffuse_sky_match(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        assert_same_rows(matches, [(1, 1, 1, *expected_counts)])


def test_backlog_is_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    diffuse = stream_table(spark, odd_dir, "diffuse_samples", files_per_batch=1)
    assert_same_rows(
        daily.track_curves(diffuse, str(tmp_path)).catch_up(),
        run_sql("daily_cosine_fit", odd_dir),
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3


def test_late_sky_samples_are_routed_to_late_table(spark, tmp_path):
    on_time_row = (1, 5, 0.5, 0.2, arrival_time(7, 23.999))
    late_row = (1, 5, 0.6, 0.3, arrival_time(8, 0))
    data_dir = append_tables(
        tmp_path / "data",
        {
            "sky_samples": [
                on_time_row,
                late_row,
                late_row,
                (1, 5, 0.6, 1.0, arrival_time(9)),
            ]
        },
    )
    days = streams.stream_sky_day_closing(spark, data_dir, output_dir=f"{tmp_path}/out")
    assert_same_rows(days, [(1, 5, 1, 2, None, None)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/late/table"), [late_row, late_row]
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = append_tables(tmp_path / "data", make_low_rate_days(1, [5]))
    job = daily.track_ratio_days(
        stream_table(spark, data_dir, "ratio_samples"), f"{tmp_path}/out"
    )
    (query,) = job.start("1 second")
    try:
        query.processAllAvailable()
        initial_count = job.result().first().n
        make_samples(spark, make_low_rate_days(1, [5])).ratio.write.mode(
            "append"
        ).parquet(f"{data_dir}/ratio_samples.parquet")
        query.processAllAvailable()
        assert {row.n for row in job.result().collect()} == {2 * initial_count}
    finally:
        query.stop()


def test_score_store_matches_full_recompute_after_each_batch(
    spark, tmp_path, monkeypatch
):
    batches = [
        union_tables(
            make_low_rate_days(1, [20, 30, 40, 61]),
            make_low_rate_days(2, [20, 30]),
            make_low_rate_days(3, [20, 30, 31]),
        ),
        union_tables(
            make_low_rate_days(1, [61, 62], {1: 0.8}),
            make_low_rate_days(2, [50]),
            make_invalidating_sample(1, 20),
        ),
        union_tables(
            make_low_rate_days(1, [40], {2: 1.1}), make_invalidating_sample(3, 31)
        ),
    ]
    for batch_id, batch in enumerate(batches):
        store = ScoreStore(spark, str(tmp_path), LOW_RATE_SETTINGS)
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(OSError):
                inject_failure_before_commit(patch, "models")
                store.add_batch(batch_id, make_samples(spark, batch))
        for _ in range(2):
            store.add_batch(batch_id, make_samples(spark, batch))

        expected_features = daily_features(
            make_samples(spark, union_tables(*batches[: batch_id + 1])),
            LOW_RATE_SETTINGS,
        ).checkpoint()
        baselines = train_site_baselines(expected_features, LOW_RATE_SETTINGS)
        assert_same_rows(store.features(), expected_features)
        assert_same_rows(store.models(), site_models(baselines))
        assert_same_rows(store.scores().drop("last_received"), site_scores(baselines))

    rewritten_keys = spark.read.parquet(f"{tmp_path}/days/*0002-*").select(
        "site_id", "day_no"
    )
    assert_same_rows(rewritten_keys, [(1, 40), (3, 31)])
    assert_same_rows(
        store.scores().select("site_id", "day_no"), [(1, 61), (1, 62), (2, 20)]
    )


def test_refresh_rejects_modified_or_deleted_source_files(spark, tmp_path):
    data_dir = append_tables(tmp_path / "da ta", make_low_rate_days(1, [5]))
    store = ScoreStore(spark, f"{tmp_path}/out")
    store.catch_up(data_dir)
    Path(data_dir, "ratio_samples.parquet/0.parquet").unlink()
    with pytest.raises(ValueError, match="ratio_samples.parquet/0.parquet"):
        store.catch_up(data_dir)
    store.catch_up(data_dir, allow_expired=True)
    pq.write_table(
        make_arrow_table("sky_samples", []), f"{data_dir}/sky_samples.parquet/0.parquet"
    )
    with pytest.raises(ValueError, match="sky_samples.parquet/0.parquet"):
        store.catch_up(data_dir, allow_expired=True)


def test_output_dir_cannot_be_reused_with_different_settings_or_job(spark, tmp_path):
    data_dir = append_tables(tmp_path / "data", {})
    output_dir = f"{tmp_path}/out"
    streams.stream_ratio_daily(spark, data_dir, output_dir=output_dir)
    with pytest.raises(ValueError, match="other parameters"):
        streams.stream_ratio_daily(
            spark, data_dir, output_dir=output_dir, settings=LOW_RATE_SETTINGS
        )
    with pytest.raises(ValueError, match="another job"):
        streams.stream_cosine_fit(spark, data_dir, output_dir=output_dir)
