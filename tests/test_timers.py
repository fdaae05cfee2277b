"""Test stateful streams with timers: instrument outage alarms, and day finalization with state eviction."""

from datetime import timedelta

import pytest

from noonarc.plans import streams
from noonarc.sources.tables import stream_table
from noonarc.streaming.settling import finalize_ratio_days
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import arrival_time, append_tables
from tests.test_streaming import delete_last_commits

QUIET, BUSY = 2**62 + 1, 2


def test_outage_raises_single_alarm_that_later_arrivals_close_update_and_retract(
    spark, tmp_path
):
    def to_timestamp(hours: float | None):
        """Convert hours to a timestamp. DST ends the next day in the session time zone, which must not affect results."""
        return None if hours is None else arrival_time(95, hours)

    def ingest_and_assert_alarms(
        arrivals_by_site: dict[int, list], expected: list[tuple]
    ) -> None:
        rows = [
            (site_id, None, None, None, time)
            for site_id, times in arrivals_by_site.items()
            for time in times
        ]
        data_dir = append_tables(tmp_path / "data", {"sky_samples": rows})
        alarms = streams.stream_silent_instruments(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        assert_same_rows(
            alarms,
            [
                (QUIET, to_timestamp(start), to_timestamp(end), hours)
                for start, end, hours in expected
            ],
            1e-12,
        )
        delete_last_commits(tmp_path)

    ingest_and_assert_alarms(
        {QUIET: [to_timestamp(0)], BUSY: [to_timestamp(0), to_timestamp(23)]}, []
    )
    ingest_and_assert_alarms({BUSY: [to_timestamp(24)]}, [])
    ingest_and_assert_alarms(
        {BUSY: [to_timestamp(24) + timedelta(microseconds=1)]},
        [(0, None, 24 + 1 / 3.6e9)],
    )
    ingest_and_assert_alarms({BUSY: [to_timestamp(40)]}, [(0, None, 40.0)])
    stored_df = spark.read.parquet(f"{tmp_path}/out/table/0*")
    assert stored_df.where("status = 'open'").count() == 1

    ingest_and_assert_alarms({QUIET: [to_timestamp(60)]}, [(0, 60, 60.0)])
    ingest_and_assert_alarms(
        {QUIET: [to_timestamp(25), to_timestamp(-30)]},
        [(-30, 0, 30.0), (0, 25, 25.0), (25, 60, 35.0)],
    )
    ingest_and_assert_alarms(
        {QUIET: [to_timestamp(1), to_timestamp(30), to_timestamp(-6)]}, [(30, 60, 30.0)]
    )


def test_state_is_bounded_and_every_sample_is_counted_in_output_or_state(
    spark, tmp_path
):
    def make_ratio_rows(day_no: int, received_day: int) -> list[tuple]:
        return [
            (
                QUIET,
                1 + i % 2,
                day_no,
                0.5,
                2 + i * received_day / 9,
                0.0,
                arrival_time(received_day),
            )
            for i in range(6)
        ]

    data_dir = append_tables(tmp_path / "data", {})
    output_dir = f"{tmp_path}/out"
    n_sent = 0
    for first_day in (1, 11, 21):
        current_day = first_day + 9
        rows = [
            row
            for day_no in range(first_day, current_day + 1)
            for row in make_ratio_rows(day_no, day_no)
        ]
        # Add late rows within and after the grace period, rows from a delayed file, and future-dated rows from clock skew.
        rows += (
            make_ratio_rows(first_day - 1, first_day)
            + make_ratio_rows(1, current_day)
            + make_ratio_rows(2, 3)
            + make_ratio_rows(10**12 + current_day, current_day)
        )
        append_tables(tmp_path / "data", {"ratio_samples": rows})
        finalized_days = streams.stream_settled_ratio_days(
            spark, data_dir, output_dir=output_dir
        )
        n_sent = n_sent + len(rows)

        state = spark.read.format("statestore").load(f"{output_dir}/checkpoint")
        open_days = dict(
            state.select("key.day_no", "value.groupState.counts").collect()
        )
        assert open_days == dict.fromkeys(
            range(current_day - 2, current_day + 1), [3, 3]
        )
        assert (
            finalized_days.selectExpr("sum(n_on_time + n_late + n_early)").first()[0]
            == n_sent - 3 * 6
        )
        assert_same_rows(finalized_days, run_sql("stream_settled_ratio_days", data_dir))


def test_rejects_zero_timeout_and_negative_grace_period(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="positive length"):
        streams.stream_silent_instruments(
            spark, odd_dir, max_silent_hours=0, output_dir=str(tmp_path)
        )
    with pytest.raises(ValueError, match="-1 days"):
        finalize_ratio_days(
            stream_table(spark, odd_dir, "ratio_samples"), str(tmp_path), -1
        )


def test_state_groups_per_day_are_bounded_regardless_of_site_count(spark, tmp_path):
    for day_no in (1, 1, 9):
        rows = [
            (site_id, 1, day_no, 0.5, site_id + i / 4, 0.0, arrival_time(day_no))
            for site_id in range(400)
            for i in range(2)
        ]
        data_dir = append_tables(tmp_path / "data", {"ratio_samples": rows})
        finalized_days = streams.stream_settled_ratio_days(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        assert (
            1
            < spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint").count()
            <= 32
        )
    assert_same_rows(finalized_days, run_sql("stream_settled_ratio_days", data_dir))
