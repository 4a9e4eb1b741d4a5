"""Test that order-dependent jobs match single-batch results when one partition lags by two hours."""

from __future__ import annotations

from dataclasses import replace

import pytest

from roadlake.feeds import GPS, VEHICLE, WEATHER
from roadlake.sources.lake import Lake
from roadlake.streaming import speeding, windows
from roadlake.streaming.landing import land_validated
from roadlake.streaming.lateness import land_on_time_feed
from roadlake.streaming.live import LiveSettings
from tests.builders import (
    TopicLog,
    at,
    delete_last_commit,
    message,
    record,
    collect_tuples,
)
from tests.parallel import submit_for_selected_tests


def make_partition_messages(partition, *readings):
    """Build an on-time message per feed for each (id, seconds, value), using the value as speed and air quality."""
    return [
        message(
            feed.topic,
            record(
                record_id,
                seconds,
                location=[1, 1],
                speed=value,
                air_quality_index=value,
            ),
            seconds,
            partition,
        )
        for record_id, seconds, value in readings
        for feed in (VEHICLE, GPS, WEATHER)
    ]


def live(job, **options):
    return lambda broker, lake, drain: job(
        broker, lake, LiveSettings(drain=drain), **options
    )


# The lagging partition has the earlier duplicate of `twice` and a low-speed record that interrupts the speeding run.
LEADING_MESSAGES = make_partition_messages(
    0,
    ("a", 10, 150),
    ("b", 30, 150),
    ("c", 40, 150),
    ("twice", 50, 200),
    ("z", 7200, 30),
)
LAGGING_MESSAGES = make_partition_messages(1, ("slow", 20, 50), ("twice", 45, 100))
EXPECTED_DEDUPLICATED_ROWS = [
    ("a", 150),
    ("b", 150),
    ("c", 150),
    ("slow", 50),
    ("twice", 100),
    ("z", 30),
]
JOBS = {
    "validated": (
        lambda broker, lake, drain: land_validated(broker, lake, [GPS], drain=drain)[
            GPS
        ],
        ("id", "speed"),
        EXPECTED_DEDUPLICATED_ROWS,
    ),
    "in_time": (
        lambda broker, lake, drain: land_on_time_feed(broker, lake, GPS, drain=drain),
        ("id", "speed"),
        EXPECTED_DEDUPLICATED_ROWS,
    ),
    "ticks": (
        live(windows.correlated_ticks),
        ("vehicle_id", "gps_speed"),
        EXPECTED_DEDUPLICATED_ROWS,
    ),
    "ticks in parts": (
        live(windows.correlated_ticks, parts=3),
        ("vehicle_id", "gps_speed"),
        EXPECTED_DEDUPLICATED_ROWS,
    ),
    "windows": (
        live(windows.speed_windows),
        ("window_start", "records", "mean_speed"),
        [(at(0), 5, 120), (at(7200), 1, 30)],
    ),
    "air": (
        live(windows.air_quality_alerts),
        ("window_start", "records", "mean_aqi"),
        [(at(-1200), 5, 120), (at(-600), 5, 120), (at(0), 5, 120)],
    ),
    "sessions": (
        live(windows.driving_sessions),
        ("ended_at", "records"),
        [(at(45), 5), (at(7200), 1)],
    ),
    "speeding": (
        live(speeding.speeding_alerts),
        ("first_id", "ended_at", "records"),
        [("b", at(45), 3)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("lagging")

    def run_with_restart(name):
        log = TopicLog(base_dir / f"{name}-topics")
        lake = Lake(spark.newSession(), str(base_dir / name))
        job = JOBS[name][0]
        broker = replace(log.broker, partitions=2)
        log.send(*LEADING_MESSAGES)
        assert job(broker, lake, False).isEmpty()
        log.send(*LAGGING_MESSAGES)
        return job(broker, lake, True)

    yield from submit_for_selected_tests(request, run_with_restart)


@pytest.mark.parametrize("name", JOBS)
def test_handles_lagging_partition_arriving_after_restart(name, results):
    _, columns, expected = JOBS[name]
    assert sorted(collect_tuples(results[name].result(), *columns)) == expected


def test_in_order_source_waits_only_for_partitions_with_backlog(log, lake):
    log.send(*LEADING_MESSAGES)
    log.send(*LAGGING_MESSAGES)
    landed_df = land_validated(replace(log.broker, in_order=True), lake, [GPS])[GPS]
    assert (
        sorted(collect_tuples(landed_df, "id", "speed")) == EXPECTED_DEDUPLICATED_ROWS
    )


def test_buffered_records_are_emitted_incrementally_and_exactly_once_despite_replay(
    log, lake
):
    def land_and_collect_ids(**options):
        return sorted(
            record_id
            for (record_id,) in collect_tuples(
                land_validated(log.broker, lake, [GPS], **options)[GPS], "id"
            )
        )

    log.send(*LEADING_MESSAGES, *LAGGING_MESSAGES[:3])
    assert land_and_collect_ids() == ["a", "slow"]
    delete_last_commit(lake.checkpoint("gps_data_intake"))
    log.send(*LAGGING_MESSAGES[3:])
    assert land_and_collect_ids() == ["a", "b", "c", "slow", "twice"]
    assert land_and_collect_ids(drain=True) == [
        record_id for record_id, _ in EXPECTED_DEDUPLICATED_ROWS
    ]
