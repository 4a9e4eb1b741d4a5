"""Small test cases with hand-computed expected results, covering both sides of every boundary."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from roadlake.analytics.incidents import episodes
from roadlake.analytics.sensors import heading_errors
from roadlake.analytics.topic_health import partition_stats, offset_gaps
from roadlake.analytics.tracks import resample
from roadlake.analytics.traffic import transit_times
from roadlake.analytics.trips import stops
from roadlake.operators.journeys import (
    accumulate_position,
    accumulate_time,
    filter_before_arrival,
)
from tests.builders import (
    MESSAGE_SCHEMA,
    at,
    make_df,
    message,
    make_tracks_df,
    collect_tuples,
)

TICK_SCHEMA = "device_id string, timestamp timestamp"
PLAN_SCHEMA = "journey_id long, origin_lat double, origin_lon double, dest_lat double, dest_lon double, planned_steps int"
MICRO = 0.000001


@pytest.fixture(scope="module")
def messages(spark):
    messages_by_position = {
        ("a", 0, 5): ("é", 30),
        ("a", 0, 6): (None, 10),
        ("a", 0, 8): ("abc", 20),
        ("a", 0, 200_001): ("", 25),
        ("a", 1, 7): ("x", 40),
        ("b", 0, 7): (None, 50),
    }
    rows = [
        message(topic, *payload_and_time, partition) | {"msg_offset": offset}
        for (topic, partition, offset), payload_and_time in messages_by_position.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, MESSAGE_SCHEMA))


def test_accumulate_time_adds_deduplicated_steps_to_start_time(spark):
    steps = [
        (1, 20_000, -10),
        (1, 1, 30),
        (1, 1, 30),
        (1, 2, None),
        (1, 4, 45),
        (1, 5, 0),
        (2, 1, 5),
        (3, 1, 5),
    ]
    journey_rows = [(1, "u", at(0)), (2, "v", None)]
    journeys_df = make_df(
        spark, "journey_id long, device_id string, start_time timestamp", journey_rows
    )
    timestamps_df = accumulate_time(
        make_df(spark, "journey_id long, step_no int, elapsed_s int", steps),
        journeys_df,
    )
    assert sorted(collect_tuples(timestamps_df)) == [
        *(
            (1, step, "u", at(seconds))
            for step, seconds in {1: 30, 2: 30, 4: 75, 5: 75, 20_000: 65}.items()
        ),
        (2, 1, "v", None),
        (3, 1, None, None),
    ]


def test_accumulate_position_applies_cumulative_deviations(spark):
    plans_df = make_df(
        spark,
        PLAN_SCHEMA,
        [(1, 10, 20, 12, 16, 2), (2, 0, 0, 50, 100, 0), (3, 5, 5, 9, None, 2)],
    )
    steps = [
        (1, 1, 0.5, 0),
        (1, 1, 0.5, 0),
        (1, 3, None, math.inf),
        (1, 4, math.nan, 0.25),
    ]
    steps += [(2, 1, 0, 0), (3, 1, 1, -1), (4, 1, 1, 1)]
    positions_df = accumulate_position(
        make_df(
            spark, "journey_id long, step_no int, d_lat double, d_lon double", steps
        ),
        plans_df,
    )
    assert sorted(collect_tuples(positions_df)) == [
        (1, 1, 11.5, 18),
        (1, 3, 12.5, 16),
        (1, 4, 13.5, 14.25),
        (2, 1, 0.5, 1),
        (3, 1, 6, 4),
        (4, 1, None, None),
    ]


def test_journey_ends_before_first_tick_reaching_destination_on_both_axes(spark):
    plans_df = make_df(
        spark, PLAN_SCHEMA, [(1, 0, 0, 1, -1), (2, 0, 5, 1, 5), (3, 0, 0, None, None)]
    )
    expected_rows = [
        (1, 1, at(0), 1, 0),
        (2, 1, at(1), 999, -1),
        (3, 1, at(2), None, -1),
        (4999, 1, at(3), 0.5, -2),
    ]
    expected_rows += [
        (20, 2, at(0), 0.9, 5),
        (30, 3, at(0), 9, -9),
        (40, 4, at(0), 9, -9),
        (50, None, at(0), 9, -9),
    ]
    dropped_rows = [
        (5000, 1, at(3), 1, -1),
        (5001, 1, at(3), 0, 0),
        (4, 1, at(4), 0, 0),
    ]
    dropped_rows += [(5, 1, None, 0, 0), (21, 2, at(1), 1, -70)]
    schema = "tick_id long, journey_id long, timestamp timestamp, latitude double, longitude double"
    assert sorted(
        collect_tuples(
            filter_before_arrival(
                make_df(spark, schema, dropped_rows + expected_rows * 2), plans_df
            )
        )
    ) == sorted(expected_rows)


def test_partition_stats_reports_bytes_and_offset_and_time_ranges(messages):
    assert sorted(collect_tuples(partition_stats(messages))) == [
        ("a", 0, 4, 5, 200_001, 5, at(10), at(30)),
        ("a", 1, 1, 7, 7, 1, at(40), at(40)),
        ("b", 0, 1, 7, 7, 0, at(50), at(50)),
    ]


def test_offset_gaps_are_reported_only_between_messages_in_same_partition(messages):
    assert sorted(collect_tuples(offset_gaps(messages))) == [
        ("a", 0, 7, 7, 1, at(10), at(20)),
        ("a", 0, 9, 200_000, 199_992, at(20), at(25)),
    ]


def test_stops_require_two_minutes_and_allow_gaps_up_to_ten_minutes(spark):
    readings_by_device = {
        "just long enough": [(0, 0), (60, -1), (61, math.nan), (120, 0.99)],
        "too short": [(0, 0), (120 - MICRO, 0)],
        "bridged": [(0, 0), (0, 0), (600, 0), (600.9, 0), (1200.9 + MICRO, 0)],
        "moved": [(0, 0), (100, 0), (100, 1), (200, 0)],
    }
    rows = [
        (device, at(seconds), speed)
        for device, readings in readings_by_device.items()
        for seconds, speed in readings
    ]
    assert sorted(
        collect_tuples(stops(make_df(spark, f"{TICK_SCHEMA}, speed float", rows)))
    ) == [
        ("bridged", at(0), at(600.9), 600, 3),
        ("just long enough", at(0), at(120), 120, 2),
    ]


def test_resample_interpolates_whole_minutes_excluding_last_point(spark):
    fixes = [
        ("u", at(0), 0, 0),
        ("u", at(120), 4, 8),
        ("u", at(120), 6, 8),
        ("u", at(150), 7, 8),
    ]
    fixes += [
        ("ten", at(0), 0, 0),
        ("ten", at(600), 10, 0),
        ("more", at(0), 0, 0),
        ("more", at(600 + MICRO), 1, 1),
    ]
    assert sorted(collect_tuples(resample(make_tracks_df(spark, fixes)))) == [
        *(("ten", at(60 * minute), pytest.approx(minute), 0) for minute in range(10)),
        ("u", at(0), 0, 0),
        ("u", at(60), 2, 4),
        ("u", at(120), 6, 8),
    ]


def test_heading_errors_flags_shortest_angular_difference_over_45_degrees(spark):
    # Each move is 111 metres due north, except one of 44 metres. One move also exceeds the maximum time gap.
    fixes = [
        (0, 0, "South"),
        (120, 10, " north-WEST "),
        (130, 20, "South"),
        (130, 20, "East"),
        (140, 30, "up"),
    ]
    fixes += [(150, 34, "South"), (270 + MICRO, 44, "South"), (280, 54, "North")]
    rows = [
        ("u", at(seconds), f"[{scaled_lat / 10_000},0]", direction)
        for seconds, scaled_lat, direction in fixes
    ]
    errors_df = heading_errors(
        make_df(spark, f"{TICK_SCHEMA}, location string, direction string", rows)
    )
    assert collect_tuples(errors_df) == [("u", 3, 1, pytest.approx((45 + 90 + 0) / 3))]


def test_transit_time_is_measured_between_starts_of_consecutive_camera_passes(spark):
    sightings_by_device = {
        "u": [(0, "A"), (0, "A"), (600, "A"), (1200, "B"), (1800 + MICRO, "C")],
        "v": [(0, "A"), (10.9, "B"), (20, "A"), (50, "B")],
        "w": [(0, "A"), (600 + MICRO, "A"), (701, "B"), (702, None)],
    }
    rows = [
        (device, at(seconds), camera)
        for device, sightings in sightings_by_device.items()
        for seconds, camera in sightings
    ]
    assert sorted(
        collect_tuples(
            transit_times(make_df(spark, f"{TICK_SCHEMA}, camera_id string", rows))
        )
    ) == [
        ("A", "B", 4, 3, 10, 30, 1200),
        ("B", "A", 1, 1, 9, 9, 9),
    ]


def test_episode_spans_first_active_report_to_next_resolved_report(spark):
    reports = [
        (0, "Resolved"),
        (10, " ACTIVE"),
        (10, "Active"),
        (20, "Active"),
        (30, "Pending"),
    ]
    reports += [(90_000.9, "Resolved"), (90_001, "Resolved")]
    reports += [(90_002, "Resolved"), (90_002, "Active"), (90_003, "Active")]
    rows = [
        *(("u", at(seconds), "Fire ", status) for seconds, status in reports),
        ("u", at(0), " ", "Active"),
    ]
    assert sorted(
        collect_tuples(
            episodes(make_df(spark, f"{TICK_SCHEMA}, type string, status string", rows))
        )
    ) == [
        ("u", "fire", at(10), at(90_000.9), 2, 89_990),
        ("u", "fire", at(90_002), at(90_002), 1, 0),
        ("u", "fire", at(90_003), None, 1, None),
    ]
