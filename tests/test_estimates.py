"""Test that approximate results match exact results within the documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from itertools import pairwise

import pytest

from roadlake.analytics import sketches
from roadlake.analytics.tracks import points
from roadlake.analytics.trips import simplify_trips, with_trips
from roadlake.plans.movement.queries import track_simplify
from roadlake.plans.topics.queries import approx_heavy_senders
from roadlake.plans.traffic.queries import (
    approx_devices_per_area,
    approx_speed_quantiles,
)
from roadlake.sources.datasets import read_table
from tests.builders import at, collect_row_counts, make_tracks_df, collect_tuples
from tests.odd_tables import write_edge_case_tables

TOLERANCE = 0.0005


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    return str(
        write_edge_case_tables(samples / "sf0.01", tmp_path_factory.mktemp("odd"))
    )


def test_daily_and_weekly_device_counts_are_within_tolerance(spark, data_dir):
    devices_by_cell_day = defaultdict(set)
    for device_id, timestamp, latitude, longitude in collect_tuples(
        points(read_table(spark, data_dir, "vehicle_data"))
    ):
        devices_by_cell_day[
            math.floor(latitude * 10),
            math.floor(longitude * 10),
            timestamp.astimezone(UTC).date(),
        ].add(device_id)
    actual = collect_tuples(approx_devices_per_area(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(devices_by_cell_day)
    for *cell, date, daily_count, weekly_count in actual:
        weekly_devices = set().union(
            *(
                devices_by_cell_day.get((*cell, date - timedelta(days_ago)), ())
                for days_ago in range(7)
            )
        )
        assert (daily_count, weekly_count) == pytest.approx(
            (len(devices_by_cell_day[(*cell, date)]), len(weekly_devices)),
            rel=0.05,
            abs=2,
        )


def test_device_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    vehicle_df = spark.range(150_000).selectExpr(
        "string(id % 90000) AS device_id",
        "timestamp_seconds(id DIV 50000 * 86400) AS timestamp",
        "'[1,1]' AS location",
    )
    daily_df = sketches.daily_device_sketches(vehicle_df)
    assert all(len(sketch) < 20_000 for (sketch,) in collect_tuples(daily_df, "sketch"))
    weekly_counts = sorted(
        count
        for (count,) in collect_tuples(
            sketches.devices_per_area(daily_df), "devices_week"
        )
    )
    assert weekly_counts == pytest.approx([50_000, 90_000, 90_000], rel=0.05)


def test_speed_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for vehicle_type, timestamp, speed in collect_tuples(
        read_table(spark, data_dir, "gps_data"), "vehicle_type", "timestamp", "speed"
    ):
        if timestamp and speed is not None and 0 <= speed <= 250:
            groups[
                (vehicle_type or "").strip(" ").lower() or "private",
                timestamp.astimezone(UTC).hour,
            ].append(speed)
    for vehicle_type, hour, count, *quantiles in collect_tuples(
        approx_speed_quantiles(spark, data_dir)
    ):
        speeds = sorted(groups.pop((vehicle_type, hour)))
        assert (
            count == len(speeds)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(speeds)
        )
        for probability, speed in zip((0.5, 0.85, 0.99), quantiles):
            rank_tolerance = 0.005 * count + 1
            assert (
                bisect_left(speeds, speed) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(speeds, speed) + rank_tolerance
            )
    assert not groups


def test_speed_quantiles_are_accurate_for_group_much_larger_than_sketch(spark):
    gps_df = spark.range(300_000).selectExpr(
        "elt(int(id % 3) + 1, ' Private', '', NULL) AS vehicle_type",
        "timestamp_seconds(id % 3600) AS timestamp",
        "float(if(id < 250000, id * 7919 % 250000 / 1000, 655.35)) AS speed",
    )
    [(vehicle_type, hour, count, *quantiles)] = collect_tuples(
        sketches.speed_quantiles(gps_df)
    )
    assert (vehicle_type, hour, count) == ("private", 0, 250_000)
    assert quantiles == pytest.approx([125, 212.5, 247.5], abs=0.005 * 250)


def assert_heavy_hitters(result_df, messages_df):
    exact_counts = collect_row_counts(
        messages_df.filter("sender IS NOT NULL"), "topic", "sender"
    )
    topic_totals = Counter()
    for (topic, _), count in exact_counts.items():
        topic_totals[topic] += count
    reported = {
        (topic, sender): metrics
        for topic, sender, *metrics in collect_tuples(result_df)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * topic_totals[key[0]]
    } <= reported.keys()
    for key, (estimate, total) in reported.items():
        assert (
            total == topic_totals[key[0]]
            and exact_counts[key] >= 0.01 * total
            and abs(estimate - exact_counts[key]) <= 0.01 * total
        )


def test_detects_heavy_senders_in_sample_data(spark, data_dir):
    assert_heavy_hitters(
        approx_heavy_senders(spark, data_dir),
        read_table(spark, data_dir, "topic_messages"),
    )


def test_detects_heavy_senders_when_cardinality_far_exceeds_counters(spark):
    sender_expr = "CASE WHEN id % 1000 < 20 THEN 'just in' WHEN id % 1000 < 29 THEN 'just out' WHEN id % 3 = 0 THEN 'hot'"
    messages_df = spark.range(100_000).selectExpr(
        "'a' AS topic", f"{sender_expr} ELSE string(id) END AS sender"
    )
    assert_heavy_hitters(sketches.heavy_hitters(messages_df), messages_df)


def distance_to_segment(point, start, end):
    point, start, end = (complex(*fix[2:]) for fix in (point, start, end))
    fraction = (
        0 if start == end else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_size(line):
    if len(line) < 3:
        return len(line)
    max_distance, split = max(
        (distance_to_segment(line[index], line[0], line[-1]), index)
        for index in range(1, len(line) - 1)
    )
    return (
        2
        if max_distance <= TOLERANCE
        else douglas_peucker_size(line[: split + 1])
        + douglas_peucker_size(line[split:])
        - 1
    )


def split_trips(track):
    trips = []
    for previous, point in pairwise([None, *sorted(track)]):
        if (
            not previous
            or previous[0] != point[0]
            or point[1] - previous[1] > timedelta(minutes=10)
        ):
            trips.append([])
        trips[-1].append(point)
    return trips


def assert_shape_preserved(trips, simplified_points):
    for trip in trips:
        indices = [
            index for index, point in enumerate(trip) if point in simplified_points
        ]
        assert indices[0] == 0 and indices[-1] == len(trip) - 1
        for start, end in pairwise(indices):
            assert all(
                distance_to_segment(point, trip[start], trip[end]) <= TOLERANCE
                for point in trip[start:end]
            )


def test_simplification_preserves_shape_and_matches_douglas_peucker_size(
    spark, data_dir
):
    track = collect_row_counts(points(read_table(spark, data_dir, "vehicle_data")))
    trips = split_trips(track)
    simplified_points = collect_row_counts(track_simplify(spark, data_dir))
    assert simplified_points <= track
    assert_shape_preserved(trips, simplified_points)
    assert len(simplified_points) == sum(map(douglas_peucker_size, trips))


def test_chunked_simplification_preserves_shape(spark):
    winding_trip = [
        ("shared id", at(n), math.sin(n / 20) / 100, n / 1000) for n in range(1000)
    ]
    simplified_df = simplify_trips(
        with_trips(points(make_tracks_df(spark, winding_trip))),
        TOLERANCE,
        piece_size=300,
    )
    simplified_points = collect_row_counts(
        simplified_df, "device_id", "timestamp", "latitude", "longitude"
    )
    assert_shape_preserved([winding_trip], simplified_points)
    assert len(simplified_points) == douglas_peucker_size(winding_trip)


def test_long_straight_trip_simplifies_to_endpoints(spark):
    columns = (
        "'unit' device_id",
        "1 trip_no",
        "id place",
        "id / 1e5 latitude",
        "id / 2e5 longitude",
    )
    simplified_df = simplify_trips(spark.range(120_000).selectExpr(*columns), TOLERANCE)
    assert sorted(collect_tuples(simplified_df, "place")) == [(0,), (119_999,)]
