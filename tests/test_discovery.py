"""Test detection of known roads, routes and sensor faults in synthetic data."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from roadlake.analytics.common_routes import common_routes, trip_routes
from roadlake.analytics.road_network import road_segments
from roadlake.analytics.sensors import NOISE_FLOORS, fault_scores
from roadlake.functions.geo import AXES
from tests.builders import (
    at,
    collect_row_counts,
    make_df,
    great_circle_km,
    records,
    make_tracks_df,
    collect_tuples,
)

WEST = (1.0017, 1.0017)
JUNCTION = (1.0117, 1.0617)
EAST = (1.0017, 1.1217)
NORTH = (1.0817, 1.0717)
ROUTE_WAYPOINTS = {
    "east": (WEST, JUNCTION, EAST),
    "back": (EAST, JUNCTION, WEST),
    "north": (WEST, JUNCTION, NORTH),
}


def simulate_gps_track(device_id, waypoints, rng):
    """Generate GPS fixes 30 seconds and about 300 metres apart, with roughly ten metres of noise."""
    positions = [
        tuple(a + (b - a) * step / 24 + rng.gauss(0, 1e-4) for a, b in zip(start, end))
        for start, end in pairwise(waypoints)
        for step in range(25)
    ]
    return [
        (device_id, at(30 * tick), *position) for tick, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def vehicle(spark):
    """Build tracks for three routes with eight devices each, one off-road device, and some faulty fixes."""
    rng = random.Random(1)
    fixes = [
        fix
        for name, waypoints in ROUTE_WAYPOINTS.items()
        for n in range(8)
        for fix in simulate_gps_track(f"{name}-{n}", waypoints, rng)
    ]
    fixes += simulate_gps_track("stray-0", (EAST, NORTH), rng)
    faulty_fixes = [
        ("east-0", at(100), 0.0, 0.0),
        ("lone-0", at(0), 1.0, 1.0),
        (None, at(0), 1, 1),
        ("east-1", None, 99, 1),
    ]
    return make_tracks_df(spark, fixes + fixes[::9] + faulty_fixes)


def test_detects_three_roads_meeting_at_junction(vehicle):
    segments = records(road_segments(vehicle))
    assert len(segments) == 3
    for segment in segments:
        endpoints_by_degree = {
            segment[f"{end}_roads"]: [segment[f"{end}_{axis}"] for axis in AXES]
            for end in ("from", "to")
        }
        assert great_circle_km(endpoints_by_degree[3], JUNCTION) < 0.5
        assert (
            min(
                great_circle_km(endpoints_by_degree[1], waypoint)
                for waypoint in (WEST, EAST, NORTH)
            )
            < 0.5
        )
        assert segment["length_km"] == pytest.approx(
            great_circle_km(endpoints_by_degree[1], endpoints_by_degree[3]), rel=0.05
        )
        assert segment["centre_line"].startswith("LINESTRING (")


def test_detects_busy_road_and_low_traffic_road_crossing_antimeridian(spark):
    rng = random.Random(3)
    busy_fixes = [
        fix
        for n in range(100)
        for fix in simulate_gps_track(f"busy-{n}", (WEST, EAST), rng)
    ]
    quiet_fixes = [
        fix
        for n in range(5)
        for fix in simulate_gps_track(
            f"quiet-{n}", ((-16.8017, 179.97), (-16.8017, 180.03)), rng
        )
    ]
    quiet_fixes = [
        (*fix, (longitude + 180) % 360 - 180) for *fix, longitude in quiet_fixes
    ]
    lengths = sorted(
        length
        for (length,) in collect_tuples(
            road_segments(make_tracks_df(spark, busy_fixes + quiet_fixes)), "length_km"
        )
    )
    assert lengths == pytest.approx([6.4, 13.3], abs=0.6)


def test_groups_trips_by_path_and_direction(vehicle):
    trips = records(trip_routes(vehicle, min_trips=1))
    assignments = {
        (trip["device_id"].split("-")[0], trip["route_id"]) for trip in trips
    }
    assert sorted(name for name, _ in assignments) == sorted(
        [*ROUTE_WAYPOINTS, "lone", "stray"]
    )
    assert (
        len({route_id for _, route_id in assignments}) == 5
        and ("lone", None) in assignments
    )


def test_common_routes_use_representative_trip_track(vehicle):
    routes = {
        route["typical_device_id"].split("-")[0]: route
        for route in records(common_routes(vehicle))
    }
    assert {name: route["trips"] for name, route in routes.items()} == dict.fromkeys(
        ROUTE_WAYPOINTS, 8
    )
    assert collect_row_counts(trip_routes(vehicle), "route_id") == {(None,): 2} | {
        (route["route_id"],): 8 for route in routes.values()
    }
    for name, route in routes.items():
        vertices = (
            route["track"].removeprefix("LINESTRING (").removesuffix(")").split(", ")
        )
        line = [tuple(map(float, reversed(vertex.split()))) for vertex in vertices]
        assert (
            great_circle_km(line[0], ROUTE_WAYPOINTS[name][0]) < 0.1
            and great_circle_km(line[-1], ROUTE_WAYPOINTS[name][-1]) < 0.1
        )
        assert sum(great_circle_km(*leg) for leg in pairwise(line)) == pytest.approx(
            route["mean_km"], rel=0.05
        )


def test_flags_only_sensors_with_injected_faults(spark):
    rng = random.Random(2)
    weather_rows = []
    vehicle_rows = []
    gps_rows = []
    for device_id in (
        "hot",
        "beside hot",
        "fading",
        "in mph",
        *(f"sound-{n}" for n in range(17)),
    ):
        longitude = 1.51 if "hot" in device_id else 1.01
        for hour in range(0, 96, 4):
            for tick in range(5):
                timestamp = at(3600 * hour + 60 * tick)
                location = f"[{1.01 + tick * 0.009},{longitude}]"
                temperature = (
                    25
                    + 5 * math.sin(hour / 4)
                    + rng.gauss(0, 0.3)
                    + (6 if device_id == "hot" else 0)
                )
                humidity = (
                    60
                    + rng.gauss(0, 1)
                    + ((48 - hour) / 2 if device_id == "fading" else 0)
                )
                weather_rows.append(
                    (
                        device_id,
                        timestamp,
                        location,
                        rng.choice([temperature] * 20 + [-127]),
                        humidity,
                        0,
                        None,
                        50,
                    )
                )
                vehicle_rows.append(
                    (
                        device_id,
                        timestamp,
                        location,
                        rng.choice([rng.gauss(60, 1)] * 20 + [math.nan]),
                    )
                )
                gps_rows.append(
                    (
                        device_id,
                        timestamp,
                        rng.gauss(60, 1) / (1.609 if device_id == "in mph" else 1),
                    )
                )
    tick = "device_id string, timestamp timestamp"
    measure_fields = [f"{name} float" for name in list(NOISE_FLOORS)[:5]]
    scores_df = fault_scores(
        make_df(
            spark, ", ".join([tick, "location string", *measure_fields]), weather_rows
        ),
        make_df(spark, f"{tick}, location string, speed float", vehicle_rows),
        make_df(spark, f"{tick}, speed float", gps_rows),
    )
    statuses = set(collect_tuples(scores_df, "device_id", "sensor", "status"))
    assert {row for row in statuses if row[2] in ("biased", "drifting")} == {
        ("hot", "temperature_celsius", "biased"),
        ("fading", "humidity_percent", "drifting"),
        ("in mph", "gps_speed", "biased"),
    }
    assert {sensor for _, sensor, status in statuses if status == "unknown"} == {
        "wind_speed_kph"
    }
