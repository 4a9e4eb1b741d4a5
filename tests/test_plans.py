"""Test physical plan properties that affect query scalability."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from roadlake.analytics.tracks import points
from roadlake.analytics.trips import with_trips
from roadlake.analytics.weather import heavy_rain
from roadlake.feeds import GPS, VEHICLE, WEATHER
from roadlake.operators import journeys
from roadlake.operators.correlation import correlate
from roadlake.operators.decoding import ingest
from roadlake.plans.registry import discover_queries
from roadlake.sources.datasets import read_table
from roadlake.sources.scratch import materialize
from roadlake.sources.topics import open_retained_log
from tests.builders import collect_row_counts
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: get_physical_plan(discover_queries()[name](session, data_dir))


@pytest.mark.parametrize(
    "name", ["schema_conform", "json_encode", "location_parse", "reading_range_audit"]
)
def test_row_level_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "feed_completeness",
        "topic_lake_reconcile",
        "weather_driving_impact",
        "trip_sessions",
        "position_jumps",
    ],
)
def test_cross_feed_and_adjacent_row_queries_avoid_joins(plan_of, name):
    assert "Join" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("trip_sessions", "make"),
        ("offset_gap_audit", "msg_value"),
        ("approx_heavy_senders", "msg_value"),
        ("snapshot_link_audit", "primary_image"),
        ("frozen_camera_runs", "secondary_image"),
        ("incident_hotspots", "description"),
        ("route_deviation", "description"),
    ],
)
def test_unused_wide_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    ["event_clock", "weather_asof_enrich", "congestion_grid", "feed_correlate_left"],
)
def test_plan_has_no_broadcast_or_single_partition_exchange(plan_of, name):
    assert not re.search("Broadcast|SinglePartition", plan_of(name))


@pytest.mark.parametrize(
    "name", ["event_clock", "ingest_delay_profile", "position_jumps"]
)
def test_rows_and_slice_aggregates_reuse_exchange(spark, data_dir, name):
    result_df = discover_queries()[name](spark, data_dir)
    result_df.toArrow()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_trip_numbering_reuses_exchange(spark, data_dir):
    result_df = with_trips(points(read_table(spark, data_dir, VEHICLE.table)))
    result_df.toArrow()
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("feed_correlate", 5), ("feed_correlate_left", 6)]
)
def test_deduplication_and_join_share_one_shuffle_per_feed(plan_of, name, shuffles):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    ("how", "distinct"), [("inner", False), ("left", False), ("left", True)]
)
def test_skewed_join_keys_are_split_without_aqe(spark, how, distinct):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")

    def make_feed_df(seconds_expr: str):
        return session.range(20_000).selectExpr(
            "'unit' device_id", f"timestamp_seconds({seconds_expr}) timestamp", "id"
        )

    # Skew the join key: half of the vehicle rows fall on the last tick and half of the GPS rows on the first.
    vehicle_df = make_feed_df("least(id, 10000)")
    gps_df = make_feed_df("greatest(id - 9999, 0)")
    weather_df = make_feed_df("id").filter("id != 5")
    joined_df = correlate(
        {VEHICLE: vehicle_df, GPS: gps_df.union(gps_df), WEATHER: weather_df},
        how,
        distinct,
        rows_per_part=500,
    )
    actual = collect_row_counts(
        joined_df.withColumn("task", spark_partition_id()),
        "vehicle_id",
        "gps_id",
        "weather_id",
        "task",
    )
    expected = [(0, n, 0) for n in range(10_000)] + [
        (n, 19_999, 10_000) for n in range(10_000, 20_000)
    ]
    expected += [
        (n, n + 9999, None if n == 5 else n)
        for n in range(1, 10_000)
        if n != 5 or how == "left"
    ]
    assert Counter(row[:3] for row in actual.elements()) == Counter(
        expected * (1 if distinct else 2)
    )
    assert (
        max(Counter(row[3] for row in actual.elements()).values()) < actual.total() / 6
    )


def test_ticks_are_scanned_once_for_arrivals_and_once_in_full(
    spark, data_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        journeys,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    plans.append(
        get_physical_plan(discover_queries()["journey_until_arrival"](spark, data_dir))
    )
    assert [plan.count("ticks.parquet") for plan in plans] == [1, 1]
    assert "description" not in plans[0]


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "EqualTo(topic,weather_topic)" in plan_of("conform_weather")
    assert "LessThanOrEqual(speed,250.0)" in plan_of("stop_detection")
    rain_df = heavy_rain(read_table(spark, data_dir, "weather_data"))
    assert "GreaterThanOrEqual(precipitation_mm,5.0)" in get_physical_plan(rain_df)


def test_filter_on_decoded_field_does_not_reparse_json(spark, data_dir):
    decoded_df = ingest(open_retained_log(data_dir).read(spark, VEHICLE.topic), VEHICLE)
    assert (
        get_physical_plan(decoded_df.filter("speed > 1 AND id IS NOT NULL")).count(
            "from_json(StructField(id,"
        )
        == 1
    )
