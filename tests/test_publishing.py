"""Test the producer's serialization round trips and image storage."""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit
from uuid import UUID

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.feeds import FEEDS, TICK_KEY, TRAFFIC, VEHICLE
from roadlake.jobs.publishing import ImageStore, publish_ticks, store_snapshots
from roadlake.operators.correlation import correlate
from roadlake.operators.decoding import conform
from roadlake.operators.encoding import encode
from roadlake.operators.fanout import fan_out, split_feeds
from roadlake.operators.frames import drop_null_rows
from roadlake.operators.locations import parse_location
from roadlake.operators.snapshots import PLACEHOLDER_IMAGE, bucket_url, parse_frame_id
from roadlake.plans.publishing.queries import lake_republish, ticks_to_lake
from roadlake.plans.steps.queries import json_encode
from roadlake.sources.datasets import read_feeds, read_plans, read_table
from roadlake.sources.topics import FolderBroker
from tests.builders import collect_row_counts, make_df, records, collect_tuples
from tests.odd_tables import write_edge_case_tables

MESSAGE_POSITION_COLUMNS = ("feed", "msg_partition", "msg_offset")
FRAME_SCHEMA = (
    "frame_id string, tick_id long, primary_image binary, secondary_image binary"
)
VEHICLE_SCHEMA = "id string, device_id string, timestamp timestamp, location string, speed float, make string, year int"
VEHICLE_ROW_STRATEGY = st.tuples(
    st.text(),
    st.none() | st.text(),
    st.none()
    | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)),
    st.none() | st.tuples(st.floats(-90, 90), st.floats(-180, 180)).map(json.dumps),
    st.none() | st.floats(width=32, allow_nan=False, allow_infinity=False),
    st.none() | st.text(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
)


@pytest.fixture
def store(lake):
    return ImageStore(f"{lake.root}/images", bucket_url("frames", "zone-1"), lake)


@pytest.fixture(scope="module")
def odd_dir(samples, tmp_path_factory):
    return str(
        write_edge_case_tables(samples / "sf0.001", tmp_path_factory.mktemp("odd"))
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(VEHICLE_ROW_STRATEGY, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    source_df = make_df(spark, VEHICLE_SCHEMA, rows)
    decoded_df = conform(encode(source_df, VEHICLE), VEHICLE).select(*source_df.columns)
    assert collect_tuples(
        parse_location(decoded_df).drop("location")
    ) == collect_tuples(parse_location(source_df).drop("location"))


def normalize_precision(fields):
    """Serialize a record to JSON with float fields rounded to float32, the precision stored in the lake."""
    normalized = {
        key: float(np.float32(value)) if isinstance(value, float) else value
        for key, value in fields.items()
    }
    return json.dumps(normalized, sort_keys=True)


def to_expected_payload(row):
    payload = {
        key: None if isinstance(value, float) and not math.isfinite(value) else value
        for key, value in row.items()
    }
    if payload["timestamp"]:
        payload["timestamp"] = (
            payload["timestamp"].astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")
        )
    if "location" in payload:
        coords = [payload.pop("latitude"), payload.pop("longitude")]
        payload["location"] = None if None in coords else coords
    return normalize_precision(payload)


@pytest.mark.parametrize(
    ("query", "feeds"), [(lake_republish, FEEDS), (json_encode, [VEHICLE])]
)
def test_landed_values_round_trip_through_python_json_parser(
    spark, odd_dir, query, feeds
):
    expected = Counter(
        (feed.topic, row["id"], to_expected_payload(row))
        for feed, df in read_feeds(spark, odd_dir, feeds).items()
        for row in records(
            drop_null_rows(parse_location(df) if "location" in df.columns else df, "id")
        )
    )
    messages = collect_tuples(query(spark, odd_dir), "topic", "msg_key", "msg_value")
    assert (
        Counter(
            (topic, key, normalize_precision(json.loads(value)))
            for topic, key, value in messages
        )
        == expected
    )


def test_record_ids_are_unique_deterministic_uuids(spark, odd_dir):
    ticks_df = read_table(spark, odd_dir, "ticks").distinct()
    first_run = collect_row_counts(fan_out(ticks_df), "tick_id", "feed", "id")
    assert len({UUID(record_id) for *_, record_id in first_run}) == 5 * ticks_df.count()
    assert (
        collect_row_counts(fan_out(ticks_df.repartition(5)), "tick_id", "feed", "id")
        == first_run
    )


def test_split_correlate_round_trip(spark, samples):
    ticks_df = drop_null_rows(
        read_table(spark, str(samples / "sf0.001"), "ticks").distinct(), *TICK_KEY
    )
    ticks_df = ticks_df.join(
        ticks_df.groupBy(*TICK_KEY).count().filter("count = 1"),
        list(TICK_KEY),
        "left_semi",
    )
    feed_dfs = split_feeds(ticks_df)
    joined_df = correlate({feed: feed_dfs[feed.name] for feed in FEEDS})
    actual = collect_row_counts(
        joined_df,
        *TICK_KEY,
        "vehicle_speed",
        "gps_speed",
        "traffic_camera_id",
        "weather_condition",
        "emergency_type",
    )
    assert actual == collect_row_counts(
        ticks_df,
        *TICK_KEY,
        "speed",
        "gps_speed",
        "camera_id",
        "condition",
        "incident_type",
    )


def test_store_snapshots_writes_one_object_per_frame_and_is_idempotent(spark, store):
    rows = [
        ("a", 1, b"one", b"two"),
        ("b", 2, None, b"two"),
        ("c", 3, b"", b"two"),
        ("d", 4, None, None),
    ]
    frames_df = make_df(spark, FRAME_SCHEMA, rows)
    store_snapshots(frames_df, store)
    manifest = {
        row["frame_id"]: row for row in records(store_snapshots(frames_df, store))
    }
    stored_images = {
        path.name: path.read_bytes() for path in Path(store.folder).iterdir()
    }
    assert stored_images == {
        f"traffic_{frame_id}.jpg": image
        for frame_id, image in zip("abcd", (b"one", b"two", b"", PLACEHOLDER_IMAGE))
    }
    assert [manifest[frame_id]["source"] for frame_id in "abcd"] == [
        "primary",
        "secondary",
        "primary",
        "placeholder",
    ]
    assert manifest["a"]["sha256"] == hashlib.sha256(b"one").hexdigest()
    assert (
        manifest["a"]["snapshot"]
        == "https://frames.s3.zone-1.amazonaws.com/traffic_a.jpg"
    )


def test_frame_id_cannot_cause_path_traversal(spark, store):
    store_snapshots(
        make_df(spark, FRAME_SCHEMA, [("x/../../escaped", 1, b"one", None)]), store
    )
    assert [path.parent for path in Path(store.folder).parent.rglob("*.jpg")] == [
        Path(store.folder)
    ]


def test_special_characters_in_frame_id_are_escaped_consistently(spark, store):
    frame_ids = ["cam:1 a", "a/b", "a~2Fb", "50% + ü?#"]
    manifest_df = store_snapshots(
        make_df(
            spark,
            FRAME_SCHEMA,
            [(frame_id, 1, frame_id.encode(), None) for frame_id in frame_ids],
        ),
        store,
    )
    for row in records(manifest_df.withColumn("referred", parse_frame_id())):
        assert (
            Path(store.folder, row["object_name"]).read_bytes().decode()
            == row["frame_id"]
            == row["referred"]
        )
        assert unquote(urlsplit(row["snapshot"]).path) == f"/{row['object_name']}"
    assert len(list(Path(store.folder).iterdir())) == len(frame_ids)


def test_rejects_local_image_folder_on_cluster_unless_shared(spark, store, monkeypatch):
    frames_df = make_df(spark, FRAME_SCHEMA, [("a", 1, b"one", None)])
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="declared to be shared"):
        store_snapshots(frames_df, store)
    assert store_snapshots(frames_df, replace(store, is_shared=True)).count() == 1


def test_placeholder_image_is_one_grey_pixel(spark):
    image = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(PLACEHOLDER_IMAGE)
    )
    assert (image.getWidth(), image.getHeight(), image.getRGB(0, 0) & 0xFFFFFF) == (
        1,
        1,
        0x808080,
    )


def publish_sample(spark, data_dir, broker, store):
    ticks_df, frames_df = (
        read_table(spark, data_dir, name) for name in ("ticks", "camera_frames")
    )
    publish_ticks(ticks_df, read_plans(spark, data_dir), frames_df, broker, store)


def test_stored_images_match_message_snapshot_urls(spark, odd_dir, store, tmp_path):
    broker = FolderBroker(str(tmp_path / "topics"))
    publish_sample(spark, odd_dir, broker, store)
    urls = collect_tuples(
        drop_null_rows(conform(broker.read(spark, TRAFFIC.topic), TRAFFIC), "snapshot"),
        "snapshot",
    )
    assert urls
    assert {url for (url,) in urls} == {
        f"{store.base_url}/{path.name}" for path in Path(store.folder).iterdir()
    }
    for feed in FEEDS:
        payload = json.loads(broker.read(spark, feed.topic).first()["msg_value"])
        assert set(payload) == {field.keys[-1] for field in feed.fields}


def test_timestamps_round_trip_with_non_utc_source_timezone(spark):
    tokyo_feed = replace(VEHICLE, source_tz="Asia/Tokyo")
    source_df = make_df(
        spark, VEHICLE_SCHEMA, [("a", "unit-1", datetime(2025, 3, 1, tzinfo=UTC))]
    )
    assert collect_tuples(
        conform(encode(source_df, tokyo_feed), tokyo_feed), "timestamp"
    ) == collect_tuples(source_df, "timestamp")


def test_no_messages_are_published_if_image_write_fails(
    spark, odd_dir, store, tmp_path
):
    Path(store.folder).parent.mkdir()
    Path(store.folder).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="images"):
        publish_sample(spark, odd_dir, FolderBroker(str(tmp_path / "topics")), store)
    assert not (tmp_path / "topics").exists()
