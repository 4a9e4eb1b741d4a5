"""Run a single ingestion or publishing step over a full table to inspect its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlake.feeds import (
    FEEDS,
    GPS,
    HEADER_FIELDS,
    ID,
    LOCATION,
    TEXT_TYPE,
    TICK_KEY,
    TRAFFIC,
    VEHICLE,
)
from roadlake.functions import payloads
from roadlake.operators.decoding import (
    conform,
    decode,
    ingest,
    parse_json_objects,
    with_event_time_watermark,
)
from roadlake.operators.encoding import encode
from roadlake.operators.frames import flatten, union_by_name
from roadlake.operators.locations import parse_location
from roadlake.operators.snapshots import resolve_snapshots
from roadlake.plans.publishing.queries import IMAGE_URL
from roadlake.sources.datasets import read_table, stream_table
from roadlake.sources.lake import create_scratch_lake
from roadlake.sources.scratch import new_scratch_path
from roadlake.sources.topics import (
    TOPIC_PARTITION_COLUMNS,
    FolderBroker,
    open_retained_log,
)
from roadlake.streaming.flows import publish_stream
from roadlake.streaming.landing import land_feeds, land_stream

_OFFSET_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "msg_offset")


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the vehicle topic from its earliest offset and store a raw copy of every message."""
    return land_stream(
        open_retained_log(data_dir).stream(spark, VEHICLE.topic),
        create_scratch_lake(spark),
        "vehicle_raw",
    )


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value to a string, or null if it is not valid UTF-8."""
    return (
        open_retained_log(data_dir)
        .read(spark)
        .select(*_OFFSET_COLUMNS, payloads.payload_text().alias("payload"))
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the id, device and event time of every message across all topics."""
    return decode(
        open_retained_log(data_dir).read(spark), HEADER_FIELDS, keep=_OFFSET_COLUMNS
    )


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the camera topic's parsed records into columns, leaving the values as raw strings."""
    field_names = [field.name for field in TRAFFIC.fields]
    parsed_df = parse_json_objects(
        open_retained_log(data_dir).read(spark, TRAFFIC.topic),
        dict.fromkeys(field_names, TEXT_TYPE),
    )
    return flatten(parsed_df, "record", keep=_OFFSET_COLUMNS).select(
        *_OFFSET_COLUMNS, *field_names
    )


def feed_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tick's vehicle and GPS speeds, using the feed aliases to disambiguate the columns."""
    vehicle_df, gps_df = (
        ingest(open_retained_log(data_dir).read(spark, feed.topic), feed).distinct()
        for feed in (VEHICLE, GPS)
    )
    return vehicle_df.join(gps_df, list(TICK_KEY)).selectExpr(
        *TICK_KEY, "vehicle.speed AS vehicle_speed", "gps.speed AS gps_speed"
    )


def location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle message's location in the lake's string format, with the coordinates parsed from it."""
    return parse_location(
        decode(
            open_retained_log(data_dir).read(spark, VEHICLE.topic),
            [ID, LOCATION],
            keep=_OFFSET_COLUMNS,
        )
    )


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the messages of all five feeds and return the four fields that only the lossless layout retains."""
    log = open_retained_log(data_dir)
    records_df = union_by_name(
        conform(log.read(spark, feed.topic), feed, keep=_OFFSET_COLUMNS)
        for feed in FEEDS
    )
    return records_df.select(
        *_OFFSET_COLUMNS, "id", "wind_speed_kph", "severity", "status", "description"
    )


def event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the out-of-order GPS table with a two-minute watermark, which by itself drops no rows."""
    watermarked_df = with_event_time_watermark(
        stream_table(spark, data_dir, GPS.table), GPS.delay
    )
    return land_stream(watermarked_df, create_scratch_lake(spark), GPS.table)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the GPS topic to a Parquet table partitioned by day."""
    return land_feeds(
        open_retained_log(data_dir), create_scratch_lake(spark), [GPS], by_day=True
    )[GPS]


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ingested vehicle row to a message key and JSON value."""
    messages_df = encode(read_table(spark, data_dir, VEHICLE.table), VEHICLE)
    return messages_df.select(
        "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the GPS table to its topic as a checkpointed stream, then read it back and decode it."""
    broker = FolderBroker(new_scratch_path(spark, "topics"))
    publish_stream(
        encode(stream_table(spark, data_dir, GPS.table), GPS),
        broker,
        new_scratch_path(spark, "checkpoint"),
    )
    return ingest(broker.read(spark, GPS.topic), GPS)


def snapshot_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the image, object name and URL for each camera frame without storing it."""
    return resolve_snapshots(
        read_table(spark, data_dir, "camera_frames"), IMAGE_URL
    ).drop("content")
