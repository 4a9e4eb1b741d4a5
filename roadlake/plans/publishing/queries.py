"""Publish to scratch topic and image directories, then read back and return the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import parse_iso_timestamp
from roadlake.jobs.publishing import (
    ImageStore,
    publish_ticks,
    republish,
    store_snapshots,
)
from roadlake.jobs.round_trip import deliver_ticks
from roadlake.operators.fanout import fan_out
from roadlake.operators.frames import flatten, union_by_name
from roadlake.site import Site
from roadlake.sources.catalog import generate_database_name
from roadlake.sources.datasets import read_feeds, read_plans, read_table
from roadlake.sources.lake import create_scratch_lake
from roadlake.sources.scratch import new_scratch_path
from roadlake.sources.topics import FolderBroker

IMAGE_URL = "https://frames.s3.zone-1.example"
_COORDINATE_EXPRS = ("get(location, 0) AS latitude", "get(location, 1) AS longitude")


def publish_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate journeys at arrival, store images and publish each tick to five topics; return one row per message."""
    broker = FolderBroker(new_scratch_path(spark, "topics"))
    ticks_df, frames_df = (
        read_table(spark, data_dir, name) for name in ("ticks", "camera_frames")
    )
    publish_ticks(
        ticks_df,
        read_plans(spark, data_dir),
        frames_df,
        broker,
        _new_image_store(spark),
    )
    published_df = _decode_messages(
        broker.read(spark), "device_id string, timestamp string, snapshot string"
    )
    parsed_df = published_df.withColumn("timestamp", parse_iso_timestamp("timestamp"))
    return parsed_df.selectExpr(
        "topic", "msg_key", "device_id", "timestamp", *_COORDINATE_EXPRS, "snapshot"
    )


def ticks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ticks in event-time order, ingest them with late-data filtering and read the catalog tables."""
    broker = FolderBroker(new_scratch_path(spark, "topics"), in_order=True)
    site = Site(new_scratch_path(spark, "lake"))
    ticks_df = read_table(spark, data_dir, "ticks")
    num_partitions = max(spark.sparkContext.defaultParallelism, 2)
    deliveries = deliver_ticks(
        ticks_df,
        read_plans(spark, data_dir),
        broker,
        site,
        num_partitions,
        generate_database_name(),
    )
    records_df = union_by_name(
        delivery.table.withColumn("feed", lit(feed))
        for feed, delivery in deliveries.items()
    )
    return records_df.select("feed", "id", *TICK_KEY, "msg_partition", "msg_offset")


def snapshot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every camera frame as an image object and return the manifest."""
    return store_snapshots(
        read_table(spark, data_dir, "camera_frames"), _new_image_store(spark)
    )


def feed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each distinct tick into five records, one per feed, each with its own deterministic id."""
    return fan_out(read_table(spark, data_dir, "ticks").distinct())


def lake_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every ingested row that has an id to its feed's topic; return one row per message."""
    broker = FolderBroker(new_scratch_path(spark, "topics"))
    republish(read_feeds(spark, data_dir), broker)
    published_df = _decode_messages(broker.read(spark), "timestamp string")
    return published_df.selectExpr(
        "topic", "msg_key", "msg_value", "timestamp AS wire_time", *_COORDINATE_EXPRS
    )


def _new_image_store(spark: SparkSession) -> ImageStore:
    lake = create_scratch_lake(spark)
    return ImageStore(f"{lake.root}/images", IMAGE_URL, lake)


def _decode_messages(messages_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Cast message keys and values to strings, and extract `location` and the `fields_ddl` fields from the JSON value."""
    text_df = messages_df.select(
        "topic", col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    return flatten(
        text_df,
        from_json("msg_value", f"location array<double>, {fields_ddl}"),
        keep=text_df.columns,
    )
