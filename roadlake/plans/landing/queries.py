"""Land the retained topics in a new lake and return the landed data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from roadlake.feeds import (
    EMERGENCY,
    FEEDS,
    GPS,
    TICK_KEY,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
    Field,
)
from roadlake.jobs.salvage import salvage
from roadlake.jobs.screening import validate_messages, verdicts
from roadlake.operators.decoding import conform
from roadlake.operators.frames import union_by_name
from roadlake.session import run_concurrently
from roadlake.sources.lake import create_scratch_lake
from roadlake.sources.topics import open_retained_log
from roadlake.streaming.landing import archive_topic, land_feeds, land_validated

REPLAY_FROM = datetime(2025, 3, 17, 6, tzinfo=UTC)
TYRE_FEED = Feed(
    "tyre",
    "tyre_topic",
    (Field("pressure_kpa", ArrayType(DoubleType())), Field("alarm", BooleanType())),
)


def land_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five topics into five tables concurrently and return the shared fields, one row per message."""
    tables = land_feeds(open_retained_log(data_dir), create_scratch_lake(spark))
    return _union_feed_tables(tables).select("feed", "id", *TICK_KEY, "location")


def ingest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle topic with its basic schema, one row per message."""
    return _land_feed(spark, data_dir, VEHICLE)


def ingest_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the GPS topic with its basic schema, one row per message."""
    return _land_feed(spark, data_dir, GPS)


def ingest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the traffic camera topic with its basic schema, one row per message."""
    return _land_feed(spark, data_dir, TRAFFIC)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather topic with its basic schema, which reads wind speed only from `wind_speed_kph`."""
    return _land_feed(spark, data_dir, WEATHER)


def ingest_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the incident topic with its basic schema, which accepts only integer severities."""
    return _land_feed(spark, data_dir, EMERGENCY)


def custom_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a custom tyre pressure feed by passing its definition to the standard landing job."""
    return _land_feed(spark, data_dir, TYRE_FEED)


def land_validated_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land deduplicated valid records, quarantine rejects, and return the fields that the basic schema loses."""
    tables = land_validated(open_retained_log(data_dir), create_scratch_lake(spark))
    return _union_feed_tables(tables).select(
        "feed", "id", *TICK_KEY, "wind_speed_kph", "severity", "status"
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the weather topic's payloads as text, starting at `REPLAY_FROM`."""
    return archive_topic(
        open_retained_log(data_dir),
        create_scratch_lake(spark),
        WEATHER.topic,
        REPLAY_FROM,
    )


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the five topics into typed records and quarantined rejects, and return one verdict per message."""
    return verdicts(
        *validate_messages(
            open_retained_log(data_dir).read(spark), create_scratch_lake(spark)
        )
    )


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records rejected for formatting errors, such as quoted numbers, by reparsing them leniently."""
    lake = create_scratch_lake(spark)
    accepted, rejected = validate_messages(
        open_retained_log(data_dir).read(spark), lake
    )

    def recover_feed(feed: Feed) -> tuple[Feed, DataFrame]:
        return feed, salvage(
            rejected, accepted[feed], feed, lake.versioned(f"{feed.table}_salvaged")
        )

    records = _union_feed_tables(dict(run_concurrently(spark, recover_feed, FEEDS)))
    return records.select(
        "feed",
        "id",
        *TICK_KEY,
        "verdict",
        "speed",
        "year",
        "wind_speed_kph",
        "severity",
    )


def conform_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every weather message into typed columns, accepting either field name for wind speed."""
    return conform(open_retained_log(data_dir).read(spark, WEATHER.topic), WEATHER)


def conform_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every incident message into typed columns, including status, description and numeric severity."""
    return conform(open_retained_log(data_dir).read(spark, EMERGENCY.topic), EMERGENCY)


def _land_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return land_feeds(open_retained_log(data_dir), create_scratch_lake(spark), [feed])[
        feed
    ]


def _union_feed_tables(tables: dict[Feed, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("feed", lit(feed.name)) for feed, df in tables.items()
    )
