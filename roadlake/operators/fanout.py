"""Split wide tick rows into records for the five feeds, in one pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, struct

from roadlake.feeds import FEEDS, MEASURE_TYPE, TICK_KEY, Feed
from roadlake.functions.columns import finite_or_null, name_uuid
from roadlake.functions.geo import AXES
from roadlake.operators.encoding import message

DEFAULT_VEHICLE_TYPE = "private"

# Columns in each feed, in addition to id, device and timestamp.
_FEED_COLUMNS = {
    "vehicle": (*AXES, "speed", "direction", "make", "model", "year", "fuel_type"),
    "gps": ("speed", "direction", "vehicle_type"),
    "traffic": (*AXES, "camera_id"),
    "weather": (
        *AXES,
        "temperature_celsius",
        "humidity_percent",
        "condition",
        "precipitation_mm",
        "wind_speed_kmh",
        "air_quality_index",
    ),
    "emergency": (*AXES, "type", "severity", "status", "description"),
}
# Feed columns sourced from a differently named tick column, and columns rounded to one decimal place.
_TICK_COLUMNS = {("gps", "speed"): "gps_speed", ("emergency", "type"): "incident_type"}
_ONE_DECIMAL_COLUMNS = ("temperature_celsius", "precipitation_mm", "wind_speed_kmh")


def build_feed_record(feed: Feed) -> dict[str, Column]:
    """Build the column expressions that map a tick to a record of `feed`.

    The id is derived from the feed name and tick id, so retries and reruns emit the same ids and
    consumers can deduplicate.
    """

    def build_column(name: str) -> Column:
        value = col(_TICK_COLUMNS.get((feed.name, name), name))
        if name == "vehicle_type":
            return coalesce(value, lit(DEFAULT_VEHICLE_TYPE))
        return F.round(value, 1) if name in _ONE_DECIMAL_COLUMNS else value

    record_id = name_uuid(concat(lit(f"{feed.name}:"), col("tick_id").cast("string")))
    return {"id": record_id} | {
        name: build_column(name) for name in (*TICK_KEY, *_FEED_COLUMNS[feed.name])
    }


def split_feeds(
    ticks: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Return one DataFrame per feed, with `tick_id` and only that feed's columns."""
    return {
        feed.name: ticks.select(
            "tick_id",
            *(value.alias(name) for name, value in build_feed_record(feed).items()),
        )
        for feed in feeds
    }


def fan_out(ticks: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return one row per tick and feed, with null in the columns that the feed lacks."""
    records = {feed.name: build_feed_record(feed) for feed in feeds}
    column_names = dict.fromkeys(name for record in records.values() for name in record)
    feed_structs = [
        struct(
            lit(feed_name).alias("feed"),
            *(record.get(name, lit(None)).alias(name) for name in column_names),
        )
        for feed_name, record in records.items()
    ]
    return ticks.select("tick_id", inline(array(*feed_structs)))


def build_tick_messages(
    ticks: DataFrame, feeds: Sequence[Feed] = FEEDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one message per tick and feed, preceded by the `keep` columns. Expects the image URL in `snapshot`."""

    def build_message(feed: Feed) -> Column:
        record = build_feed_record(feed)
        if "latitude" in record:
            record["location"] = array(record.pop("latitude"), record.pop("longitude"))
        for field in feed.readings:
            if field.name == "snapshot":
                record["snapshot"] = col("snapshot")
            elif field.stored == MEASURE_TYPE:
                record |= {
                    key: finite_or_null(record[key])
                    for key in field.keys
                    if key in record
                }
        return message(feed, record)

    return ticks.select(*keep, inline(array(*(build_message(feed) for feed in feeds))))
