"""Encode rows as messages, with the record id as the key and UTF-8 JSON as the value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit, struct, to_json, when

from roadlake.feeds import LOCATION, Feed
from roadlake.functions.columns import finite_or_null
from roadlake.operators.locations import parse_location

# Serialize timestamps in UTC with microsecond precision, and include null fields.
WIRE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def message(feed: Feed, record: Mapping[str, Column]) -> Column:
    """Serialize a mapping of JSON keys to values into a message struct that a broker can publish.

    Timestamps include a zone offset only if the feed's consumers would otherwise read them as local time.
    """
    tz_options = (
        {}
        if feed.source_tz == "UTC"
        else {"timestampFormat": f"{WIRE_JSON_OPTIONS['timestampFormat']}X"}
    )
    payload = to_json(
        struct(*(field.alias(key) for key, field in record.items())),
        WIRE_JSON_OPTIONS | tz_options,
    )
    return struct(
        lit(feed.topic).alias("topic"),
        record["device_id"].alias("sender"),
        record["id"].cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Encode each landed row with a non-null id as a message, using column names as JSON keys.

    JSON has no NaN or infinity, so those become null. The location string is converted back to a
    numeric array, or null if invalid. Supports both batch and streaming DataFrames.
    """
    record = {
        name: finite_or_null(name) if dtype in ("float", "double") else col(name)
        for name, dtype in df.dtypes
    }
    df = df.filter(isnotnull("id"))
    if LOCATION in feed.fields:
        df = parse_location(df)
        record["location"] = when(isnotnull("latitude"), array("latitude", "longitude"))
    return df.select(message(feed, record).alias("message")).select("message.*")
