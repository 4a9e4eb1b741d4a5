"""Decode messages into typed rows. Supports both batch and streaming DataFrames.

Each payload is parsed once, in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, struct, when
from pyspark.sql.types import DataType, TimestampType, VariantType

from roadlake.feeds import TEXT_TYPE, Feed, Field
from roadlake.functions.clock import format_interval, parse_iso_timestamp
from roadlake.functions.columns import ColumnLike, label
from roadlake.functions.payloads import (
    is_json_integer,
    is_object,
    parse_keys,
    payload_text,
)
from roadlake.operators.frames import flatten


def parse_json_objects(
    messages: DataFrame, key_types: Mapping[str, DataType]
) -> DataFrame:
    """Add a `record` struct with the keys in `key_types`, or null if the payload is not a single JSON object."""
    text, parsed = col("_text"), col("_parsed")
    return (
        messages.withColumn("_text", payload_text())
        .withColumn("_parsed", parse_keys(text, key_types))
        .withColumn("record", when(is_object(text, parsed), parsed))
        .drop("_text", "_parsed")
    )


def decode(
    messages: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[ColumnLike] = (),
    source_tz: str = "UTC",
) -> DataFrame:
    """Decode each message into a row with the `keep` columns followed by one column per field.

    Keys are case-sensitive and unknown keys are ignored. A missing field or a type mismatch (including
    a quoted number) yields null for that field only. String columns store non-string JSON values as
    compact JSON. If the payload is not a single well-formed object, every field is null. Timestamps
    without an offset are interpreted in `source_tz`.
    """
    key_types = {key: get_parse_type(field) for field in fields for key in field.keys}
    record = col("record")
    values = [
        to_stored_value(field, [record[key] for key in field.keys], source_tz)
        for field in fields
    ]
    return flatten(parse_json_objects(messages, key_types), struct(*values), keep)


def ingest(
    messages: DataFrame, feed: Feed, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Decode a feed with its basic schema, add a watermark if streaming, and alias it to the feed name.

    The basic schema has no key aliases, labels or extra fields, so it drops `wind_speed_kmh`,
    severities sent as labels, and an incident's status and description. Use `conform` to keep them.
    """
    return with_event_time_watermark(
        decode(messages, feed.basic_fields, keep, feed.source_tz), feed.delay
    ).alias(feed.name)


def conform(
    messages: DataFrame, feed: Feed, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Like `ingest`, but decode every field that producers send, including aliases and alternative spellings."""
    return with_event_time_watermark(
        decode(messages, feed.fields, keep, feed.source_tz), feed.delay
    ).alias(feed.name)


def with_event_time_watermark(
    df: DataFrame, delay: int, time_col: str = "timestamp"
) -> DataFrame:
    """Add an event-time watermark if `df` is streaming. No rows are dropped unless a stateful operator follows."""
    return df.withWatermark(time_col, format_interval(delay)) if df.isStreaming else df


def to_stored_value(
    field: Field, values: Sequence[Column], source_tz: str = "UTC"
) -> Column:
    """Convert the parsed values of a field's keys to its stored type and return the first non-null one."""
    if field.levels:
        values = [_parse_level(value, field.levels) for value in values]
    elif field.stored == TimestampType():
        values = [parse_iso_timestamp(value, source_tz) for value in values]
    return coalesce(*values).alias(field.name)


def get_parse_type(field: Field, as_sent: bool = False) -> DataType:
    """Return the type used to parse a field from JSON. With `as_sent`, prefer its wire type to its stored type."""
    if field.levels:
        return VariantType()
    if as_sent and field.wire:
        return field.wire
    return TEXT_TYPE if field.stored == TimestampType() else field.stored


def _parse_level(value: Column, levels: Sequence[str]) -> Column:
    """Parse a variant holding an integer or a label into a 1-based level, or null if invalid."""
    label_position = array_position(lit(list(levels)), label(value.try_cast("string")))
    level = when(is_json_integer(value), value.try_cast("long")).otherwise(
        label_position
    )
    return when(level.between(1, len(levels)), level).cast("int")
