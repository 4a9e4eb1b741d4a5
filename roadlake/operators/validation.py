"""Validate messages against a feed's wire schema and split them into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    is_variant_null,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import TimestampType

from roadlake.feeds import COORDINATES_TYPE, HEADER_FIELDS, TEXT_TYPE, Feed, Field
from roadlake.functions.columns import any_of
from roadlake.functions.payloads import (
    has_mistyped_key,
    has_non_string,
    is_blank,
    is_json_integer,
    is_json_string,
    payload_text,
)
from roadlake.operators.decoding import (
    parse_json_objects,
    get_parse_type,
    to_stored_value,
)
from roadlake.operators.frames import flatten
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS

VALID = "valid"
PROVENANCE_COLUMNS = ("topic", *ARRIVAL_ORDER_COLUMNS)


def inspect(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per message with its provenance columns, `verdict`, `payload` and the feed's typed fields.

    The verdict is the first of these that applies:

    - `empty`: the value is null or only whitespace.
    - `malformed`: the value is not a single well-formed UTF-8 JSON object.
    - `type_mismatch`: a known key has a non-null value of the wrong type.
    - `missing_key`: the id, device or timestamp is missing or null.
    - `valid`: ranges and labels are not checked, and unknown keys are allowed.

    `payload` holds the original bytes of a rejected message and is null for a valid one.
    """
    parse_types = {
        key: get_parse_type(field, as_sent=True)
        for field in feed.fields
        for key in field.keys
    }
    record = col("record")
    values = [
        to_stored_value(
            field,
            [_to_wire_value(field, record[key]) for key in field.keys],
            feed.source_tz,
        )
        for field in feed.fields
    ]
    typed = parse_json_objects(messages, parse_types).select(
        *PROVENANCE_COLUMNS, "msg_value", record, *values
    )
    mismatches = [
        has_mistyped_key(record),
        has_non_string(
            payload_text(),
            record,
            [key for key, data_type in parse_types.items() if data_type == TEXT_TYPE],
        ),
        *(
            _is_mistyped(field, record[key])
            for field in feed.fields
            for key in field.keys
        ),
    ]
    verdict = (
        when(record.isNull(), when(is_blank(), "empty").otherwise("malformed"))
        .when(any_of(mismatches), "type_mismatch")
        .when(any_of(isnull(field.name) for field in HEADER_FIELDS), "missing_key")
        .otherwise(VALID)
    )
    field_names = [field.name for field in feed.fields]
    inspected = flatten(
        typed,
        struct(verdict.alias("verdict"), *field_names),
        keep=[*PROVENANCE_COLUMNS, "msg_value"],
    )
    payload = when(col("verdict") != VALID, col("msg_value"))
    return inspected.select(
        *PROVENANCE_COLUMNS, "verdict", payload.alias("payload"), *field_names
    )


def get_valid_records(inspected: DataFrame) -> DataFrame:
    """Return the valid rows from `inspect`, with their provenance columns and typed fields."""
    return inspected.filter(col("verdict") == VALID).drop("verdict", "payload")


def get_rejected_records(inspected: DataFrame) -> DataFrame:
    """Return the rejected rows from `inspect`, with their provenance columns, verdict and raw payload."""
    return inspected.filter(col("verdict") != VALID).select(
        *PROVENANCE_COLUMNS, "verdict", "payload"
    )


def validate(messages: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split a feed's messages into valid and rejected records. Each message appears in exactly one output."""
    inspected = inspect(messages, feed)
    return get_valid_records(inspected), get_rejected_records(inspected)


def _to_wire_value(field: Field, parsed: Column) -> Column:
    return to_json(parsed) if field.wire == COORDINATES_TYPE else parsed


def _is_mistyped(field: Field, parsed: Column) -> Column:
    """Check for type errors that can only be detected using the field definition."""
    if field.wire == COORDINATES_TYPE:
        return exists(parsed, isnull)
    if field.levels:
        return ~(
            is_variant_null(parsed) | is_json_string(parsed) | is_json_integer(parsed)
        )
    if field.stored == TimestampType():
        return parsed.isNotNull() & isnull(field.name)
    return lit(False)
