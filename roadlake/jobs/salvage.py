"""Recover records from quarantined messages using lenient parsing.

Many rejected records have only minor formatting errors: uppercase keys, a quoted number, a year
written as 2020.0. They are written to a separate table, leaving the strictly validated one unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lower,
    map_entries,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, FractionalType, IntegralType, TimestampType

from roadlake.feeds import COORDINATES_TYPE, TICK_KEY, Feed, Field
from roadlake.functions.clock import parse_iso_timestamp
from roadlake.functions.columns import finite_or_null, label, map_lookup
from roadlake.functions.geo import parse_position
from roadlake.functions.payloads import parse_entries, payload_text
from roadlake.operators.frames import first_per_key, flatten, drop_null_rows
from roadlake.sources.tables import VersionedTable
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS


def salvage(
    rejected_df: DataFrame, landed_df: DataFrame, feed: Feed, table: VersionedTable
) -> DataFrame:
    """Reparse a feed's rejected messages, overwrite `table` with the recovered records and return them.

    Key case and value quoting are ignored, and fields that still fail to parse are null. Records need
    an id, a device id and a timestamp. Duplicate ids keep the first arrival, and ids already in
    `landed_df` are excluded. Rows retain their log position and original rejection `verdict`.
    """
    metadata_columns = [*ARRIVAL_ORDER_COLUMNS, "verdict"]
    candidates_df = rejected_df.filter(
        (col("topic") == feed.topic)
        & col("verdict").isin("type_mismatch", "missing_key")
    )
    entries = map_entries(parse_entries(payload_text("payload"), "string"))
    entries_df = candidates_df.select(*metadata_columns, entries.alias("entries"))
    raw_fields_df = flatten(
        entries_df,
        struct(*(_extract_field_text(field, col("entries")) for field in feed.fields)),
        keep=metadata_columns,
    )
    typed_df = raw_fields_df.select(
        *metadata_columns,
        *(
            _parse_field_leniently(field, feed.source_tz).alias(field.name)
            for field in feed.fields
        ),
    )
    recovered_df = first_per_key(
        drop_null_rows(typed_df, "id", *TICK_KEY), ["id"], ARRIVAL_ORDER_COLUMNS
    )
    return table.replace(
        recovered_df.join(
            drop_null_rows(landed_df, "id").select("id").distinct(), "id", "left_anti"
        )
    )


def _extract_field_text(field: Field, entries: Column) -> Column:
    def lookup_ignore_case(key: str) -> Column:
        return get(
            F.filter(entries, lambda entry: lower(entry["key"]) == key.lower()), 0
        )["value"]

    return coalesce(*map(lookup_ignore_case, field.keys)).alias(field.name)


def _parse_field_leniently(field: Field, source_tz: str) -> Column:
    """Convert a field's raw string, which may come from any JSON type, to its storage type."""
    text = col(field.name)
    number = finite_or_null(text.try_cast("double"))
    if field.levels:
        level_by_alias = {
            alias: level
            for level, name in enumerate(field.levels, 1)
            for alias in (name, str(level))
        }
        return map_lookup(level_by_alias, label(text))
    if field.wire == COORDINATES_TYPE:
        return when(parse_position(text).isNotNull(), text)
    if isinstance(field.stored, TimestampType):
        return parse_iso_timestamp(text, source_tz)
    if isinstance(field.stored, IntegralType):
        return when(number % 1 == 0, number).try_cast(field.stored)
    if isinstance(field.stored, FractionalType):
        return number.cast(field.stored)
    return (
        from_json(text, field.stored)
        if isinstance(field.stored, ArrayType)
        else text.try_cast(field.stored)
    )
