"""Time arithmetic in UTC. Durations are integer microseconds, written like `10 * MINUTE`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from roadlake.functions.columns import ColumnLike, to_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"
# Date, hour and minute with optional separators, followed by optional seconds, fraction and UTC offset.
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_iso_timestamp(text: ColumnLike, timezone: str = "UTC") -> Column:
    """Parse an ISO-8601 timestamp, assuming `timezone` if it has no offset. Invalid input returns null.

    A plain cast is too lenient for event times: it would accept "2025" or "12:30".
    """
    text = to_column(text)
    tz_suffix = "Z" if timezone == "UTC" else f" {timezone}"
    normalized = replace(
        regexp_replace(text, _ISO_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
        lit(":."),
        lit(":00."),
    )
    text_with_tz = when(
        text.rlike(_COMMON_TIMESTAMP_PATTERN), concat(text, lit(tz_suffix))
    )
    text_with_tz = text_with_tz.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        regexp_replace(normalized, r"\.\d+\z", f"$0{tz_suffix}"),
    )
    return text_with_tz.try_cast("timestamp")


def format_interval(duration: int) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration} microseconds"


def elapsed_micros(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor_div(elapsed_micros(start, end), SECOND)


def add_duration(timestamp: ColumnLike, duration: Column | int) -> Column:
    """Add `duration` microseconds to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def time_bucket(timestamp: ColumnLike, width: int) -> Column:
    """Return the index of the bucket of size `width` containing `timestamp`, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), width)


def time_bucket_start(timestamp: ColumnLike, width: int) -> Column:
    """Return the start of the bucket of size `width` containing `timestamp`."""
    return timestamp_micros(time_bucket(timestamp, width) * width)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnLike) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")
