"""Compute each record's event-time lag relative to earlier records in its topic partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from roadlake.functions.clock import elapsed_micros
from roadlake.operators.sequences import (
    Ordering,
    max_aggregate,
    with_running_aggregates,
)
from roadlake.sources.topics import TOPIC_PARTITION_COLUMNS

OFFSET_ORDERING = Ordering(TOPIC_PARTITION_COLUMNS, ("msg_offset",), width=50_000)


def with_lag(df: DataFrame, high_watermark: Column | None = None) -> DataFrame:
    """Add `lag`: microseconds behind the latest `timestamp` at a lower offset in the partition, or 0 if in order.

    `high_watermark` is the latest event time seen in each record's partition before this batch, if any.
    """
    with_running_max = with_running_aggregates(
        df, OFFSET_ORDERING, {"_newest": max_aggregate("timestamp")}
    )
    max_event_time = (
        col("_newest")
        if high_watermark is None
        else greatest("_newest", high_watermark)
    )
    return with_running_max.select(
        *df.columns, elapsed_micros("timestamp", max_event_time).alias("lag")
    )
