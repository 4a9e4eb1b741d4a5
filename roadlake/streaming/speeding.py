"""Alerts on sustained speeding.

A record within the speed limit ends an episode just as a time gap does, which a session window cannot express,
and custom state per device would send all records of a shared device id to one task. So each micro-batch
finds its runs with the sliced batch operator and carries the open ones over to the next batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import DoubleType

from roadlake.feeds import VEHICLE, Field
from roadlake.functions.clock import MINUTE, elapsed_micros
from roadlake.functions.measures import is_valid_reading
from roadlake.operators.frames import cached, union_by_name
from roadlake.operators.sequences import (
    Ordering,
    PairFunction,
    max_aggregate,
    aggregate_runs,
    total,
)
from roadlake.sources.lake import Lake
from roadlake.sources.tables import BatchStateStore
from roadlake.sources.topics import Broker
from roadlake.streaming.live import LiveJob, LiveSettings

_SEGMENT_ORDERING = Ordering(("device_id",), ("started_at", "first_id"))


def speeding_alerts(
    broker: Broker,
    lake: Lake,
    settings: LiveSettings = LiveSettings(),
    limit_kph: float = 80,
    min_records: int = 3,
    gap: int = 2 * MINUTE,
) -> DataFrame:
    """Append each speeding episode to `speeding_alerts` once, after it ends, and return the table.

    An episode is a run of at least `min_records` consecutive records of a device above `limit_kph`,
    at most `gap` apart. Invalid speed readings are ignored.
    """
    job = LiveJob(broker, lake, "speeding_alerts", settings)
    records_df = job.records(
        VEHICLE,
        [Field("speed", DoubleType())],
        lambda df: df.filter(is_valid_reading("speed")),
    )
    record_intervals_df = records_df.select(
        "device_id", "id", "timestamp", "timestamp", lit(1).cast("long"), "speed"
    )
    record_intervals_df = record_intervals_df.toDF(
        "device_id", "first_id", "started_at", "ended_at", "records", "max_speed"
    )
    alerts_table = lake.batches(lake.data(job.table))
    pending_state = BatchStateStore(
        lake.spark, lake.staging(f"{job.table}_pending"), record_intervals_df.schema
    )

    def is_same_run(previous: Column, current: Column) -> Column:
        same_speeding_status = (previous["max_speed"] > limit_kph) == (
            current["max_speed"] > limit_kph
        )
        return same_speeding_status & (
            elapsed_micros(previous["ended_at"], current["started_at"]) <= gap
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = union_by_name([batch_df, pending_state.left_for(batch_id)])
        # The latest record is always still pending, so this gives the watermark of the whole stream.
        max_event_time = (
            intervals_df.agg(F.max(unix_micros("ended_at"))).first()[0] or 0
        )
        watermark = max_event_time - settings.patience(VEHICLE)
        is_before_watermark = unix_micros("ended_at") < watermark
        is_closed = unix_micros("ended_at") < watermark - gap
        is_alert = (col("max_speed") > limit_kph) & (col("records") >= min_records)
        with cached(
            _merge_consecutive_intervals(
                intervals_df.filter(is_before_watermark), is_same_run
            )
        ) as merged_df:
            alerts_table.append(merged_df.filter(is_closed & is_alert), batch_id)
            pending_state.leave(
                union_by_name(
                    [
                        merged_df.filter(~is_closed),
                        intervals_df.filter(~is_before_watermark),
                    ]
                ),
                batch_id,
            )

    job.run(record_intervals_df, process_batch)
    return alerts_table.read(record_intervals_df.schema)


def _merge_consecutive_intervals(
    intervals_df: DataFrame, is_same_run: PairFunction
) -> DataFrame:
    """Merge consecutive intervals, which may be single records, into maximal runs."""
    aggregates = {"records": total("records"), "max_speed": max_aggregate("max_speed")}
    merged_df = aggregate_runs(
        intervals_df,
        _SEGMENT_ORDERING,
        is_same_run,
        ["ended_at", "max_speed"],
        aggregates,
    )
    return merged_df.select(
        "device_id", "first.first_id", "first.started_at", "last.ended_at", *aggregates
    )
