"""Detect when senders become inactive on all topics, and when they resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from roadlake.functions.clock import MINUTE, time_bucket
from roadlake.operators.frames import (
    cached,
    create_empty_df,
    drop_null_rows,
    union_by_name,
)
from roadlake.sources.lake import Lake
from roadlake.sources.tables import (
    BATCH_COLUMN,
    TOMBSTONE_COLUMN,
    BatchTable,
    BatchStateStore,
    KeyedTable,
)
from roadlake.sources.topics import Broker
from roadlake.streaming.flows import Flow, run

_SILENCE_SCHEMA = (
    StructType()
    .add("sender", "string")
    .add("last_heard", "timestamp")
    .add("heard_again", "timestamp")
)
# The times of a sender's first and last messages, and the end of its latest silence.
_LIFETIME_SCHEMA = (
    StructType()
    .add("sender", "string")
    .add("start", "timestamp")
    .add("end", "timestamp")
    .add("resumed", "timestamp")
)


def detect_silent_senders(
    broker: Broker, lake: Lake, every: str | None = None, timeout: int = 5 * MINUTE
) -> DataFrame:
    """Maintain one row in `silences` per inactivity gap longer than `timeout`, and return the table.

    A silence is recorded as soon as the latest broker time is more than `timeout` past a sender's last
    message, and `heard_again` is set when the sender resumes. The result is independent of wall-clock time
    and batch order: a message that falls inside a recorded silence shortens, splits or deletes it.

    Each batch carries the active senders forward as state, and upserts only those that go inactive or resume.
    It reads past silences only if it contains a message from before the end of its sender's latest silence.
    """
    spark = lake.spark
    silences_table = lake.keyed(
        "silences", ["sender", "last_heard"], _SILENCE_SCHEMA, grows=True
    )
    inactive_table = KeyedTable(
        BatchTable(spark, lake.staging("quiet_senders"), [BATCH_COLUMN]),
        ["sender"],
        _LIFETIME_SCHEMA,
    )
    active_state = BatchStateStore(
        spark, lake.staging("active_senders"), _LIFETIME_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if inactive_table.changes.has(batch_id):
            return
        # A silence cannot fit inside one time bucket, so only each bucket's first and last message are needed.
        buckets = batch_df.groupBy("sender", time_bucket("broker_time", timeout))
        intervals_df = buckets.agg(
            F.min("broker_time").alias("start"), F.max("broker_time").alias("end")
        )
        with cached(intervals_df.select("sender", "start", "end")) as activity_df:
            reactivated_df = (
                inactive_table.read()
                .join(activity_df, "sender", "left_semi")
                .withColumn("was_quiet", lit(True))
            )
            with cached(
                union_by_name([active_state.left_for(batch_id), reactivated_df])
            ) as state_df:
                update_silences_and_state(activity_df, state_df, batch_id)

    def update_silences_and_state(
        activity_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> None:
        # Messages with a null sender also advance the latest broker time, so they get their own lifetime row.
        bounds_df = _aggregate_lifetimes(
            union_by_name([activity_df, state_df.drop("start")])
        )
        late_start = unix_micros(when(col("start") < col("resumed"), col("start")))
        min_late_start, max_broker_time = bounds_df.agg(
            F.min(late_start), coalesce(F.max(unix_micros("end")), lit(0))
        ).first()

        def compute_silences(closed_silences_df: DataFrame) -> DataFrame:
            return _find_silences(
                drop_null_rows(
                    union_by_name(
                        [
                            activity_df,
                            _get_known_interval_boundaries(
                                state_df, closed_silences_df
                            ),
                        ]
                    ),
                    "sender",
                ),
                max_broker_time,
                timeout,
            )

        closed_silences_df = empty_df = create_empty_df(spark, _SILENCE_SCHEMA)
        if min_late_start is not None:
            recent_df = silences_table.read().filter(
                col("heard_again") > timestamp_micros(lit(min_late_start))
            )
            closed_silences_df = recent_df.join(state_df, "sender", "left_semi")
        affected_df = union_by_name(
            [
                closed_silences_df,
                state_df.filter("was_quiet").selectExpr("sender", "end AS last_heard"),
            ]
        )
        silences_table.upsert(
            _compute_changes(affected_df, compute_silences(closed_silences_df)),
            batch_id,
        )

        resumed_df = compute_silences(empty_df).selectExpr(
            "sender", "heard_again AS resumed"
        )
        is_inactive = isnotnull("sender") & (
            max_broker_time - unix_micros("end") > timeout
        )
        with cached(
            _aggregate_lifetimes(union_by_name([activity_df, state_df, resumed_df]))
        ) as senders_df:
            active_state.leave(senders_df.filter(~is_inactive), batch_id)
            inactive_table.upsert(
                senders_df.filter(is_inactive | col("was_quiet")).withColumn(
                    TOMBSTONE_COLUMN, ~is_inactive
                ),
                batch_id,
            )

    heartbeats_df = broker.stream(spark).select("sender", "broker_time")
    run(
        [
            Flow(
                heartbeats_df,
                lake.data("silences"),
                lake.checkpoint("silences"),
                process_batch,
                reads_once=True,
            )
        ],
        every=every,
    )
    return silences_table.read()


def _aggregate_lifetimes(intervals_df: DataFrame) -> DataFrame:
    max_aggregates = (
        F.max(name).alias(name) for name in ("end", "resumed", "was_quiet")
    )
    return intervals_df.groupBy("sender").agg(
        F.min("start").alias("start"), *max_aggregates
    )


def _get_known_interval_boundaries(
    lifetimes_df: DataFrame, closed_silences_df: DataFrame
) -> DataFrame:
    """Return the start (+1) and end (-1) boundaries of the intervals known to contain no silence."""

    def unpivot_boundaries(
        df: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        boundaries_df = df.selectExpr(
            "sender", f"stack(2, {start_column}, 1, {end_column}, -1) AS (start, turn)"
        )
        return boundaries_df.withColumn("end", col("start"))

    return union_by_name(
        [
            unpivot_boundaries(lifetimes_df, "start", "end"),
            unpivot_boundaries(closed_silences_df, "heard_again", "last_heard"),
        ]
    )


def _find_silences(
    intervals_df: DataFrame, max_broker_time: int, timeout: int
) -> DataFrame:
    """Return the gaps longer than `timeout` that lie outside the known active intervals.

    A sender has at most a few intervals per time bucket.
    """
    sender_window = Window.partitionBy("sender").orderBy("start")
    gaps_df = intervals_df.select(
        "sender",
        F.max("end").over(sender_window).alias("last_heard"),
        lead("start").over(sender_window).alias("heard_again"),
        coalesce(F.sum("turn").over(sender_window), lit(0)).alias("depth"),
    )
    gap_micros = coalesce(
        unix_micros("heard_again"), lit(max_broker_time)
    ) - unix_micros("last_heard")
    return gaps_df.filter((col("depth") == 0) & (gap_micros > timeout)).drop("depth")


def _compute_changes(stored_df: DataFrame, detected_df: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that turn `stored_df` into `detected_df`."""
    old_df = stored_df.selectExpr(
        "sender", "last_heard", "heard_again AS stored_end", "true AS is_stored"
    )
    joined_df = detected_df.withColumn("is_found", lit(True)).join(
        old_df, ["sender", "last_heard"], "full"
    )
    changed_df = joined_df.filter(
        "is_stored IS NULL OR is_found IS NULL OR heard_again IS DISTINCT FROM stored_end"
    )
    return changed_df.select(
        *_SILENCE_SCHEMA.names, isnull("is_found").alias(TOMBSTONE_COLUMN)
    )
