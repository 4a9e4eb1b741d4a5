"""Enforce a feed's allowed lateness, with a result that does not depend on batch sizes.

Spark's watermark advances only between micro-batches, so which rows it drops depends on the
batch boundaries. Here each record is compared with the preceding records of its own partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, timestamp_micros, when

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.columns import map_lookup
from roadlake.operators.decoding import decode
from roadlake.operators.lag import with_lag
from roadlake.operators.validation import PROVENANCE_COLUMNS, VALID
from roadlake.sources.lake import Lake
from roadlake.sources.topics import Broker, PartitionPosition
from roadlake.streaming.dedupe import DedupePipeline, run_dedupe_pipelines
from roadlake.streaming.intake import Intake
from roadlake.streaming.landing import dated, get_date_partitioned_table

LATE = "late"


def land_on_time_feeds(
    broker: Broker,
    lake: Lake,
    feeds: Sequence[Feed] = FEEDS,
    *,
    every: str | None = None,
    drain: bool = False,
    forget_ids_after: int | None = None,
) -> dict[Feed, DataFrame]:
    """Write the first on-time message for each record id to each feed's table, and return the tables.

    A record is late if its event time is more than the feed's delay behind the latest event time at a lower
    offset of its partition. Messages without an id or a parseable timestamp are dropped. Counts of both are
    logged. Rows keep their provenance columns. Event-time progress and deduplication state survive a restart.
    See `land_validated` for the options.
    """
    pipelines = {
        feed: DedupePipeline(
            _intake(broker, lake, feed),
            get_date_partitioned_table(lake, feed),
            dated,
            forget_ids_after,
        )
        for feed in feeds
    }
    run_dedupe_pipelines(list(pipelines.values()), every=every, drain=drain)
    return {
        feed: pipeline.table.read(pipeline.intake.rows.drop("verdict").schema)
        for feed, pipeline in pipelines.items()
    }


def land_on_time_feed(
    broker: Broker, lake: Lake, feed: Feed, **options: str | int | None
) -> DataFrame:
    """Run `land_on_time_feeds` for a single feed and return its table."""
    return land_on_time_feeds(broker, lake, [feed], **options)[feed]


def _intake(broker: Broker, lake: Lake, feed: Feed) -> Intake:
    def flag_late_records(
        batch_df: DataFrame, positions: Mapping[int, PartitionPosition]
    ) -> DataFrame:
        max_event_times = {
            str(partition): pos.event_time
            for partition, pos in positions.items()
            if pos.event_time is not None
        }
        high_water_mark = (
            timestamp_micros(
                map_lookup(max_event_times, col("msg_partition").cast("string"))
            )
            if max_event_times
            else None
        )
        is_valid = col("verdict") == VALID
        verdict = when(col("lag") > feed.delay, LATE).otherwise(VALID)
        classified_df = with_lag(batch_df.filter(is_valid), high_water_mark).withColumn(
            "verdict", verdict
        )
        return classified_df.drop("lag").unionByName(batch_df.filter(~is_valid))

    records_df = decode(
        broker.stream(lake.spark, feed.topic),
        feed.fields,
        PROVENANCE_COLUMNS,
        feed.source_tz,
    )
    parse_verdict = when(isnull("id") | isnull("timestamp"), "unreadable").otherwise(
        VALID
    )
    return Intake(
        broker,
        lake,
        feed.table,
        feed.topic,
        records_df.withColumn("verdict", parse_verdict),
        flag_late_records,
    )
