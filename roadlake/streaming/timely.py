"""Ingest a site's on-time records, and maintain hourly metrics on the outcome of every message.

A misconfigured site time zone shows up here immediately: all records from devices that send local times are untimely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_utc_timestamp, lit, when

from roadlake.feeds import Feed
from roadlake.functions.clock import utc_date, utc_hour
from roadlake.operators.frames import union_by_name
from roadlake.operators.validation import VALID
from roadlake.session import run_concurrently
from roadlake.site import Site
from roadlake.sources.tables import BatchTable
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS, Broker
from roadlake.streaming.dedupe import DedupePipeline, run_dedupe_pipelines
from roadlake.streaming.flows import Flow
from roadlake.streaming.intake import Intake
from roadlake.streaming.landing import dated, get_date_partitioned_table
from roadlake.streaming.live import classify_timeliness

_METRICS_TABLE = "hourly_intake"
_HOURLY_KEY_COLUMNS = ("feed", "local_date", "local_hour")
_COUNT_COLUMNS = ("landed", "repeated", "untimely", "unreadable")


def land_timely(
    spark: SparkSession,
    broker: Broker,
    site: Site,
    *,
    every: str | None = None,
    drain: bool = False,
    forget_ids_after: int | None = None,
) -> DataFrame:
    """Ingest each feed's first record per id that is within the feed's delay of broker time; return `hourly_intake`.

    That table has one row per feed and local hour of broker time. It counts the messages that were
    `landed`, `repeated`, `untimely` and `unreadable`, and gives the `first_time` and `last_time` of
    the landed records. See `land_validated` for the options.
    """
    lake = site.lake(spark)

    def build_feed_pipeline(feed: Feed) -> tuple[DedupePipeline, DataFrame]:
        counts_table = BatchTable(spark, lake.staging(f"{feed.table}_tallies"))

        def write_batch_counts(
            batch_df: DataFrame, deduped_df: DataFrame, batch_id: int
        ) -> None:
            counts_table.append(
                _aggregate_hourly_counts(
                    union_by_name(
                        [batch_df, deduped_df.withColumn("verdict", lit("landed"))]
                    ),
                    feed,
                ),
                batch_id,
            )

        def prepare_output(deduped_df: DataFrame) -> DataFrame:
            return dated(deduped_df.drop(*ARRIVAL_ORDER_COLUMNS))

        classified_df = classify_timeliness(
            broker.stream(spark, feed.topic), feed, feed.readings
        )
        intake = Intake(
            broker, lake, feed.table, feed.topic, classified_df, keeps_rejects=True
        )
        pipeline = DedupePipeline(
            intake,
            get_date_partitioned_table(lake, feed),
            prepare_output,
            forget_ids_after,
            write_batch_counts,
        )
        return pipeline, counts_table.stream(
            _aggregate_hourly_counts(classified_df, feed).schema
        )

    pipelines, count_streams = zip(
        *run_concurrently(spark, build_feed_pipeline, site.feeds)
    )
    time_bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    metrics_df = (
        union_by_name(count_streams)
        .groupBy(*_HOURLY_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS), *time_bounds)
    )
    metrics_table = lake.keyed(_METRICS_TABLE, _HOURLY_KEY_COLUMNS, metrics_df.schema)
    metrics_flow = Flow(
        metrics_df,
        lake.data(_METRICS_TABLE),
        lake.checkpoint(_METRICS_TABLE),
        metrics_table.upsert,
        mode="update",
    )
    run_dedupe_pipelines(pipelines, [metrics_flow], every=every, drain=drain)
    return metrics_table.read()


def _aggregate_hourly_counts(df: DataFrame, feed: Feed) -> DataFrame:
    """Count messages by outcome per local hour. A landed record appears in `df` twice: as valid and as landed."""
    local_time = from_utc_timestamp("broker_time", feed.source_tz)
    verdict = col("verdict")
    landed_count = count_if(verdict == "landed")
    landed_event_time = when(verdict == "landed", col("timestamp"))
    counts = [
        landed_count,
        count_if(verdict == VALID) - landed_count,
        *(count_if(verdict == name) for name in _COUNT_COLUMNS[2:]),
    ]
    hourly_df = df.groupBy(
        lit(feed.name), utc_date(local_time), utc_hour(local_time)
    ).agg(*counts, F.min(landed_event_time), F.max(landed_event_time))
    return hourly_df.toDF(
        *_HOURLY_KEY_COLUMNS, *_COUNT_COLUMNS, "first_time", "last_time"
    )
