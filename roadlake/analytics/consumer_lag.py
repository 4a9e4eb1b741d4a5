"""Report the landing job's consumer lag per topic partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, length, lit, when
from pyspark.sql.types import StructType

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.clock import elapsed_micros
from roadlake.operators.frames import broadcast_if_small, create_empty_df, union_by_name
from roadlake.sources import files
from roadlake.sources.lake import Lake
from roadlake.sources.scratch import materialize
from roadlake.sources.topics import TOPIC_PARTITION_COLUMNS, Broker

_LANDED_OFFSETS_SCHEMA = (
    StructType()
    .add("topic", "string")
    .add("msg_partition", "integer")
    .add("landed_offset", "long")
)


def consumer_lag(
    broker: Broker, lake: Lake, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Compute the lag of every topic partition from the landing job's checkpoints, without modifying them.

    `landed_offset` is the last offset in a committed batch, or null for a topic that is not consumed.
    Later messages are pending; each row reports their count, total bytes and earliest broker time.
    `lag_us` is the time from the oldest pending message to the latest message across all topics.
    """
    spark = lake.spark
    offset_dfs = [create_empty_df(lake.spark, _LANDED_OFFSETS_SCHEMA)]
    for feed in feeds:
        # If a job has an intake checkpoint, it holds the topic offsets; the table checkpoint only tracks staged rows.
        checkpoint_paths = map(lake.checkpoint, (f"{feed.table}_intake", feed.table))
        checkpoint = next(
            (path for path in checkpoint_paths if files.exists(spark, path)), None
        )
        if checkpoint and (
            commits := files.names(spark, f"{checkpoint}/commits", "[0-9]*")
        ):
            offset_dfs.append(
                broker.covered_offsets(
                    spark, feed.topic, checkpoint, max(map(int, commits))
                )
            )
    landed_offsets = broadcast_if_small(
        materialize(
            union_by_name(df.toDF(*_LANDED_OFFSETS_SCHEMA.names) for df in offset_dfs)
        )
    )
    is_pending = isnull("landed_offset") | (col("msg_offset") > col("landed_offset"))
    by_partition = (
        broker.read(spark)
        .join(landed_offsets, list(TOPIC_PARTITION_COLUMNS), "left")
        .groupBy(*TOPIC_PARTITION_COLUMNS, "landed_offset")
    )
    report = by_partition.agg(
        F.max("msg_offset").alias("last_offset"),
        count_if(is_pending).alias("pending_messages"),
        coalesce(F.sum(when(is_pending, length("msg_value"))), lit(0)).alias(
            "pending_bytes"
        ),
        F.min(when(is_pending, col("broker_time"))).alias("oldest_pending"),
        F.max("broker_time").alias("newest"),
    )
    lag = elapsed_micros("oldest_pending", F.max("newest").over(Window.partitionBy()))
    return report.withColumn("lag_us", coalesce(lag, lit(0))).drop("newest")
