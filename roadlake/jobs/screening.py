"""Validate a batch of messages, writing valid records to per-feed tables and quarantining the rest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadlake.feeds import FEEDS, Feed
from roadlake.operators.frames import union_by_name
from roadlake.operators.validation import (
    VALID,
    inspect,
    get_rejected_records,
    get_valid_records,
)
from roadlake.session import run_concurrently
from roadlake.sources.lake import Lake
from roadlake.sources.scratch import materialize
from roadlake.sources.topics import TOPIC_PARTITION_COLUMNS


def validate_messages(
    messages_df: DataFrame, lake: Lake, feeds: Sequence[Feed] = FEEDS
) -> tuple[dict[Feed, DataFrame], DataFrame]:
    """Validate messages, then overwrite and return the `<feed>_valid` and `rejected_messages` tables.

    Each payload is parsed once. Messages from other topics are ignored, and duplicates are kept.
    """

    def validate_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
        inspected_df = materialize(
            inspect(messages_df.filter(col("topic") == feed.topic), feed)
        )
        return lake.versioned(f"{feed.name}_valid").replace(
            get_valid_records(inspected_df)
        ), get_rejected_records(inspected_df)

    valid_dfs, rejected_dfs = zip(*run_concurrently(lake.spark, validate_feed, feeds))
    return dict(zip(feeds, valid_dfs)), lake.versioned("rejected_messages").replace(
        union_by_name(rejected_dfs)
    )


def verdicts(
    valid_by_feed: Mapping[Feed, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Return each message's log position, `verdict` and (if rejected) `payload` from `validate_messages` output."""
    verdicts_df = union_by_name(
        [
            rejected_df,
            *(df.withColumn("verdict", lit(VALID)) for df in valid_by_feed.values()),
        ]
    )
    return verdicts_df.select(
        *TOPIC_PARTITION_COLUMNS, "msg_offset", "verdict", "payload"
    )
