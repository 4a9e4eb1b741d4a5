"""Ingest topics into lake tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.clock import utc_date
from roadlake.functions.columns import ColumnLike
from roadlake.functions.payloads import payload_text
from roadlake.operators.decoding import conform, ingest
from roadlake.operators.frames import create_empty_df, union_by_name
from roadlake.operators.validation import inspect, get_rejected_records
from roadlake.session import run_concurrently
from roadlake.sources.lake import Lake
from roadlake.sources.tables import BatchTable
from roadlake.sources.topics import Broker
from roadlake.streaming.dedupe import DedupePipeline, run_dedupe_pipelines
from roadlake.streaming.flows import Flow, run
from roadlake.streaming.intake import Intake

_DATE_COLUMN = "event_date"
_QUARANTINE_SCHEMA = "topic string, broker_time timestamp, msg_partition int, msg_offset bigint, verdict string, payload binary"


def land_feeds(
    broker: Broker,
    lake: Lake,
    feeds: Sequence[Feed] = FEEDS,
    *,
    every: str | None = None,
    lossless: bool = False,
    by_day: bool = False,
    lineage: Sequence[ColumnLike] = (),
) -> dict[Feed, DataFrame]:
    """Append every message of each feed's topic to the feed's table exactly once, and return the tables.

    The feeds run concurrently, each with its own checkpoint, and the job fails if any of them fails.
    Nothing is shuffled or dropped: late, duplicate and malformed messages each produce a row.

    Args:
        broker: The broker to read the topics from.
        lake: The lake that stores the tables and checkpoints.
        feeds: The feeds to ingest, with their topics and source time zones.
        every: The trigger interval of a long-running job. By default the job processes available data and returns.
        lossless: Keep every source field instead of using the basic table schema.
        by_day: Partition the tables by `event_date`, the UTC date of the event time.
        lineage: Message columns, or expressions over them, to store before the record's own columns.
    """
    parse_messages = conform if lossless else ingest

    def build_feed_flow(feed: Feed) -> Flow:
        return build_table_flow(
            parse_messages(broker.stream(lake.spark, feed.topic), feed, lineage),
            lake,
            feed.table,
            by_day,
        )

    flows = dict(zip(feeds, run_concurrently(lake.spark, build_feed_flow, feeds)))
    run(list(flows.values()), every=every)
    return {
        feed: lake.read(feed.table, flow.rows.schema) for feed, flow in flows.items()
    }


def build_table_flow(
    rows: DataFrame, lake: Lake, table: str, by_day: bool = False
) -> Flow:
    """Build a flow that appends a stream to a lake table as Parquet."""
    rows, partition_columns = (dated(rows), [_DATE_COLUMN]) if by_day else (rows, [])
    return Flow(
        rows, lake.data(table), lake.checkpoint(table), partition_by=partition_columns
    )


def dated(rows: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of the event time."""
    return rows.withColumn(_DATE_COLUMN, utc_date("timestamp"))


def get_date_partitioned_table(lake: Lake, feed: Feed) -> BatchTable:
    """Return a feed's table, partitioned by the `event_date` column that `dated` adds."""
    return lake.batches(lake.data(feed.table), [_DATE_COLUMN])


def land_stream(
    rows: DataFrame, lake: Lake, table: str, every: str | None = None
) -> DataFrame:
    """Append any stream to a lake table, exactly once, and return the table."""
    run([build_table_flow(rows, lake, table)], every=every)
    return lake.read(table, rows.schema)


def archive_topic(
    broker: Broker,
    lake: Lake,
    topic: str,
    since: datetime | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replay a topic from a point in time into the table `<topic>_archive`, with unparsed text payloads."""
    messages_df = broker.stream(lake.spark, topic, since=since)
    payloads_df = messages_df.select(
        "msg_partition", "msg_offset", "broker_time", payload_text().alias("payload")
    )
    return land_stream(payloads_df, lake, f"{topic}_archive", every)


def land_validated(
    broker: Broker,
    lake: Lake,
    feeds: Sequence[Feed] = FEEDS,
    *,
    every: str | None = None,
    drain: bool = False,
    forget_ids_after: int | None = None,
) -> dict[Feed, DataFrame]:
    """Ingest deduplicated records with all their fields, quarantine invalid messages, and return the tables.

    The first valid message for each id is written, however late its event time, to a table partitioned by
    `event_date`. Each message is fetched and parsed once. Table and quarantine writes are idempotent across restarts.

    Args:
        every: The trigger interval of a long-running job. By default the job processes available data and returns.
        drain: Also flush records that are waiting on a partition the broker cannot confirm is idle.
        forget_ids_after: The minimum retention of record ids in the deduplication state. Unlimited by default.
    """
    pipelines = run_concurrently(
        lake.spark,
        lambda feed: _build_validation_pipeline(broker, lake, feed, forget_ids_after),
        feeds,
    )
    run_dedupe_pipelines(pipelines, every=every, drain=drain)
    return {feed: lake.records(feed) for feed in feeds}


def read_quarantine(lake: Lake) -> DataFrame:
    """Return the rejected messages of all topics, with their partition, offset, rejection reason and raw payload."""
    schema = StructType.fromDDL(_QUARANTINE_SCHEMA)
    return union_by_name(
        [
            create_empty_df(lake.spark, schema),
            *(table.read(schema) for table in lake.quarantined()),
        ]
    )


def _build_validation_pipeline(
    broker: Broker, lake: Lake, feed: Feed, forget_ids_after: int | None
) -> DedupePipeline:
    def prepare_output(deduped_df: DataFrame) -> DataFrame:
        return dated(deduped_df.select(*(field.name for field in feed.fields)))

    def write_quarantine(batch_df: DataFrame, _: DataFrame, batch_id: int) -> None:
        lake.quarantine(feed.topic).append(get_rejected_records(batch_df), batch_id)

    validated_df = inspect(broker.stream(lake.spark, feed.topic), feed)
    intake = Intake(
        broker, lake, feed.table, feed.topic, validated_df, keeps_rejects=True
    )
    return DedupePipeline(
        intake,
        get_date_partitioned_table(lake, feed),
        prepare_output,
        forget_ids_after,
        write_quarantine,
    )
