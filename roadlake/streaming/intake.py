"""Read and parse each message of a topic once, and emit the records in broker-time order.

A micro-batch may read one partition hours ahead of another, for example when processing a backlog under
a rate limit. Records from the lagging partition would then be treated as late or as duplicates. Records
are therefore buffered until the broker has no older unread message, so downstream stages see the same
order regardless of batch boundaries.

The intake advances in numbered steps. Each step writes a small progress file and then commits the
released rows as a batch. The progress file takes effect only once that batch is committed.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from roadlake.operators.frames import cached, union_by_name
from roadlake.operators.validation import VALID
from roadlake.sources import files
from roadlake.sources.lake import Lake
from roadlake.sources.tables import BatchTable
from roadlake.sources.topics import MAX_TIME_MICROS, Broker, PartitionPosition
from roadlake.streaming.flows import Flow

STEP_COLUMN = "_step"
CLOCK_COLUMN = "_clock"

VerdictFunction = Callable[[DataFrame, Mapping[int, PartitionPosition]], DataFrame]

_log = logging.getLogger(__name__)


class _PendingSegment(NamedTuple):
    """A directory of buffered records. Those with a broker time in [`since`, `until`] are still pending."""

    folder: str
    since: int
    until: int


@dataclass(frozen=True)
class IntakeProgress:
    """The progress of an intake, including cumulative message counts by verdict."""

    steps: int = 0
    batch_id: int = -1
    clock: int = 0
    positions: Mapping[int, PartitionPosition] = field(default_factory=dict)
    verdicts: Mapping[str, int] = field(default_factory=dict)
    held: Sequence[_PendingSegment] = ()


def get_released_table(lake: Lake, name: str) -> BatchTable:
    """Return the named intake's output table, whose rows include `STEP_COLUMN` and `CLOCK_COLUMN`.

    `CLOCK_COLUMN` is the broker time, clamped so that a valid row is never behind an earlier step.
    """
    return BatchTable(lake.spark, lake.staging(f"{name}_intake/released"))


def read_progress(lake: Lake, name: str) -> IntakeProgress:
    """Load the committed progress of the named intake."""
    steps = get_released_table(lake, name).next_batch()
    if not steps:
        return IntakeProgress()
    state = json.loads(
        files.read_text(lake.spark, lake.staging(f"{name}_intake/notes/{steps}"))
    )
    positions = {
        int(partition): PartitionPosition(*position)
        for partition, position in state["positions"].items()
    }
    return IntakeProgress(
        **state
        | {
            "positions": positions,
            "held": [_PendingSegment(*segment) for segment in state["held"]],
        }
    )


@dataclass
class Intake:
    """The ingestion stage of a job that depends on the order of a topic's messages.

    Attributes:
        name: Prefix for the checkpoint and for the directory in the lake's staging area.
        rows: The topic as a stream of parsed rows, with their log position, `id`, `timestamp` and `verdict`.
        judge: Validation hook that may update a batch's verdicts, given the partition positions before the batch.
        keeps_rejects: Whether to also emit rows that are not `VALID`. These are never buffered.
    """

    broker: Broker
    lake: Lake
    name: str
    topic: str
    rows: DataFrame
    judge: VerdictFunction = lambda batch_df, _: batch_df
    keeps_rejects: bool = False

    def flow(self) -> Flow:
        """Build the flow that consumes the topic."""
        checkpoint = self.lake.checkpoint(f"{self.name}_intake")
        return Flow(
            self.rows,
            get_released_table(self.lake, self.name).path,
            checkpoint,
            self._take,
            reads_once=True,
        )

    def stream(self) -> DataFrame:
        """Read the released rows as a stream."""
        schema = (
            StructType(list(self.rows.schema))
            .add(STEP_COLUMN, "long")
            .add(CLOCK_COLUMN, "timestamp")
        )
        return get_released_table(self.lake, self.name).stream(schema)

    def drain(self) -> None:
        """Flush all buffered records. Assumes that no older messages will arrive."""
        if self._progress.held:
            self._step(self._progress, MAX_TIME_MICROS, [])

    @cached_property
    def _progress(self) -> IntakeProgress:
        return read_progress(self.lake, self.name)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._progress.batch_id:
            return
        broker_micros = unix_micros("broker_time")
        is_valid = col("verdict") == VALID
        with cached(batch_df), cached(
            self.judge(batch_df, self._progress.positions)
        ) as validated_df:
            stats = validated_df.groupBy("msg_partition", "verdict").agg(
                F.count("*").alias("messages"),
                F.max("msg_offset").alias("offset"),
                F.min(broker_micros).alias("since"),
                F.max(broker_micros).alias("broker_time"),
                F.max(when(isnotnull("id"), unix_micros("timestamp"))).alias(
                    "event_time"
                ),
            )
            stats = stats.collect()
            progress = self._advanced(stats, batch_id)
            watermark = self.broker.oldest_unread(
                self.lake.spark, self.topic, progress.positions
            )
            ready_df = (
                validated_df if self.keeps_rejects else validated_df.filter(is_valid)
            )
            if pending_stats := [
                row
                for row in stats
                if row.verdict == VALID and row.broker_time >= watermark
            ]:
                min_time = min(row.since for row in pending_stats)
                max_time = max(row.broker_time for row in pending_stats)
                segment = _PendingSegment(
                    uuid4().hex, max(min_time, watermark), max_time
                )
                is_pending = is_valid & (broker_micros >= watermark)
                validated_df.filter(is_pending).write.parquet(self._folder(segment))
                ready_df, progress = ready_df.filter(~is_pending), replace(
                    progress, held=[*progress.held, segment]
                )
            self._step(progress, watermark, [ready_df])

    def _advanced(self, stats: Sequence[Row], batch_id: int) -> IntakeProgress:
        positions = dict(self._progress.positions)
        verdict_counts = Counter()
        for row in stats:
            position = PartitionPosition(row.offset, row.broker_time, row.event_time)
            positions[row.msg_partition] = position.merged(
                positions.get(row.msg_partition, position)
            )
            verdict_counts[row.verdict] += row.messages
        if verdict_counts:
            level = (
                logging.WARNING
                if 2 * verdict_counts[VALID] < verdict_counts.total()
                else logging.INFO
            )
            summary = ", ".join(
                f"{count} {verdict}" for verdict, count in verdict_counts.most_common()
            )
            _log.log(
                level,
                "%s: batch %d of %s has %s",
                self.name,
                batch_id,
                self.topic,
                summary,
            )
        verdict_counts.update(self._progress.verdicts)
        return replace(
            self._progress,
            batch_id=batch_id,
            positions=positions,
            verdicts=dict(verdict_counts),
        )

    def _step(
        self, progress: IntakeProgress, watermark: int, ready_dfs: list[DataFrame]
    ) -> None:
        """Commit `ready_dfs` together with the buffered records older than `watermark`."""
        spark = self.lake.spark
        for segment in progress.held:
            if segment.since < watermark:
                buffered_df = spark.read.schema(self.rows.schema).parquet(
                    self._folder(segment)
                )
                ready_dfs.append(
                    buffered_df.filter(
                        unix_micros("broker_time").between(segment.since, watermark - 1)
                    )
                )
        pending = [
            segment._replace(since=max(segment.since, watermark))
            for segment in progress.held
            if segment.until >= watermark
        ]
        max_broker_time = max(
            (position.broker_time for position in progress.positions.values()),
            default=0,
        )
        next_progress = replace(
            progress,
            steps=progress.steps + 1,
            held=pending,
            clock=max(progress.clock, min(max_broker_time, watermark)),
        )
        files.write_text(
            spark,
            self.lake.staging(f"{self.name}_intake/notes/{next_progress.steps}"),
            json.dumps(asdict(next_progress)),
        )
        clock = greatest("broker_time", timestamp_micros(lit(progress.clock)))
        metadata_columns = {
            STEP_COLUMN: lit(progress.steps).cast("long"),
            CLOCK_COLUMN: clock,
        }
        get_released_table(self.lake, self.name).append(
            union_by_name(ready_dfs).withColumns(metadata_columns), progress.steps
        )
        self._progress = next_progress
        if pending:
            _log.info(
                "%s: records of %d batches wait for a slower partition of %s",
                self.name,
                len(pending),
                self.topic,
            )

    def _folder(self, segment: _PendingSegment) -> str:
        return self.lake.staging(f"{self.name}_intake/held/{segment.folder}")
