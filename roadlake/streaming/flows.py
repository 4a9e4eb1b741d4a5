"""Start and monitor checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake.operators.frames import cached
from roadlake.session import use_default_settings, temporary_settings
from roadlake.sources import files
from roadlake.sources.topics import Broker

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)
# A query copies the session config on startup, so only one may start at a time.
_start_lock = Lock()
_POLL_SECONDS = 0.5
_UNLIMITED = 2**31 - 1
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class FreshCheckpointError(ValueError):
    """Raised when a query starts from a fresh checkpoint but its output already contains data."""


@dataclass(frozen=True)
class Flow:
    """The definition of a streaming query.

    Attributes:
        rows: The streaming DataFrame.
        output: The output directory.
        checkpoint: The checkpoint directory for progress and state.
        handle: The `foreachBatch` handler, which must be idempotent because batches can be replayed.
            If omitted, rows are appended to `output` as Parquet, exactly once.
        mode: The output mode.
        partition_by: Partition columns for the default Parquet sink.
        reads_once: Set if `handle` evaluates every batch exactly once, so caching can be skipped.
    """

    rows: DataFrame
    output: str
    checkpoint: str
    handle: BatchHandler | None = None
    mode: str = "append"
    partition_by: Sequence[str] = ()
    reads_once: bool = False

    def start(self, every: str | None = None, num_flows: int = 1) -> StreamingQuery:
        """Process the available data and stop, or keep running on a trigger interval such as "10 seconds".

        The session's shuffle partitions are divided evenly among `num_flows` concurrent flows.
        """
        spark = self.rows.sparkSession
        self._check_folders(spark)
        writer = self.rows.writeStream.queryName(self.output).outputMode(self.mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        settings = _stream_settings(files.qualify_path(spark, self.checkpoint))
        with _start_lock, use_default_settings(spark, settings), temporary_settings(
            spark, _shuffle_partition_settings(spark, num_flows)
        ):
            if self.handle is None:
                return (
                    writer.format("parquet")
                    .partitionBy(*self.partition_by)
                    .start(self.output)
                )
            return writer.foreachBatch(
                self.handle if self.reads_once else self._handle_cached
            ).start()

    def _check_folders(self, spark: SparkSession) -> None:
        """Output is numbered by batch, so a fresh checkpoint would have its first batches silently skipped."""
        if files.has_visible_entries(spark, f"{self.checkpoint}/offsets"):
            return
        if files.has_visible_entries(spark, self.output) or files.has_visible_entries(
            spark, f"{self.output}/_spark_metadata"
        ):
            raise FreshCheckpointError(
                f"{self.output} already holds data but {self.checkpoint} is a fresh checkpoint; "
                "restore the checkpoint or write to a new table"
            )

    def _handle_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache and evaluate the batch once, so state is committed however often the handler reads it."""
        # This coalesce merges no partitions. It drops the batch's sort order, which can make Spark's cache fail.
        with cached(batch_df.coalesce(_UNLIMITED)) as cached_df:
            force_state_commit(cached_df)
            self.handle(cached_df, batch_id)


def force_state_commit(batch_df: DataFrame) -> None:
    """Write a micro-batch to the noop sink, since Spark only commits state when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def run(*stages: Sequence[Flow], every: str | None = None) -> None:
    """Run a job in which each stage reads the previous stage's output. Flows within a stage run concurrently.

    Without `every`, stages process the available data sequentially and the call returns. With it, all
    flows run until one is stopped. If any flow fails, the others are stopped and its error is raised.
    """
    stage_flows = [[(flow, len(stage)) for flow in stage] for stage in stages]
    for concurrent_flows in [chain(*stage_flows)] if every else stage_flows:
        queries: list[StreamingQuery] = []
        try:
            for flow, num_flows in concurrent_flows:
                queries.append(flow.start(every, num_flows))
            _await_queries(queries, until=any if every else all)
        finally:
            for query in queries:
                query.stop()


def publish_stream(
    messages: DataFrame, broker: Broker, checkpoint: str, every: str | None = None
) -> None:
    """Publish a stream of messages to their topics with at-least-once delivery."""
    run(
        [
            Flow(
                messages,
                f"{checkpoint}/published",
                checkpoint,
                lambda batch_df, _: broker.publish(batch_df),
            )
        ],
        every=every,
    )


def _await_queries(
    queries: Sequence[StreamingQuery], until: Callable[[list[bool]], bool]
) -> None:
    last_logged_batch = {query.name: -1 for query in queries}
    while True:
        terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]
        for query in queries:
            _report_progress(query, last_logged_batch)
        if until(terminated):
            return


def _report_progress(query: StreamingQuery, last_logged_batch: dict[str, int]) -> None:
    """Log each non-empty batch once and warn about rows behind the watermark, which Spark drops silently."""
    for progress in query.recentProgress:
        if progress.numInputRows and progress.batchId > last_logged_batch[query.name]:
            batch_id = last_logged_batch[query.name] = progress.batchId
            _log.info(
                "%s: batch %d read %d rows", query.name, batch_id, progress.numInputRows
            )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                _log.warning(
                    "%s: batch %d dropped %d rows as too late",
                    query.name,
                    batch_id,
                    dropped_count,
                )


def _shuffle_partition_settings(spark: SparkSession, num_flows: int) -> dict[str, str]:
    """Divide the shuffle partitions among `num_flows` flows. The count cannot change once checkpointed."""
    context = spark.sparkContext
    cores = context.defaultParallelism
    total = spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) or (
        cores if context.master.startswith("local") else max(cores, 200)
    )
    return {_SHUFFLE_PARTITIONS_CONF: str(-(-int(total) // num_flows))}


def _stream_settings(checkpoint: str) -> dict[str, str]:
    """Return the default streaming config, which stores state off-heap in RocksDB."""
    # On a local or mounted disk, the default checkpoint file manager spawns several processes per committed file.
    manager = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    return {
        **(
            {"spark.sql.streaming.checkpointFileManagerClass": manager}
            if checkpoint.startswith("file:")
            else {}
        ),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Each open state store would otherwise preallocate megabytes of disk that it may never use.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
        # Avoid a read before every state write, and use one state store per join instead of four.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
