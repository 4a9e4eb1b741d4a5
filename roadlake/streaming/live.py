"""Shared framework for event-time streaming jobs.

A job first stages each topic as clean records: on time, deduplicated by id, and ordered by broker
time. It then reads those records with a watermark. Since an on-time record is always close to its broker
time, neither clock skew nor a partition that is read ahead can make a valid record appear late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from roadlake.feeds import FEEDS, HEADER_FIELDS, Feed, Field, declared
from roadlake.functions.clock import SECOND, elapsed_micros
from roadlake.functions.columns import any_of
from roadlake.operators.decoding import decode, with_event_time_watermark
from roadlake.operators.validation import VALID
from roadlake.sources import files
from roadlake.sources.lake import Lake
from roadlake.sources.tables import BatchTable
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS, Broker, PartitionPosition
from roadlake.streaming.dedupe import DedupePipeline, run_dedupe_pipelines
from roadlake.streaming.flows import BatchHandler, Flow, run
from roadlake.streaming.intake import Intake

END_OF_TIME = datetime(9999, 12, 31, tzinfo=UTC)


@dataclass(frozen=True)
class LiveSettings:
    """Run settings for an event-time job.

    Attributes:
        every: The trigger interval of a long-running job. By default the job processes available data
            and returns, leaving pending state in the checkpoint for the next run.
        drain: Treat the topics as ended and flush all pending state. Use this for bounded
            input or to retire a job: a drained job fails on any later message.
        forget_ids_after: The retention of record ids in the deduplication state. Unlimited by default.
        feeds: The feeds with their topics and source time zones, such as those of a `Site`.
    """

    every: str | None = None
    drain: bool = False
    forget_ids_after: int | None = None
    feeds: Sequence[Feed] = FEEDS

    def __post_init__(self) -> None:
        if self.every and self.drain:
            raise ValueError("a job that keeps running cannot be drained")

    def patience(self, feed: Feed) -> int:
        """Return the watermark delay: just over twice the feed's delay, since clocks can be skewed either way."""
        return 2 * declared(self.feeds, feed).delay + SECOND


def is_data_record() -> Column:
    """Return a predicate that excludes the end-of-stream sentinel row of a drained stream."""
    return col("timestamp") < lit(END_OF_TIME)


def classify_timeliness(
    messages_df: DataFrame, feed: Feed, fields: Sequence[Field]
) -> DataFrame:
    """Decode each message into its arrival-order columns, header and `fields`, and add a `verdict`.

    The verdict is `unreadable` if the id, device or event time is missing, and `untimely` if the event time
    is more than the feed's delay before or after the broker time.
    """
    unreadable_case = when(
        any_of(isnull(header_field.name) for header_field in HEADER_FIELDS),
        "unreadable",
    )
    verdict = unreadable_case.when(
        F.abs(elapsed_micros("timestamp", "broker_time")) > feed.delay, "untimely"
    ).otherwise(VALID)
    return decode(
        messages_df, [*HEADER_FIELDS, *fields], ARRIVAL_ORDER_COLUMNS, feed.source_tz
    ).withColumn("verdict", verdict)


@dataclass
class LiveJob:
    """An event-time job that writes the lake table `table`."""

    broker: Broker
    lake: Lake
    table: str
    settings: LiveSettings
    _inputs: list[DedupePipeline] = field(default_factory=list, init=False)

    def records(
        self,
        feed: Feed,
        fields: Sequence[Field],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Subscribe to a feed and return its clean records as a watermarked stream.

        The first on-time record for each id goes through `transform`, which may filter rows but must keep
        `timestamp`. If the job is drained, the stream ends with a sentinel row for which `is_data_record` is false.
        """
        spark, feed, stage_name = (
            self.lake.spark,
            declared(self.settings.feeds, feed),
            f"{self.table}_{feed.name}",
        )
        is_drained = files.exists(spark, self._drained_mark)

        def check_no_data_after_drain(
            batch_df: DataFrame, _: Mapping[int, PartitionPosition]
        ) -> DataFrame:
            if is_drained and not batch_df.isEmpty():
                raise RuntimeError(
                    f"{self.table} was drained, but {feed.topic} has new messages"
                )
            return batch_df

        def prepare_output(deduped_df: DataFrame) -> DataFrame:
            return transform(deduped_df.drop("verdict", *ARRIVAL_ORDER_COLUMNS))

        classified_df = classify_timeliness(
            self.broker.stream(spark, feed.topic), feed, fields
        )
        intake = Intake(
            self.broker,
            self.lake,
            stage_name,
            feed.topic,
            classified_df,
            check_no_data_after_drain,
        )
        staging_table = BatchTable(spark, self.lake.staging(stage_name))
        self._inputs.append(
            DedupePipeline(
                intake, staging_table, prepare_output, self.settings.forget_ids_after
            )
        )
        return with_event_time_watermark(
            staging_table.stream(prepare_output(classified_df).schema),
            self.settings.patience(feed),
        )

    def fix(self, name: str, value: int) -> None:
        """Persist a setting that the job's state depends on at first start, and raise if it changes later."""
        spark = self.lake.spark
        setting_path = self.lake.staging(f"{self.table}_{name}")
        if not files.has_visible_entries(
            spark, f"{self.lake.checkpoint(self.table)}/offsets"
        ) or not files.exists(spark, setting_path):
            files.write_text(spark, setting_path, str(value))
        elif (stored_value := files.read_text(spark, setting_path)) != str(value):
            raise ValueError(
                f"{self.table} was started with {name}={stored_value} and cannot go on with {value}"
            )

    def run(
        self,
        results_df: DataFrame,
        batch_handler: BatchHandler | None = None,
        mode: str = "append",
    ) -> None:
        """Run all stages. Without a `batch_handler`, `results_df` is appended to the job's table."""
        output_flows = [
            Flow(
                results_df,
                self.lake.data(self.table),
                self.lake.checkpoint(self.table),
                batch_handler,
                mode,
            )
        ]
        if self.settings.drain:
            run_dedupe_pipelines(self._inputs, drain=True)
            self._mark_end()
            run(output_flows)
        else:
            run_dedupe_pipelines(self._inputs, output_flows, every=self.settings.every)

    @property
    def _drained_mark(self) -> str:
        return self.lake.staging(f"{self.table}_drained")

    def _mark_end(self) -> None:
        """Mark the job as drained and append an end-of-stream sentinel row to each input.

        The sentinel's timestamp advances the watermark past all records; its non-null device id passes null filters.
        """
        spark = self.lake.spark
        files.write_text(spark, self._drained_mark, "")
        sentinel_df = (
            spark.range(1, numPartitions=1)
            .select(lit(""), lit(END_OF_TIME))
            .toDF("device_id", "timestamp")
        )
        for pipeline in self._inputs:
            pipeline.table.append(sentinel_df, pipeline.table.next_batch())
