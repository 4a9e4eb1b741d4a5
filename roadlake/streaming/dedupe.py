"""Deduplicate a stream deterministically, keeping the first valid message for each record ID.

`dropDuplicates` keeps an arbitrary row among duplicates in a micro-batch, and their contents can differ.
It also shuffles every duplicate of an ID to one task. Instead, the state stores only the intake step in
which each ID was first seen, which Spark partially aggregates before the shuffle. An ID is new if that
step is in the current batch, which then keeps the earliest arrival. Later steps never contain earlier arrivals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from roadlake.functions.clock import format_interval, time_bucket
from roadlake.operators.frames import cached, union_by_name
from roadlake.operators.validation import VALID
from roadlake.sources.tables import BatchTable
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS
from roadlake.streaming.flows import Flow, run, force_state_commit
from roadlake.streaming.intake import CLOCK_COLUMN, STEP_COLUMN, Intake

_FIRST_STEP_COLUMN = "_first_step"
_EPOCH_COLUMN = "_era"


@dataclass(frozen=True)
class DedupePipeline:
    """A two-stage pipeline that loads a topic into a table with one record per ID.

    Attributes:
        prepare: Transforms the deduplicated records into the table's rows.
        forget_after: Minimum state retention for an ID, in broker time. Unlimited by default.
        account: Called with each batch's input rows, deduplicated rows and ID to write an additional table.
    """

    intake: Intake
    table: BatchTable
    prepare: Callable[[DataFrame], DataFrame]
    forget_after: int | None = None
    account: Callable[[DataFrame, DataFrame, int], None] | None = None

    def flow(self) -> Flow:
        """Build the deduplication stage, which streams the union of released rows and per-ID state updates."""
        records_df = self.intake.stream()
        valid_df = records_df.filter(col("verdict") == VALID)
        first_step = F.min(STEP_COLUMN).alias(_FIRST_STEP_COLUMN)
        if (ttl := self.forget_after) is None:
            combined_df = union_by_name(
                [records_df, valid_df.groupBy("id").agg(first_step)]
            ).withColumn(_EPOCH_COLUMN, lit(0))
        else:
            # Sliding windows span two epochs. An ID is new in the second only if it was absent from the first.
            window = F.window(
                CLOCK_COLUMN, format_interval(2 * ttl), format_interval(ttl)
            )
            epoch = time_bucket(CLOCK_COLUMN, ttl)
            grouped = valid_df.withWatermark(CLOCK_COLUMN, format_interval(0)).groupBy(
                "id", window
            )
            state_df = grouped.agg(first_step, F.min(epoch).alias(_EPOCH_COLUMN))
            state_df = state_df.filter(
                col(_EPOCH_COLUMN) > time_bucket("window.start", ttl)
            ).drop("window")
            combined_df = union_by_name(
                [records_df.withColumn(_EPOCH_COLUMN, epoch), state_df]
            )
        checkpoint = self.intake.lake.checkpoint(self.intake.name)
        return Flow(
            combined_df,
            self.table.path,
            checkpoint,
            self._handle,
            "update",
            reads_once=True,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = _get_first_seen_records(batch_df)
        with cached(batch_df, self.account is not None):
            if self.table.has(batch_id):
                force_state_commit(batch_df)
            self.table.append(self.prepare(deduped_df), batch_id)
            if self.account:
                self.account(
                    batch_df.filter(isnull(_FIRST_STEP_COLUMN)), deduped_df, batch_id
                )


def run_dedupe_pipelines(
    pipelines: Sequence[DedupePipeline],
    *downstream_stages: Sequence[Flow],
    every: str | None = None,
    drain: bool = False,
) -> None:
    """Run both stages of each pipeline and any `downstream_stages`. `drain` flushes all buffered records."""
    intake_flows = [pipeline.intake.flow() for pipeline in pipelines]
    dedupe_flows = [pipeline.flow() for pipeline in pipelines]
    if not drain:
        return run(intake_flows, dedupe_flows, *downstream_stages, every=every)
    if every:
        raise ValueError("a job that keeps running cannot be drained")
    run(intake_flows)
    for pipeline in pipelines:
        pipeline.intake.drain()
    run(dedupe_flows, *downstream_stages)


def _get_first_seen_records(batch_df: DataFrame) -> DataFrame:
    columns = [
        name
        for name in batch_df.columns
        if name
        not in ("verdict", STEP_COLUMN, CLOCK_COLUMN, _FIRST_STEP_COLUMN, _EPOCH_COLUMN)
    ]
    record = struct(
        STEP_COLUMN,
        *ARRIVAL_ORDER_COLUMNS,
        *(name for name in columns if name not in ("id", *ARRIVAL_ORDER_COLUMNS)),
    )
    is_data_record = isnull(_FIRST_STEP_COLUMN)
    per_id = batch_df.filter(~is_data_record | (col("verdict") == VALID)).groupBy(
        "id", _EPOCH_COLUMN
    )
    per_id = per_id.agg(
        F.min(when(is_data_record, record)).alias("first"),
        F.min(_FIRST_STEP_COLUMN).alias(_FIRST_STEP_COLUMN),
    )
    return (
        per_id.filter(col("first")[STEP_COLUMN] == col(_FIRST_STEP_COLUMN))
        .select("id", "first.*")
        .select(*columns)
    )
