"""Topic health reports over all messages in the retained log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import sketches, topic_health
from roadlake.sources.datasets import read_feeds
from roadlake.sources.topics import open_retained_log


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivered messages per topic and partition."""
    return topic_health.partition_stats(open_retained_log(data_dir).read(spark))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return topic_health.offset_gaps(open_retained_log(data_dir).read(spark))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered records and whether their duplicates differ."""
    return topic_health.redeliveries(open_retained_log(data_dir).read(spark))


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-to-broker latency per topic and hour."""
    return topic_health.delay_profile(open_retained_log(data_dir).read(spark))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate watermark delay would drop."""
    return topic_health.lateness_by_delay(open_retained_log(data_dir).read(spark))


def sender_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of malformed and incomplete messages per sender."""
    return topic_health.malformed_message_counts(
        open_retained_log(data_dir).read(spark)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types that producers send with the lake's schemas."""
    return topic_health.schema_drift(
        open_retained_log(data_dir).read(spark), read_feeds(spark, data_dir)
    )


def topic_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topics with the lake, reporting whether and how many times each record was ingested."""
    return topic_health.reconcile(
        open_retained_log(data_dir).read(spark), read_feeds(spark, data_dir)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: senders with at least 2% of a topic's messages."""
    return sketches.heavy_hitters(open_retained_log(data_dir).read(spark))
