"""Topics of keyed messages, backed by Kafka or a directory of Parquet files.

Both backends expose the same schema, so every job runs on either:

    topic, msg_partition, msg_offset, broker_time, sender, msg_key, msg_value

Messages to publish need `topic`, `sender`, `msg_key` and `msg_value`. If they also set `msg_partition`,
all messages for a partition must be in one task, and they are appended in that task's row order.
"""

from __future__ import annotations

import json
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from roadlake.functions.columns import ColumnLike, map_lookup
from roadlake.operators.frames import broadcast_if_small
from roadlake.session import use_default_settings
from roadlake.sources import files
from roadlake.sources.datasets import stream_parquet, table_path
from roadlake.sources.scratch import materialize

TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")
# Sort key for the arrival order of a topic's messages across partitions.
ARRIVAL_ORDER_COLUMNS = ("broker_time", "msg_partition", "msg_offset")
MESSAGE_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "broker_time",
    "sender",
    "msg_key",
    "msg_value",
)

# `topic` comes last because Spark appends partition columns after the data columns.
_FILE_SCHEMA = (
    "msg_partition int, msg_offset bigint, broker_time timestamp, sender string, "
    "msg_key binary, msg_value binary, topic string"
)
# Sentinel later than any broker time, in microseconds.
MAX_TIME_MICROS = 2**63 - 1


class PartitionPosition(NamedTuple):
    """The maximum offset, broker time and event time read from a partition. Times are in microseconds."""

    offset: int
    broker_time: int
    event_time: int | None = None

    def merged(self, other: PartitionPosition) -> PartitionPosition:
        """Return the field-wise maximum of the two positions, ignoring None."""
        return PartitionPosition(
            *(max({*pair} - {None}, default=None) for pair in zip(self, other))
        )


class Broker(ABC):
    """Interface for reading from and publishing to topics. Passing no topics reads all of them."""

    @abstractmethod
    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Read the messages currently in the topics as a batch."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, *topics: str, since: datetime | None = None
    ) -> DataFrame:
        """Stream the topics from their earliest offsets.

        With `since`, each partition starts at the first offset with a broker time at or after it.
        """

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append messages to their topics with at-least-once delivery. Raise if the write fails."""

    @abstractmethod
    def partition_count(self, spark: SparkSession, topic: str) -> int:
        """Return the number of partitions available for publishing to a topic."""

    @abstractmethod
    def oldest_unread(
        self,
        spark: SparkSession,
        topic: str,
        positions: Mapping[int, PartitionPosition],
    ) -> int:
        """Return the broker-time watermark of a stream at `positions`: every earlier message has been read.

        Return `MAX_TIME_MICROS` if all future messages will be newer than those already read.
        """

    @abstractmethod
    def covered_offsets(
        self, spark: SparkSession, topic: str, checkpoint: str, batch_id: int
    ) -> DataFrame:
        """Return the last checkpointed offset for each topic partition, up to and including `batch_id`."""


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """A broker backed by a Kafka cluster. Requires `spark-sql-kafka-0-10` on the classpath.

    Topics should use `LogAppendTime` timestamps, so that broker time never decreases within a partition.

    Attributes:
        servers: The bootstrap servers, as `host:port,host:port`.
        options: Additional connector options, such as `maxOffsetsPerTrigger`, `minPartitions` or
            `kafka.security.protocol`.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.source_options(*topics)).load()
        )

    def stream(
        self, spark: SparkSession, *topics: str, since: datetime | None = None
    ) -> DataFrame:
        options = self.source_options(*topics, since=since)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka(messages).write.format("kafka").options(**options).save()

    def partition_count(self, spark: SparkSession, topic: str) -> int:
        with closing(self.consumer(spark)) as consumer:
            return len(consumer.partitionsFor(topic))

    def oldest_unread(
        self,
        spark: SparkSession,
        topic: str,
        positions: Mapping[int, PartitionPosition],
    ) -> int:
        """Return the broker time of the slowest lagging partition. Caught-up partitions have no older messages."""
        with closing(self.consumer(spark)) as consumer:
            topic_partition = spark._jvm.org.apache.kafka.common.TopicPartition
            partitions = [
                topic_partition(topic, info.partition())
                for info in consumer.partitionsFor(topic)
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
        current_positions = (
            (tp, positions.get(tp.partition(), PartitionPosition(-1, -MAX_TIME_MICROS)))
            for tp in partitions
        )
        lagging_times = (
            pos.broker_time
            for tp, pos in current_positions
            if end_offsets[tp] > max(start_offsets[tp], pos.offset + 1)
        )
        return min(lagging_times, default=MAX_TIME_MICROS)

    def covered_offsets(
        self, spark: SparkSession, topic: str, checkpoint: str, batch_id: int
    ) -> DataFrame:
        end_offsets = json.loads(
            files.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1]
        ).get(topic, {})
        rows = [
            (topic, int(partition), end - 1)
            for partition, end in end_offsets.items()
            if end
        ]
        return spark.createDataFrame(
            rows, "topic string, msg_partition int, msg_offset long"
        )

    def consumer(self, spark: SparkSession) -> JavaObject:
        """Create a consumer for querying partition metadata, using the connector's Kafka client library."""
        client_config = {
            key.removeprefix("kafka."): value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        kafka = spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        return kafka.clients.consumer.KafkaConsumer(
            {"bootstrap.servers": self.servers, **client_config},
            deserializer,
            deserializer,
        )

    def source_options(
        self, *topics: str, since: datetime | None = None
    ) -> dict[str, str]:
        """Build the connector options for subscribing to `topics`."""
        options = {"kafka.bootstrap.servers": self.servers, "includeHeaders": "true"}
        options |= (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(round(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return {**options, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, reading the sender from the `sender` header."""
    sender = get(F.filter("headers", lambda header: header["key"] == "sender"), 0)[
        "value"
    ]
    columns = (
        "topic",
        "partition",
        "offset",
        "timestamp",
        sender.cast("string"),
        "key",
        "value",
    )
    return records.select(*columns).toDF(*MESSAGE_COLUMNS)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    header = struct(
        lit("sender").alias("key"), col("sender").cast("binary").alias("value")
    )
    column_mapping = {
        "topic": "topic",
        "msg_key": "key",
        "msg_value": "value",
        "msg_partition": "partition",
    }
    columns = (
        col(source).alias(target)
        for source, target in column_mapping.items()
        if source in messages.columns
    )
    return messages.select(*columns, array(header).alias("headers"))


@dataclass(frozen=True)
class FolderBroker(Broker):
    """A broker backed by Parquet: an archived log, or one `topic=<name>` directory per topic.

    Attributes:
        path: The directory, or a single file for read-only use.
        options: File source options, such as `maxFilesPerTrigger`. Files are processed in write
            order, which must match the offset order of each partition.
        in_order: Set if new files never contain messages older than those already in the directory.
            Otherwise one partition's files may lag far behind another's, for example when they
            are copied independently. Order-dependent jobs then wait for the slowest partition
            until they are drained.
        partitions: The number of partitions per topic, if known. Without `in_order`, jobs then
            also wait for partitions that have no files yet.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    in_order: bool = False
    partitions: int = 0

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        return _filter_topics(
            spark.read.schema(_FILE_SCHEMA).parquet(self.path), topics
        )

    def stream(
        self, spark: SparkSession, *topics: str, since: datetime | None = None
    ) -> DataFrame:
        messages = _filter_topics(
            stream_parquet(spark, self.path, _FILE_SCHEMA, self.options), topics
        )
        if since is None:
            return messages
        offset = col("msg_offset")
        start_offset = coalesce(
            F.min(when(col("broker_time") >= since, offset)), F.max(offset) + 1
        )
        start_offsets_df = materialize(
            self.read(spark, *topics)
            .groupBy(*TOPIC_PARTITION_COLUMNS)
            .agg(start_offset.alias("start"))
        )
        joined_df = messages.join(
            broadcast_if_small(start_offsets_df), list(TOPIC_PARTITION_COLUMNS), "left"
        )
        return joined_df.filter(offset >= coalesce("start", offset)).drop("start")

    def publish(self, messages: DataFrame) -> None:
        """Append one file per task and topic.

        `msg_partition` defaults to the Spark partition ID. Offsets start at the current time in
        nanoseconds, so they increase across calls without reading the existing files.
        """
        row_index = monotonically_increasing_id() % (1 << 33)
        metadata_columns = {
            "msg_partition": (
                col("msg_partition")
                if "msg_partition" in messages.columns
                else spark_partition_id()
            ),
            "msg_offset": row_index + time.time_ns(),
            "broker_time": current_timestamp(),
        }
        output_df = messages.withColumns(metadata_columns).select(*MESSAGE_COLUMNS)
        # Concurrent writers keep one file open per topic, so tasks can skip sorting by topic.
        with use_default_settings(
            messages.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
        ):
            output_df.write.mode("append").partitionBy("topic").parquet(self.path)

    def partition_count(self, spark: SparkSession, topic: str) -> int:
        return self.partitions or spark.sparkContext.defaultParallelism

    def oldest_unread(
        self,
        spark: SparkSession,
        topic: str,
        positions: Mapping[int, PartitionPosition],
    ) -> int:
        watermark = MAX_TIME_MICROS
        if not self.in_order:
            partition_ids = positions.keys() | range(self.partitions)
            watermark = min(
                (
                    positions[n].broker_time + 1 if n in positions else -MAX_TIME_MICROS
                    for n in partition_ids
                ),
                default=MAX_TIME_MICROS,
            )
        # Only a rate-limited batch can leave existing files unread.
        if positions and any(
            option.lower().endswith("pertrigger") for option in self.options
        ):
            last_read_offset = map_lookup(
                {str(n): pos.offset for n, pos in positions.items()},
                col("msg_partition").cast("string"),
            )
            unread_df = self.read(spark, topic).filter(
                coalesce(col("msg_offset") > last_read_offset, lit(True))
            )
            watermark = unread_df.agg(
                least(unix_micros(F.min("broker_time")), lit(watermark))
            ).first()[0]
        return watermark

    def covered_offsets(
        self, spark: SparkSession, topic: str, checkpoint: str, batch_id: int
    ) -> DataFrame:
        source_log = spark.read.schema("path string, batchId long").json(
            f"{checkpoint}/sources/0"
        )
        processed_files = source_log.filter(col("batchId") <= batch_id).select(
            _normalise_file_uri("path")
        )
        messages = (
            spark.read.schema(_FILE_SCHEMA)
            .parquet(self.path)
            .filter(col("topic") == topic)
        )
        max_offset = F.max("msg_offset").alias("msg_offset")
        file_offsets = (
            messages.select(_normalise_file_uri("_metadata.file_path"), "*")
            .groupBy("file", *TOPIC_PARTITION_COLUMNS)
            .agg(max_offset)
        )
        return (
            file_offsets.join(processed_files, "file", "left_semi")
            .groupBy(*TOPIC_PARTITION_COLUMNS)
            .agg(max_offset)
        )


def _normalise_file_uri(uri: ColumnLike) -> Column:
    """Collapse the slashes after the URI scheme, since Spark writes either one or three for the same file."""
    return regexp_replace(uri, ":/+", ":/").alias("file")


def _filter_topics(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    filtered_df = messages.filter(col("topic").isin(*topics)) if topics else messages
    return filtered_df.select(*MESSAGE_COLUMNS)


def open_retained_log(data_dir: str) -> FolderBroker:
    """Return a broker over the retained messages in the `topic_messages` table of `data_dir`."""
    return FolderBroker(table_path(data_dir, "topic_messages"), in_order=True)
