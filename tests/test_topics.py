"""Tests for brokers. Kafka coverage is limited to what runs without a cluster, such as options and row schema."""

from __future__ import annotations

from collections import namedtuple
from itertools import starmap
from unittest.mock import Mock

from pyspark.sql.functions import lit

from roadlake.sources.topics import (
    MESSAGE_COLUMNS,
    MAX_TIME_MICROS,
    FolderBroker,
    KafkaBroker,
    PartitionPosition,
    from_kafka,
    to_kafka,
)
from tests.builders import at, make_df, collect_tuples

OUTGOING_MESSAGE_SCHEMA = (
    "topic string, sender string, msg_key binary, msg_value binary"
)


def test_kafka_subscribes_from_earliest_offset():
    options = KafkaBroker(
        "broker.example:9092", {"maxOffsetsPerTrigger": "5"}
    ).source_options("a", "b")
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_replay_sets_starting_timestamp_in_milliseconds():
    options = KafkaBroker("broker.example:9092").source_options(since=at(0.25))
    assert options["startingTimestamp"] == "1742198400250"
    assert "subscribePattern" in options and "startingOffsets" not in options


def test_messages_round_trip_through_kafka_schema(spark):
    sent_df = make_df(
        spark,
        OUTGOING_MESSAGE_SCHEMA,
        [("a", "unit-1", b"k", b"v"), ("a", None, None, None)],
    )
    metadata_columns = {
        "partition": lit(1),
        "offset": lit(7).cast("long"),
        "timestamp": lit(at(0)),
    }
    received_df = from_kafka(to_kafka(sent_df).withColumns(metadata_columns))
    assert tuple(received_df.columns) == MESSAGE_COLUMNS
    assert collect_tuples(received_df) == [
        ("a", 1, 7, at(0), "unit-1", b"k", b"v"),
        ("a", 1, 7, at(0), None, None, None),
    ]


def test_kafka_waits_only_for_partitions_with_backlog(monkeypatch):
    # Mock a cluster in which retention has deleted all messages in partition 2.
    topic_partition = namedtuple("Named", "topic number")
    topic_partition.partition = lambda self: self.number
    partitions = [topic_partition("a", partition_id) for partition_id in range(3)]
    beginning_offsets = dict(zip(partitions, (0, 0, 7)))
    end_offsets = dict(zip(partitions, (10, 20, 7)))
    consumer = Mock(
        partitionsFor=lambda _: list(end_offsets),
        beginningOffsets=lambda _: beginning_offsets,
        endOffsets=lambda _: end_offsets,
    )
    monkeypatch.setattr(KafkaBroker, "consumer", lambda *_: consumer)
    spark = Mock(**{"_jvm.org.apache.kafka.common.TopicPartition": topic_partition})

    def get_oldest_unread(*positions):
        positions_by_partition = dict(enumerate(starmap(PartitionPosition, positions)))
        return KafkaBroker("broker.example:9092").oldest_unread(
            spark, "a", positions_by_partition
        )

    assert get_oldest_unread((9, 100)) == -MAX_TIME_MICROS
    assert get_oldest_unread((8, 100), (18, 500)) == 100
    assert get_oldest_unread((9, 100), (18, 500)) == 500
    assert get_oldest_unread((9, 100), (19, 500)) == MAX_TIME_MICROS


def test_kafka_reads_covered_offsets_from_checkpoint(spark, tmp_path):
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets/3").write_text(
        'v1\n{"batchWatermarkMs":0}\n{"a":{"0":12,"1":0}}'
    )
    offsets_df = KafkaBroker("broker.example:9092").covered_offsets(
        spark, "a", str(tmp_path), 3
    )
    assert collect_tuples(offsets_df) == [("a", 0, 11)]


def test_folder_broker_partitions_by_topic_and_assigns_increasing_offsets(
    spark, tmp_path
):
    broker = FolderBroker(str(tmp_path))
    for values in ([b"1", b"2"], [b"3"]):
        rows = [(topic, None, None, value) for value in values for topic in "ab"]
        broker.publish(make_df(spark, OUTGOING_MESSAGE_SCHEMA, rows).coalesce(1))
    assert sorted(path.name for path in tmp_path.glob("topic=*")) == [
        "topic=a",
        "topic=b",
    ]
    assert collect_tuples(
        broker.read(spark, "a").orderBy("msg_offset"), "msg_value"
    ) == [(b"1",), (b"2",), (b"3",)]
