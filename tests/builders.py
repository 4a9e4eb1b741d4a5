"""Helpers to build small test inputs and collect results. All test records are synthetic."""

from __future__ import annotations

import json
import math
import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.sources.topics import FolderBroker

START_TIME = datetime(2025, 3, 17, 8, tzinfo=UTC)
MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "broker_time": pa.timestamp("us", "UTC"),
        "sender": pa.string(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)

Payload = dict | str | bytes | None


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def record(record_id: str = "r1", seconds: float = 0, /, **fields: object) -> dict:
    """Build a record payload in the format that devices send."""
    return {
        "id": record_id,
        "device_id": "unit-1",
        "timestamp": at(seconds).replace(tzinfo=None).isoformat(),
        **fields,
    }


def message(
    topic: str,
    payload: Payload,
    seconds: float = 0,
    partition: int = 0,
    sender: str = "unit-1",
) -> dict:
    """Build a message with no offset yet and a broker time `seconds` after `START_TIME`."""
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    value = serialized.encode() if isinstance(serialized, str) else serialized
    return dict(
        topic=topic,
        msg_partition=partition,
        broker_time=at(seconds),
        sender=sender,
        msg_value=value,
    )


def make_message_table(messages: Iterable[dict], first_offset: int = 0) -> pa.Table:
    """Build an Arrow table of messages, assigning consecutive offsets in the given order."""
    rows = [
        {**msg, "msg_offset": offset}
        for offset, msg in enumerate(messages, first_offset)
    ]
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def topic(spark: SparkSession, name: str, payloads: Iterable[Payload]) -> DataFrame:
    """Build a DataFrame of one topic partition that holds the payloads in order."""
    return spark.createDataFrame(
        make_message_table(message(name, payload) for payload in payloads)
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema such as "id string, speed float"."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_tracks_df(
    spark: SparkSession, points: Iterable[tuple[str, datetime, float, float]]
) -> DataFrame:
    """Build a DataFrame of device ids, timestamps and coordinates in the vehicle table's format."""
    rows = [
        (device_id, timestamp, json.dumps(coordinates))
        for device_id, timestamp, *coordinates in points
    ]
    return make_df(
        spark, "device_id string, timestamp timestamp, location string", rows
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in DataFrame order, optionally selecting only `columns`."""
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(collect_tuples(df, *columns))


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance in km between two coordinate pairs, computed from the chord length."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, ...]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete a checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class TopicLog:
    """A file-backed topic log that a test writes one file at a time. Its `broker` reads one file per micro-batch."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.broker = FolderBroker(str(folder), {"maxFilesPerTrigger": "1"})
        self._files = 0
        self._rows = 0

    def send(self, *messages: dict) -> None:
        """Append messages at the next offsets."""
        self.deliver(make_message_table(messages, self._rows))

    def deliver(self, table: pa.Table) -> None:
        """Write a table unchanged to a new file with a later modification time than all previous files."""
        path = self.folder / f"part-{self._files}.parquet"
        pq.write_table(table, path)
        os.utime(path, (time.time(), time.time() + self._files))
        self._files += 1
        self._rows += table.num_rows
