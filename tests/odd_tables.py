"""Build two variants of a sample dataset: one with added edge-case rows and one with empty tables.

All added rows and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadlake.feeds import FEEDS
from tests.builders import message, record

# Added rows get new values in key columns and are never null in required columns.
_KEY_COLUMNS = {
    "ticks": "tick_id",
    "camera_frames": "frame_id",
    "journeys": "journey_id",
    "journey_steps": "step_no",
}
_REQUIRED_COLUMNS = {"journey_steps": {"journey_id"}}
TABLES = (*(feed.table for feed in FEEDS), *_KEY_COLUMNS, "topic_messages", "routes")

_EDGE_CASE_VALUES = {
    "device_id": ["", "ünït 🚗", "vu-0000000"],
    "timestamp": [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2000, 1, 1, tzinfo=UTC),
    ],
    "location": [
        "[90,180]",
        " [ -90 , -1.8e2 ] ",
        "[91,0]",
        '["1","2"]',
        "[1,null]",
        "[1,2,3]",
        "[]",
        "[1,2] x",
    ],
    "speed": [math.nan, math.inf, -1.0, 0.0, 250.0],
    "latitude": [999.0, math.nan, 90.0],
    "d_lat": [math.nan, math.inf],
    "elapsed_s": [0, -5, 100_000],
    "fuel_type": ["", "  DIESEL "],
    "condition": ["", " RAINY"],
    "type": [" ", "ACCIDENT "],
    "status": ["resolved ", "open"],
    "snapshot": ["", "traffic_x.jpg", "https://a.example/traffic_.jpg"],
    "description": ["", "línea\nnueva 🚑"],
    "primary_image": [b""],
    "journey_id": [-1],
}
_EDGE_CASE_PAYLOADS = (
    None,
    "",
    " \r\n",
    "{}",
    "null",
    "[1, 2]",
    '{"id": "cut',
    '{"id": "a"} and more',
    '{"id": "a"}{"id": "b"}',
    "{'id': 'a'}",
    b'{"id": "\xff"}',
    '{"id": "a", "device_id": {"twice": 1, "twice": 2}}',
    {"ID": "upper case"},
    record(
        "odd-1",
        speed="12",
        year=2020.5,
        severity=2.5,
        alarm="true",
        pressure_kpa=[1, "2"],
    ),
    record(
        "odd-2",
        1,
        speed=90,
        year=2**31,
        severity=" HIGH ",
        location=[1.5, None],
        pressure_kpa=[1, None],
    ),
    record(
        "odd-3",
        2,
        device_id=7,
        location={"lat": 1},
        severity=7,
        status=["active"],
        direction=True,
    ),
    record("odd-4", timestamp="2025-02-30T00:00:00"),
    record(
        "odd-5",
        timestamp="2025-03-17T13:45:00+05:45",
        wind_speed_kph=None,
        wind_speed_kmh=3,
        location=[],
    ),
    record(
        "odd-6",
        120,
        speed=81,
        location=[0, 0],
        air_quality_index=500,
        type="Fire",
        status=" Active",
    ),
    record(
        "odd-6",
        120,
        speed=10,
        location=[0, 0],
        air_quality_index=0,
        type="fire",
        status="resolved",
    ),
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables, adding duplicates, rows with nulls and extreme values, and malformed payloads."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_rows = (
            _make_edge_case_messages()
            if name == "topic_messages"
            else [] if name == "routes" else _make_edge_case_rows(name, table)
        )
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, target_dir / f"{name}.parquet")
    return target_dir


def write_empty_tables(source_dir: Path, target_dir: Path) -> Path:
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return target_dir


def _make_edge_case_messages() -> list[dict]:
    topics = [*(feed.topic for feed in FEEDS), "tyre_topic"]
    return [
        {**message(topic, payload, offset, partition=99), "msg_offset": offset}
        for topic in topics
        for offset, payload in enumerate(_EDGE_CASE_PAYLOADS)
    ]


def _make_edge_case_rows(table_name: str, table: pa.Table) -> list[dict]:
    rng = random.Random(table_name)
    rows = table.to_pylist()
    key_column = _KEY_COLUMNS.get(table_name)
    nullable_columns = [
        column
        for column in table.column_names
        if column != key_column and column not in _REQUIRED_COLUMNS.get(table_name, ())
    ]
    overrides = [
        (column, value)
        for column in nullable_columns
        for value in (None, *_EDGE_CASE_VALUES.get(column, ()))
    ]
    extra_rows = [
        {**rng.choice(rows), column: value} for column, value in overrides * 3
    ]
    extra_rows.append({**rows[0], **dict.fromkeys(nullable_columns)})
    if key_column:
        key_type = type(rows[0][key_column])
        extra_rows = [
            {**row, key_column: key_type(row_id)}
            for row_id, row in enumerate(extra_rows, start=2_000_000_000)
        ]
    return (
        extra_rows
        if table_name in ("camera_frames", "journeys")
        else extra_rows + extra_rows[::4]
    )
