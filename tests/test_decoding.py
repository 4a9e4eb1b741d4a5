"""Test decoding and validation of individual payloads. The invalid payloads are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from roadlake.feeds import EMERGENCY, GPS, VEHICLE, WEATHER, Feed, Field
from roadlake.operators.decoding import conform, ingest
from roadlake.operators.locations import parse_location
from roadlake.operators.validation import inspect, validate
from tests.builders import at, make_df, record, records, topic, collect_tuples

TYRE_FEED = Feed(
    "tyre",
    "tyre_topic",
    (Field("pressure", ArrayType(DoubleType())), Field("alarm", BooleanType())),
)
BLANK_PAYLOADS = [None, "", " \t\r\n"]
NON_OBJECT_PAYLOADS = [
    "plain text",
    "null",
    "12",
    '"text"',
    '[{"id": "r1"}]',
    '{"id": "r1", "speed": 1',
    '{"id": "r1", "nested": {"a": 1}',
    '{"id": "r1",}',
    '{"id": "r1"} trailing',
    '{"id": "r1"}}',
    '{"id": "r1"}{"id": "r2"}',
    '{"id": "r1", "speed": "fast"}{"id": "r2"}',
    '{"id": "r1", "speed": NaN}',
    '{"id": "r1", "speed": 01}',
    '{"id": "r1", "speed": tru}',
    '{"id": "r1" "speed": 1}',
    '{"id": "line\nbreak"}',
    "{'id': 'r1'}",
    "{id: 1}",
    b'{"id": "\xff\xfe"}',
]


def decode_column(spark, decoder, feed, column, payloads):
    return [
        value
        for (value,) in collect_tuples(
            decoder(topic(spark, feed.topic, payloads), feed), column
        )
    ]


def test_blank_and_non_object_payloads_decode_to_null_rows(spark):
    rows = collect_tuples(
        ingest(topic(spark, GPS.topic, BLANK_PAYLOADS + NON_OBJECT_PAYLOADS), GPS)
    )
    assert dict(zip(BLANK_PAYLOADS + NON_OBJECT_PAYLOADS, rows)) == dict.fromkeys(
        BLANK_PAYLOADS + NON_OBJECT_PAYLOADS, (None,) * 6
    )


@pytest.mark.parametrize(
    ("feed", "key", "cases"),
    [
        (
            VEHICLE,
            "speed",
            [
                (12, 12.0),
                (1.5, 1.5),
                ("12", None),
                (True, None),
                ([1], None),
                ({"a": 1}, None),
            ],
        ),
        (
            VEHICLE,
            "speed",
            [("NaN", None), ("Infinity", None), ("-INF", None), ("", None)],
        ),
        (
            VEHICLE,
            "year",
            [(2020, 2020), (2020.0, None), ("2020", None), (2**31, None), ("", None)],
        ),
        (
            VEHICLE,
            "make",
            [
                (" Ünï\n", " Ünï\n"),
                ("", ""),
                (7, "7"),
                (True, "true"),
                ({"a": [1]}, '{"a":[1]}'),
            ],
        ),
        (
            VEHICLE,
            "location",
            [([1.5, 2.25], "[1.5,2.25]"), ("[1, 2]", "[1, 2]"), (None, None)],
        ),
        (EMERGENCY, "severity", [(7, 7), ("High", None)]),
        (
            TYRE_FEED,
            "pressure",
            [
                ([2, None, 1.5], [2.0, None, 1.5]),
                ([], []),
                ([1, "2"], None),
                ([[1]], None),
                (1, None),
            ],
        ),
        (
            TYRE_FEED,
            "pressure",
            [([1, "NaN"], None), ([{"alarm": True}, 1], None), ([True, 2], None)],
        ),
        (TYRE_FEED, "alarm", [(False, False), ("true", None), (1, None)]),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, feed, key, cases):
    payloads = [
        {"id": "before", key: raw_value, "device_id": "after"} for raw_value, _ in cases
    ]
    rows = collect_tuples(
        ingest(topic(spark, feed.topic, payloads), feed), "id", key, "device_id"
    )
    assert rows == [("before", expected, "after") for _, expected in cases]


def test_keys_are_case_sensitive_and_top_level_only(spark):
    payloads = [
        {"ID": "a"},
        {"inner": {"id": "a"}},
        "{}",
        ' \n{ "id" : "a" , "extra" : [1] }\r\n',
    ]
    assert decode_column(spark, ingest, GPS, "id", payloads) == [None, None, None, "a"]


def test_event_times_must_be_valid_iso_timestamps(spark):
    cases = {
        "2025-03-17T08:00:00": at(0),
        "2025-03-17T08:00:00.000120": at(0.00012),
        "2025-03-17T08:00:00.5Z": at(0.5),
        "2025-03-17T16:00:00+08:00": at(0),
        "2025-03-17T07:30-0030": at(0),
        "2025-03-17T08:01": at(60),
        "2025-02-30T08:00:00": None,
        "2025-03-17T25:00:00": None,
        "17/03/2025 08:00": None,
        "2025": None,
        "20250317T080000Z": at(0),
        "20250317T1000+0200": at(0),
        "2025-03-17T08:00:00,5": at(0.5),
        "now": None,
        1742198400: None,
    }
    assert decode_column(
        spark,
        ingest,
        GPS,
        "timestamp",
        [{"timestamp": raw_value} for raw_value in cases],
    ) == list(cases.values())


def test_source_timezone_applies_only_to_timestamps_without_offset(spark):
    messages_df = topic(
        spark, GPS.topic, [record(), record(timestamp="2025-03-17T08:00:00Z")]
    )
    timestamps = collect_tuples(
        ingest(messages_df, replace(GPS, source_tz="Asia/Tokyo")), "timestamp"
    )
    assert timestamps == [(at(0) - timedelta(hours=9),), (at(0),)]


def test_only_lossless_layout_reads_wind_speed_alias(spark):
    payloads = [
        {"wind_speed_kmh": 1},
        {"wind_speed_kph": 2, "wind_speed_kmh": 3},
        {"wind_speed_kph": "4", "wind_speed_kmh": 5},
    ]
    assert decode_column(spark, conform, WEATHER, "wind_speed_kph", payloads) == [
        1,
        2,
        5,
    ]
    assert decode_column(spark, ingest, WEATHER, "wind_speed_kph", payloads) == [
        None,
        2,
        None,
    ]


def test_parses_severity_from_labels_and_integers(spark):
    cases = [
        ("Low", 1),
        (" mEDIUM ", 2),
        (3, 3),
        (4, None),
        (0, None),
        ("2", None),
        (2.0, None),
        (["low"], None),
    ]
    actual = decode_column(
        spark,
        conform,
        EMERGENCY,
        "severity",
        [{"severity": raw_value} for raw_value, _ in cases],
    )
    assert actual == [level for _, level in cases]


def test_columns_can_be_qualified_by_feed_name(spark):
    assert decode_column(spark, ingest, GPS, "gps.speed", [record(speed=3)]) == [3]


@pytest.mark.parametrize(
    ("feed", "verdict", "payloads"),
    [
        (GPS, "empty", BLANK_PAYLOADS),
        (GPS, "malformed", NON_OBJECT_PAYLOADS),
        (
            GPS,
            "missing_key",
            ["{}", record(id=None), record(timestamp=None), {"ID": "r1"}],
        ),
        (
            GPS,
            "type_mismatch",
            [
                record(speed="1"),
                record(speed="NaN"),
                record(speed=""),
                {"device_id": 7},
            ],
        ),
        (
            GPS,
            "type_mismatch",
            [record(timestamp="soon"), record(timestamp=1), record(direction=["n"])],
        ),
        (
            GPS,
            "valid",
            [
                record(),
                record(speed=-1, direction=None, year="x"),
                record(device_id="7", direction="["),
            ],
        ),
        (
            VEHICLE,
            "type_mismatch",
            [
                record(location=raw_value)
                for raw_value in ("[1,2]", [1, None], [1, "2"], ["NaN"], {})
            ],
        ),
        (
            VEHICLE,
            "type_mismatch",
            [record(year=2**31), record(year=2020.0), record(make=False)],
        ),
        (
            VEHICLE,
            "valid",
            [record(location=[]), record(location=[999, 1.5, 2]), record(year=-1)],
        ),
        (WEATHER, "type_mismatch", [record(wind_speed_kph=1, wind_speed_kmh="1")]),
        (
            EMERGENCY,
            "type_mismatch",
            [record(severity=1.5), record(severity=True), record(description=1)],
        ),
        (
            EMERGENCY,
            "valid",
            [record(severity=9), record(severity="unheard of"), record(severity=None)],
        ),
    ],
)
def test_inspect_assigns_expected_verdict(spark, feed, verdict, payloads):
    assert decode_column(spark, inspect, feed, "verdict", payloads) == [verdict] * len(
        payloads
    )


def test_validate_preserves_rejected_payloads_and_decodes_valid_records(spark):
    messages_df = topic(
        spark, EMERGENCY.topic, [b"\xff", record(severity="High", location=[1.5, 2.5])]
    )
    valid_df, rejected_df = validate(messages_df, EMERGENCY)
    assert collect_tuples(rejected_df, "msg_offset", "verdict", "payload") == [
        (0, "malformed", b"\xff")
    ]
    assert collect_tuples(
        valid_df, "msg_offset", "timestamp", "severity", "location"
    ) == [(1, at(0), 3, "[1.5,2.5]")]


def test_parse_location_accepts_only_valid_coordinate_pairs(spark):
    valid = {"[0.0,0.0]": (0, 0), " [ -90 ,\n1.8e2 ] ": (-90, 180)}
    invalid = [
        None,
        "",
        "no fix",
        "[1]",
        "[1,2,3]",
        '["1",2]',
        "[1,null]",
        "[120,14]",
        "[01,2]",
        "[1,2]x",
        "[1e999,0]",
    ]
    parsed_df = parse_location(
        make_df(spark, "location string", [(text,) for text in (*valid, *invalid)])
    )
    actual = {
        row["location"]: (row["latitude"], row["longitude"])
        for row in records(parsed_df)
    }
    assert actual == valid | dict.fromkeys(invalid, (None, None))


def test_unknown_keys_do_not_invalidate_record_or_mask_trailing_data(spark):
    # Synthetic adversarial payloads for the validator.
    json_prefix = json.dumps(record(make="7"))[:-1]
    cases = {
        f'{json_prefix}, "x": {{"a": 1, "a": 2}}}}': "valid",
        f'{json_prefix}, "model": {{"a": 1, "a": 2}}}}': "type_mismatch",
        f'{json_prefix}, "__end_of_payload__": "x", "__parse_error__": "x"}}': "valid",
        f'{json_prefix}, "__end_of_payload__": true}} garbage': "malformed",
    }
    inspected_df = inspect(topic(spark, VEHICLE.topic, cases), VEHICLE).orderBy(
        "msg_offset"
    )
    assert [verdict for (verdict,) in collect_tuples(inspected_df, "verdict")] == list(
        cases.values()
    )
