"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from roadlake.cli import main
from roadlake.feeds import GPS, VEHICLE, WEATHER
from roadlake.plans.registry import discover_queries
from roadlake.sources.topics import FolderBroker
from tests.builders import at, message, record, collect_tuples


def test_feed_accepts_custom_topic_and_timezone(log, lake):
    log.send(message("positions", record("a")), message("positions", "no JSON", 60))
    common_args = [
        "--topics",
        str(log.folder),
        "--lake",
        lake.root,
        "--option",
        "maxFilesPerTrigger=1",
    ]
    main(
        [
            "validate",
            *common_args,
            "--feeds",
            "gps=positions",
            "--source-tz",
            "Europe/Berlin",
        ]
    )
    main(["replay", "positions", *common_args, "--since", "2025-03-17T08:01"])
    assert collect_tuples(lake.read("gps_data"), "id", "timestamp") == [
        ("a", at(-3600))
    ]
    assert collect_tuples(lake.read("positions_archive"), "payload") == [("no JSON",)]


def test_all_jobs_accept_site_topics_and_timezone(log, lake, caplog, tmp_path):
    def make_local_time_message(record_id, event_seconds, arrival_seconds):
        return message(
            "site.vehicle",
            record(record_id, 8 * 3600 + event_seconds, location=[1, 1], speed=50),
            arrival_seconds,
        )

    log.send(
        make_local_time_message("a", 0, 0),
        make_local_time_message("b", 60, 60),
        make_local_time_message("stale", -600, 70),
    )
    source_args = [
        "--topics",
        str(log.folder),
        "--feeds",
        "vehicle=site.vehicle",
        "--in-order",
    ]
    site_args = [*source_args, "--lake", lake.root, "--source-tz", "+08:00"]
    for command in (
        ["live", "speed_windows"],
        ["live", "device_states"],
        ["drop-late"],
        ["merge"],
    ):
        main([*command, *site_args])
    main(["lag", *site_args, "--output", str(tmp_path / "lag")])
    assert collect_tuples(lake.read("speed_windows"), "window_start", "records") == [
        (at(0), 2)
    ]
    assert collect_tuples(lake.read("device_states"), "timestamp") == [(at(60),)]
    assert sorted(collect_tuples(lake.read("vehicle_data"), "id", "timestamp")) == [
        ("a", at(0)),
        ("b", at(60)),
    ]
    assert ("stale", at(-600)) in collect_tuples(
        lake.read("vehicle_data_merged"), "id", "timestamp"
    )
    assert collect_tuples(
        lake.spark.read.parquet(str(tmp_path / "lag")),
        "landed_offset",
        "pending_messages",
    ) == [(2, 0)]
    assert "2 valid, 1 untimely" in caplog.text and "2 valid, 1 late" in caplog.text

    main(
        [
            "land-timely",
            *source_args,
            "--lake",
            str(tmp_path / "wrong-zone"),
            "--output",
            str(tmp_path / "hours"),
        ]
    )
    assert collect_tuples(
        lake.spark.read.parquet(str(tmp_path / "hours")),
        "local_hour",
        "landed",
        "untimely",
    ) == [(8, 0, 3)]
    assert any(
        entry.levelname == "WARNING" and "3 untimely" in entry.message
        for entry in caplog.records
    )


def test_salvage_recovers_quarantined_records_with_format_errors(log, lake):
    uppercase_keys = {
        key.upper(): value for key, value in record("shouted", speed=1).items()
    }
    castable_values = record("quoted", speed="2.5", year=2020.0, location="[1,2]")
    invalid_values = record("garbled", speed="NaN", year=2020.5, location="no fix")
    other_payloads = [
        record("quoted", speed="9"),
        record("resent", speed="1"),
        record("resent"),
        record(timestamp="soon"),
        "{",
    ]
    log.send(
        *(
            message(VEHICLE.topic, payload)
            for payload in (
                uppercase_keys,
                castable_values,
                invalid_values,
                *other_payloads,
            )
        )
    )
    main(
        [
            "validate",
            "--topics",
            str(log.folder),
            "--lake",
            lake.root,
            "--feeds",
            "vehicle",
        ]
    )
    main(["salvage", "--lake", lake.root, "--feeds", "vehicle"])
    actual = collect_tuples(
        lake.read("vehicle_data_salvaged").orderBy("id"),
        "id",
        "speed",
        "year",
        "location",
    )
    assert actual == [
        ("garbled", None, None, None),
        ("quoted", 2.5, 2020, "[1,2]"),
        ("shouted", 1, None, None),
    ]


def test_backfills_merges_and_republishes_basic_layout_lake(spark, log, lake, tmp_path):
    log.send(message(WEATHER.topic, record("a", wind_speed_kmh=5)))
    common_args = ["--lake", lake.root, "--feeds", "weather", "--topics"]
    main(["land", *common_args, str(log.folder), "--by-day"])
    log.send(message(WEATHER.topic, record("b", wind_speed_kmh=7)))
    main(["backfill", *common_args, str(log.folder)])
    main(["merge", *common_args, str(log.folder)])
    main(["republish", *common_args, str(tmp_path / "again")])
    assert collect_tuples(
        lake.read("weather_data_repaired"), "id", "wind_speed_kph"
    ) == [("a", 5)]
    assert sorted(collect_tuples(lake.read("weather_data_merged"), "id", "action")) == [
        ("a", "updated"),
        ("b", "inserted"),
    ]
    assert collect_tuples(
        FolderBroker(str(tmp_path / "again")).read(spark), "topic", "msg_key"
    ) == [(WEATHER.topic, b"a")]


def test_live_job_accepts_ids_after_dedup_state_expires_and_logs_progress(
    log, lake, caplog
):
    for record_id, seconds in [
        ("a", 0),
        ("a", 60),
        ("b", 10 * 3600),
        ("c", 11 * 3600),
        ("a", 12 * 3600),
    ]:
        log.send(message(GPS.topic, record(record_id, seconds), seconds))
    common_args = [
        "--topics",
        str(log.folder),
        "--lake",
        lake.root,
        "--option",
        "maxFilesPerTrigger=1",
    ]
    main(
        ["live", "driving_sessions", *common_args, "--drain", "--forget-ids-after", "1"]
    )
    sessions = sorted(
        collect_tuples(lake.read("driving_sessions"), "started_at", "records")
    )
    assert sessions == [(at(hour * 3600), 1) for hour in (0, 10, 11, 12)]
    assert "driving_sessions: batch 0 read" in caplog.text


def test_live_join_splits_skewed_key_and_rejects_changed_part_count(log, lake):
    log.send(
        *(message(VEHICLE.topic, record(f"v{n}")) for n in range(9)),
        message(GPS.topic, record("g")),
    )
    join_args = [
        "live",
        "correlated_ticks",
        "--topics",
        str(log.folder),
        "--lake",
        lake.root,
        "--drain",
        "--join-parts",
    ]
    main([*join_args, "3"])
    assert sorted(
        collect_tuples(lake.read("correlated_ticks"), "vehicle_id", "gps_id")
    ) == [(f"v{n}", "g") for n in range(9)]
    with pytest.raises(ValueError, match="started with parts=3"):
        main([*join_args, "4"])


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        dict(
            line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
        ).keys()
        == discover_queries().keys()
    )


def test_rejects_unknown_feed(capsys):
    with pytest.raises(SystemExit):
        main(["land", "--topics", "a", "--lake", "b", "--feeds", "sonar"])
    assert "unknown feed" in capsys.readouterr().err
