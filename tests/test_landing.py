"""Streaming integration tests for the landing jobs, covering restarts, replays and failures."""

from __future__ import annotations

import logging
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from roadlake.analytics.consumer_lag import consumer_lag
from roadlake.feeds import EMERGENCY, GPS, VEHICLE
from roadlake.functions.clock import HOUR
from roadlake.operators.decoding import ingest
from roadlake.sources.catalog import crawl
from roadlake.streaming.flows import run
from roadlake.streaming.landing import (
    archive_topic,
    land_feeds,
    land_validated,
    read_quarantine,
    build_table_flow,
)
from roadlake.streaming.lateness import land_on_time_feed
from tests.builders import (
    at,
    collect_row_counts,
    delete_last_commit,
    message,
    record,
    collect_tuples,
)
from tests.comparison import get_physical_plan


def gps(record_id, seconds=0, arrives=0, partition=0, **fields):
    return message(GPS.topic, record(record_id, seconds, **fields), arrives, partition)


def ids(df):
    return Counter(record_id for (record_id,) in collect_tuples(df, "id"))


def test_landing_is_exactly_once_across_restarts_and_crashes(log, lake):
    log.send(gps("a", 3600), gps("a", 3600), message(VEHICLE.topic, record("other")))
    assert ids(land_feeds(log.broker, lake, [GPS])[GPS]) == {"a": 2}
    log.send(gps("late"), message(GPS.topic, "no JSON"))
    assert ids(land_feeds(log.broker, lake, [GPS])[GPS]) == {"a": 2, "late": 1, None: 1}
    delete_last_commit(lake.checkpoint(GPS.table))
    assert ids(land_feeds(log.broker, lake, [GPS])[GPS]) == {"a": 2, "late": 1, None: 1}


def test_rejects_fresh_checkpoint_for_existing_table(log, lake):
    log.send(gps("a"))
    flow = build_table_flow(
        ingest(log.broker.stream(lake.spark, GPS.topic), GPS), lake, GPS.table
    )
    run([flow])
    with pytest.raises(ValueError, match="fresh checkpoint"):
        run([replace(flow, checkpoint=lake.checkpoint("other"))])


def test_feed_failure_fails_job_and_stops_other_streams(log, lake):
    log.send(gps("a"), message(VEHICLE.topic, record("b")))
    failing_col = (
        when(col("msg_offset") == 0, raise_error("broken feed"))
        .otherwise(0)
        .alias("poison")
    )
    with pytest.raises(StreamingQueryException, match="broken feed"):
        land_feeds(
            log.broker,
            lake,
            [VEHICLE, GPS, EMERGENCY],
            every="1 second",
            lineage=[failing_col],
        )
    assert not lake.spark.streams.active


@pytest.mark.parametrize("land", [land_feeds, land_validated])
def test_job_with_trigger_interval_runs_until_stopped(log, lake, land):
    schema = ingest(log.broker.stream(lake.spark), GPS).schema
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(land, log.broker, lake, [GPS], every="200 milliseconds")
        try:
            for record_id in "ab":
                log.send(gps(record_id))
                while record_id not in ids(lake.read(GPS.table, schema)):
                    assert time.monotonic() < deadline and not job.done()
        finally:
            for query in lake.spark.streams.active:
                query.stop()
        assert ids(job.result()[GPS]) == {"a": 1, "b": 1}


@pytest.mark.parametrize("by_day", [False, True])
def test_path_and_catalog_reads_ignore_uncommitted_files(log, lake, by_day):
    log.send(gps("a"))
    landed_df = land_feeds(log.broker, lake, [GPS], by_day=by_day)[GPS]
    output_dir = lake.data(GPS.table) + ("/event_date=2025-03-17" if by_day else "")
    landed_df.drop("event_date").write.mode("append").parquet(output_dir)
    assert ids(lake.spark.read.parquet(f"{output_dir}/*.parquet")) == {"a": 2}
    assert ids(lake.read(GPS.table)) == {"a": 1}
    crawl(lake, f"after_a_crash_{by_day}")
    assert ids(lake.spark.table(f"after_a_crash_{by_day}.{GPS.table}")) == {"a": 1}


@pytest.mark.parametrize("forget_ids_after", [None, HOUR])
def test_validated_landing_keeps_first_valid_record_and_is_idempotent(
    log, lake, forget_ids_after
):
    def run_landing():
        return land_validated(
            log.broker, lake, [GPS], forget_ids_after=forget_ids_after
        )[GPS]

    log.send(
        gps("a", speed="fast"),
        gps("a", arrives=2, speed=2),
        gps("a", arrives=1, speed=1),
    )
    run_landing()
    log.send(
        gps("a", arrives=3, speed=3),
        gps("b", -86400, arrives=4, speed=4),
        message(GPS.topic, None, 5),
    )
    run_landing()
    delete_last_commit(lake.checkpoint(GPS.table))
    assert collect_row_counts(run_landing(), "id", "speed") == {
        ("a", 1): 1,
        ("b", 4): 1,
    }
    rejected = collect_row_counts(
        read_quarantine(lake), "topic", "msg_offset", "verdict"
    )
    assert rejected == {(GPS.topic, 0, "type_mismatch"): 1, (GPS.topic, 5, "empty"): 1}


def test_bounded_state_deduplicates_within_ttl_and_keeps_late_new_ids(log, lake):
    def send_and_land(*arrivals):
        log.send(
            *(gps(record_id, arrives=hours * 3600) for record_id, hours in arrivals)
        )
        return ids(land_validated(log.broker, lake, [GPS], forget_ids_after=HOUR)[GPS])

    assert send_and_land(
        ("near", 0.9), ("near", 1.1), ("far", 0), ("far", 5), ("edge", 5.5)
    ) == {"near": 1, "far": 2, "edge": 1}
    assert send_and_land(("edge", 6.5), ("newest", 50))["edge"] == 1
    assert send_and_land(("backdated", 0))["backdated"] == 1


def test_validated_landing_reads_each_message_once_and_supports_partition_pruning(
    log, lake, caplog
):
    log.send(gps("today"), gps("yesterday", -86400), message(GPS.topic, "no JSON"))
    with caplog.at_level(logging.INFO, "roadlake"):
        land_validated(log.broker, lake, [GPS])
    assert (
        "gps_data_intake/released: batch 0 read 3 rows" in caplog.text
        and "2 valid, 1 malformed" in caplog.text
    )
    crawl(lake, "pruned")
    single_day_df = lake.spark.sql(
        "SELECT * FROM pruned.gps_data WHERE event_date = '2025-03-16'"
    )
    assert single_day_df.columns == [
        *(field.name for field in GPS.fields),
        "event_date",
    ] and ids(single_day_df) == {"yesterday": 1}
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(single_day_df)
    assert collect_tuples(
        lake.spark.table("pruned.quarantine"), "topic", "payload"
    ) == [(GPS.topic, b"no JSON")]


def test_consumer_lag_uses_only_committed_offsets(log, lake):
    log.send(gps("a"), gps("b", partition=1))
    log.send(
        message(GPS.topic, "four", 10),
        message(GPS.topic, None, 20),
        message("unlanded", "xy", 70),
    )
    land_feeds(log.broker, lake, [GPS])
    delete_last_commit(lake.checkpoint(GPS.table))
    assert sorted(collect_tuples(consumer_lag(log.broker, lake))) == [
        (GPS.topic, 0, 0, 3, 2, 4, at(10), 60_000_000),
        (GPS.topic, 1, 1, 1, 0, 0, None, 0),
        ("unlanded", 0, None, 4, 1, 2, at(70), 0),
    ]


def test_lateness_is_tracked_per_partition_across_restarts(log, lake):
    log.send(gps("newest", 1000), gps("on the limit", 880), gps("late", 879.999999))
    land_on_time_feed(log.broker, lake, GPS)
    log.send(
        gps("still late", 100),
        gps("elsewhere", 100, partition=1),
        gps("newest", 1001),
        gps("late", 990),
    )
    landed_df = land_on_time_feed(log.broker, lake, GPS)
    expected = {"newest": 1000, "on the limit": 880, "elsewhere": 100, "late": 990}
    assert collect_row_counts(landed_df, "id", "timestamp") == {
        (record_id, at(seconds)): 1 for record_id, seconds in expected.items()
    }


def test_replay_reads_all_messages_from_each_partition_start_offset(log, lake):
    message_args = [
        ("too early", 5, 0),
        ("first", 10, 0),
        (" older ", 7, 0),
        (b"\xff", 11, 0),
        ("idle partition", 1, 1),
    ]
    log.send(*(message("notes", *args) for args in message_args))
    archive_df = archive_topic(log.broker, lake, "notes", since=at(10))
    assert collect_row_counts(archive_df, "msg_offset", "payload") == {
        (1, "first"): 1,
        (2, " older "): 1,
        (3, None): 1,
    }
