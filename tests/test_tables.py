"""Tests for atomic Parquet table writes, scratch storage and the catalog."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import assert_true, col, lit

from roadlake.sources import catalog
from roadlake.sources.scratch import CHECKPOINT_DIR_CONF, materialize, get_shared_folder
from roadlake.sources.tables import TOMBSTONE_COLUMN, BatchTable
from tests.builders import collect_row_counts, make_df, collect_tuples


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    assert table.read(spark.range(0).schema).count() == 0
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert collect_row_counts(table.read(spark.range(0).schema)) == {(0,): 2, (1,): 2}


def test_uncommitted_batch_is_not_read_and_can_be_retried(spark, lake, database):
    table = lake.batches(lake.data("days"), ["day"])
    df = spark.range(4).selectExpr("id", "int(id % 2) AS day")
    table.append(df.filter("id = 0"), 0)
    catalog.crawl(lake, database)
    df.filter("id = 1").write.mode("append").partitionBy("day").parquet(table.path)
    Path(table.path, "day=0/cut-short.parquet").write_bytes(b"PAR1")
    assert (
        collect_tuples(spark.table(f"{database}.days"))
        == collect_tuples(table.read(df.schema))
        == [(0, 0)]
    )
    table.append(df.filter("id > 0"), 1)
    assert collect_row_counts(spark.table(f"{database}.days")) == collect_row_counts(df)


def test_committed_batches_are_tracked_after_log_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    for batch_id in range(10):
        table.append(spark.range(1, numPartitions=1), batch_id)
    assert (table.next_batch(), table.has(9), table.has(10)) == (10, True, False)
    assert spark.read.parquet(table.path).count() == 10


def test_version_without_commit_marker_is_ignored(spark, lake, database):
    spark.range(5).write.parquet(f"{lake.data('numbers')}/version-1")
    assert lake.read("numbers", spark.range(0).schema).isEmpty() and not catalog.crawl(
        lake, database
    )
    lake.versioned("numbers").replace(spark.range(2))
    spark.range(5).write.parquet(f"{lake.data('numbers')}/version-3")
    assert lake.read("numbers").count() == 2


def test_failed_replace_preserves_previous_version(spark, lake):
    table = lake.versioned("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(100).filter(
                assert_true(col("id") < 99, "stopped midway").isNull()
            )
        )
    assert lake.read("numbers").count() == 3
    assert table.replace(table.read().filter("id > 0")).count() == 2


def test_mixing_appends_and_versioned_writes_raises(spark, lake):
    lake.append("appended", spark.range(1))
    lake.versioned("versioned").replace(spark.range(1))
    with pytest.raises(ValueError, match="would hide"):
        lake.versioned("appended").replace(spark.range(1))
    with pytest.raises(ValueError, match="would not see"):
        lake.append("versioned", spark.range(1))


@pytest.mark.parametrize("grows", [False, True])
def test_catalog_reflects_upserts_and_deletes_across_compactions_and_replays(
    spark, lake, database, grows
):
    change_schema = f"key string, value int, {TOMBSTONE_COLUMN} boolean"
    schema = make_df(spark, change_schema, []).drop(TOMBSTONE_COLUMN).schema
    table = replace(lake.keyed("board", ["key"], schema, grows), compact_every=2)
    batches = [
        {"a": 1, "b": 1},
        {"a": 2, "c": 2},
        {"b": None},
        {},
        {"b": 4, "c": None},
        {"a": 5},
        {"c": 6},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        changes_df = make_df(
            spark,
            change_schema,
            [(key, value, value is None) for key, value in changes.items()],
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        if not batch_id:
            catalog.crawl(lake, database)
        assert (
            collect_row_counts(table.read())
            == collect_row_counts(spark.table(f"{database}.board"))
            == dict.fromkeys(expected.items(), 1)
        )
    for superseded_batch_id in range(4 if grows else 6):
        shutil.rmtree(
            f"{lake.data('board')}/batch={superseded_batch_id}", ignore_errors=True
        )
    assert dict(collect_tuples(table.read())) == expected


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or get_shared_folder(
        spark
    )
    assert all(
        checkpoint_dir.rstrip("/").removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_recrawl_detects_new_rows_columns_versions_and_tables(spark, lake, database):
    lake.append("growing", spark.range(1))
    lake.versioned("replaced").replace(spark.range(1))
    spark.range(1).write.parquet(lake.checkpoint("not_a_table"))
    Path(lake.data("still_empty")).mkdir()
    first_report_df = catalog.crawl_report(lake, database)

    lake.append("growing", spark.range(2).withColumn("note", lit("new")))
    lake.versioned("replaced").replace(
        spark.range(4).withColumn("day", col("id") % 2), partition_by=["day"]
    )
    lake.append("added", spark.range(5))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(lake.root, "data").rglob("*")
    }
    second_report_df = catalog.crawl_report(lake, database)

    assert sorted(collect_tuples(first_report_df)) == [
        ("growing", "created", 1),
        ("replaced", "created", 1),
    ]
    assert set(collect_tuples(second_report_df)) == {
        ("added", "created", 5),
        ("growing", "refreshed", 3),
        ("replaced", "refreshed", 4),
    }
    assert collect_tuples(
        catalog.describe_tables(spark, database, ["growing"]), "column_name", "ordinal"
    ) == [("id", 1), ("note", 2)]
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(lake.root, "data").rglob("*")
    }


def test_crawl_report_is_empty_for_empty_lake(lake, database):
    assert collect_tuples(catalog.crawl_report(lake, database)) == []


def test_keyed_table_returns_latest_rows_via_lake_and_catalog(spark, lake, database):
    change_schema = f"key string, value int, {TOMBSTONE_COLUMN} boolean"
    table = lake.keyed(
        "board",
        ["key"],
        make_df(spark, change_schema, []).drop(TOMBSTONE_COLUMN).schema,
    )
    table.upsert(make_df(spark, change_schema, [("a", 1, False), ("b", 1, False)]), 0)
    assert catalog.crawl(lake, database) == {"board": "created"}
    table.upsert(make_df(spark, change_schema, [("a", 2, False), ("b", None, True)]), 1)
    assert catalog.crawl(lake, database) == {"board": "refreshed"}
    assert (
        collect_tuples(lake.read("board"))
        == collect_tuples(spark.table(f"{database}.board"))
        == [("a", 2)]
    )


def test_preview_table_sorts_nulls_last(spark, lake, database):
    lake.append("values", make_df(spark, "value int", [(None,), (2,), (1,)]))
    catalog.crawl(lake, database)
    assert collect_tuples(
        catalog.preview_table(spark, database, "values", rows=2, order_by=["value"])
    ) == [(1,), (2,)]
