"""Test bitmap-based row lookup against filtering the same rows by ID."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadlake.llm.locators import fetch_rows, locator

FILE_ID_RANGES = [
    range(100_000),
    range(100_000, 100_010),
    range(100_010, 100_020),
    range(100_020, 100_030),
]
# Cover the first and last positions of bytes, bitmaps and files.
LOOKUP_IDS = [0, 7, 8, 32_767, 32_768, 65_535, 70_001, 99_999, 100_000, 100_029]


@pytest.fixture
def stored(spark, tmp_path):
    for i, ids in enumerate(FILE_ID_RANGES):
        conflicting_columns = dict.fromkeys(
            ["file", "bit", "locator"], ["x"] * len(ids)
        )
        pq.write_table(
            pa.table({"n": ids, **conflicting_columns}),
            tmp_path / f"part {i}.parquet",
            row_group_size=30_000,
        )
    return spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("lot_bitmaps", [1, 3, 8192])
def test_fetches_each_requested_row_once_regardless_of_batch_size(stored, lot_bitmaps):
    locators_df = stored.filter(col("n").isin(LOOKUP_IDS)).select(locator())
    actual = fetch_rows(stored, locators_df.union(locators_df), lot_bitmaps).collect()
    assert sorted(tuple(row.content) for row in actual) == [
        (n, "x", "x", "x") for n in LOOKUP_IDS
    ]
    assert {row.locator for row in actual} == {
        row.locator for row in locators_df.collect()
    }


def test_skips_files_without_requested_rows(spark, stored, tmp_path):
    locators_df = stored.filter("n = 5").select(locator())
    locators_df = spark.createDataFrame(locators_df.collect(), locators_df.schema)
    # Deliberately corrupt the file so that any attempt to read it as Parquet fails.
    (tmp_path / "part 2.parquet").write_bytes(b"not a table")
    assert [row.content.n for row in fetch_rows(stored, locators_df).collect()] == [5]


def test_invalid_locators_return_no_rows(spark, stored):
    existing_file = stored.select(locator()).first().locator.file
    rows = [(None,), ((existing_file, 10**9),), (("file:/gone.parquet", 0),)]
    locators_df = spark.createDataFrame(rows, "locator struct<file: string, row: long>")
    assert (
        fetch_rows(stored, locators_df).collect()
        == fetch_rows(stored, locators_df.limit(0)).collect()
        == []
    )
