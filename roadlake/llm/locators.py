"""Fetch Parquet rows by file path and row index, without shuffling unrequested rows.

The requested rows of each file are encoded in bitmaps, one bit per row. The bitmaps are broadcast and
used to filter the scan. Files are processed in batches, so the bitmaps in use stay small regardless
of table size, and each file is read at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    expr,
    getbit,
    struct,
    substring,
)

from roadlake.functions.columns import floor_div, salt
from roadlake.sources.scratch import materialize, new_scratch_path

# Spark's bitmaps take 4 KiB each.
_BITMAP_ROWS = 1 << 15
_BITMAP_KEY = ["file", "span"]


def locator() -> Column:
    """Return a struct of the file path (`file`) and row index (`row`) for each row of a Parquet scan."""
    return expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias("locator")


def fetch_rows(
    source: DataFrame, locators: DataFrame, bitmaps_per_batch: int = 8192
) -> DataFrame:
    """Return the `source` rows referenced by `locators`, as `locator` and a `content` struct of all columns.

    `source` must be a plain Parquet scan. Locators are deduplicated, and null or unmatched ones are
    ignored. Each batch has about `bitmaps_per_batch` bitmaps. Batches of up to twice that size (64 MiB
    by default) are broadcast; larger ones fall back to a shuffle hash join.
    """
    positions = (
        locators.select(*_bitmap_position()).distinct().repartition(*_BITMAP_KEY)
    )
    bitmaps = materialize(
        positions.groupBy(_BITMAP_KEY).agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    num_batches = max(-(-bitmaps.count() // bitmaps_per_batch), 1)
    output_path = new_scratch_path(source.sparkSession, "fetched")
    for batch_idx in range(num_batches):
        batch = bitmaps.filter(salt("file", count=num_batches) == batch_idx)
        bitmap_counts = dict(batch.groupBy("file").count().collect())
        rows = source.filter(col("_metadata.file_path").isin(list(bitmap_counts)))
        rows = rows.select(locator(), struct("*").alias("content"))
        lookup = (
            broadcast(batch)
            if sum(bitmap_counts.values()) <= 2 * bitmaps_per_batch
            else batch.hint("shuffle_hash")
        )
        matched = (
            rows.select("*", *_bitmap_position())
            .join(lookup, _BITMAP_KEY)
            .filter(_is_bit_set())
        )
        matched.select(*rows.columns).write.mode("append").parquet(output_path)
    return source.sparkSession.read.schema(rows.schema).parquet(output_path)


def _bitmap_position() -> list[Column]:
    row = col("locator.row")
    return [
        col("locator.file"),
        floor_div(row, _BITMAP_ROWS).alias("span"),
        (row % _BITMAP_ROWS).alias("bit"),
    ]


def _is_bit_set() -> Column:
    byte = conv(F.hex(substring("bitmap", floor_div("bit", 8) + 1, 1)), 16, 10).cast(
        "int"
    )
    return getbit(byte, col("bit") % 8) == 1
