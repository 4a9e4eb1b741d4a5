"""Data quality checks for landed tables: null columns, missing feeds, out-of-range values and broken images."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    char_length,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    unix_micros,
    when,
)

from roadlake.feeds import TICK_KEY, Feed
from roadlake.functions.clock import utc_date
from roadlake.functions.columns import any_of, finite_or_null
from roadlake.functions.measures import VALID_RANGES, is_valid_reading
from roadlake.operators.frames import drop_null_rows, union_by_name
from roadlake.operators.sequences import Ordering, aggregate_runs
from roadlake.operators.snapshots import parse_frame_id

# Each value is unpivoted into whichever of these columns holds it losslessly, so comparisons are exact.
_VALUE_COLUMN_TYPES = {"text": "string", "whole": "long", "real": "double"}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count, exact distinct count and maximum string length per table and column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    cells = union_by_name(_unpivot_cells(name, df) for name, df in tables.items())
    value_counts = cells.groupBy("table_name", "column_name", *_VALUE_COLUMN_TYPES).agg(
        F.sum("rows").alias("rows")
    )
    has_value = any_of(isnotnull(name) for name in _VALUE_COLUMN_TYPES)
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(when(~has_value, col("rows"))).alias("null_rows"),
        count_if(has_value).alias("distinct_values"),
        F.max(char_length("text")).alias("max_length"),
    )


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count null row per column so that empty tables still appear."""

    def build_cell_struct(name: str, dtype: str) -> Column:
        value_cols = {
            field: lit(None).cast(field_type)
            for field, field_type in _VALUE_COLUMN_TYPES.items()
        }
        if dtype in ("float", "double"):
            value_cols["real"] = col(name).cast("double")
        elif dtype in ("int", "bigint", "timestamp"):
            value_cols["whole"] = (
                unix_micros(name) if dtype == "timestamp" else col(name).cast("long")
            )
        else:
            value_cols["text"] = col(name).cast("string")
        return struct(
            lit(name).alias("column_name"),
            *(value.alias(field) for field, value in value_cols.items()),
        )

    cells = df.select(
        inline(array(*(build_cell_struct(*column) for column in df.dtypes))),
        lit(1).alias("rows"),
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    return union_by_name([cells, placeholders]).withColumn(
        "table_name", lit(table_name)
    )


def completeness(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the ticks present in any feed, in each feed and in all feeds, per device and UTC date."""
    feed_bits = {feed: 1 << index for index, feed in enumerate(tables)}
    tagged_dfs = (
        df.select(*TICK_KEY, lit(feed_bits[feed]).alias("feeds"))
        for feed, df in tables.items()
    )
    feed_ticks = drop_null_rows(union_by_name(tagged_dfs), *TICK_KEY)
    ticks = feed_ticks.groupBy(*TICK_KEY).agg(bit_or("feeds").alias("feeds"))
    return ticks.groupBy("device_id", utc_date("timestamp").alias("event_date")).agg(
        count("*").alias("ticks"),
        *(
            count_if(col("feeds").bitwiseAND(bit) != 0).alias(f"{feed.name}_ticks")
            for feed, bit in feed_bits.items()
        ),
        count_if(col("feeds") == sum(feed_bits.values())).alias("complete_ticks"),
    )


def out_of_range_readings(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per reading outside its valid physical range, with the reason. Requires no shuffle."""

    def check_range(measure: str) -> Column:
        reading = finite_or_null(measure)
        lower_bound, _ = VALID_RANGES[measure]
        reason = (
            when(reading.isNull(), "not_finite")
            .when(reading < lower_bound, "too_low")
            .otherwise("too_high")
        )
        return struct(
            lit(measure).alias("field"),
            reading.alias("reading"),
            when(~is_valid_reading(measure), reason).alias("problem"),
        )

    def find_violations(feed: Feed, df: DataFrame) -> DataFrame:
        measures = [name for name in df.columns if name in VALID_RANGES]
        invalid_rows = df.filter(any_of(~is_valid_reading(name) for name in measures))
        check_results = inline(array(*(check_range(name) for name in measures)))
        return drop_null_rows(
            invalid_rows.select(
                lit(feed.name).alias("feed"), "id", *TICK_KEY, check_results
            ),
            "problem",
        )

    return union_by_name(
        find_violations(feed, df)
        for feed, df in tables.items()
        if VALID_RANGES.keys() & set(df.columns)
    )


def snapshot_links(traffic: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the reference count and link state of every stored or referenced frame.

    The state is 'linked', 'dangling' (referenced but missing), 'pending' (its tick is not yet
    published) or 'orphan'. No image bytes are read.
    """
    references = drop_null_rows(
        traffic.select(parse_frame_id().alias("frame_id")), "frame_id"
    )
    stored_frames = frames.select("frame_id", "tick_id", lit(True).alias("stored"))
    reference_count = count("*") - count("stored")
    state = (
        when(count("stored") == 0, "dangling")
        .when(reference_count > 0, "linked")
        .when(count("tick_id") > 0, "pending")
        .otherwise("orphan")
    )
    return (
        union_by_name([references, stored_frames])
        .groupBy("frame_id")
        .agg(reference_count.alias("records"), state.alias("state"))
    )


def frozen_frame_runs(frames: DataFrame, min_frames: int = 3) -> DataFrame:
    """Return one row per run of at least `min_frames` consecutive frames from a camera with identical primary images.

    Images are hashed with SHA-256 during the scan. Frames without an image are skipped and do not end a run.
    """
    image_frames = drop_null_rows(frames, "camera_id", "captured_at").filter(
        octet_length("primary_image") > 0
    )
    digests = image_frames.select(
        "camera_id",
        "captured_at",
        "frame_id",
        sha2("primary_image", 256).alias("sha256"),
    )
    ordering = Ordering(("camera_id",), ("captured_at", "frame_id"))
    runs = aggregate_runs(
        digests,
        ordering,
        lambda prev, curr: prev["sha256"] == curr["sha256"],
        ["sha256"],
    )
    return runs.filter(col("length") >= min_frames).selectExpr(
        "camera_id",
        "first.frame_id AS first_frame_id",
        "first.captured_at AS started_at",
        "last.captured_at AS ended_at",
        "length AS frames",
        "first.sha256",
    )
