"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from roadlake.analytics.tracks import fixes
from roadlake.functions.clock import utc_date, utc_hour
from roadlake.functions.columns import label
from roadlake.functions.geo import AREA_CELLS_PER_DEGREE, CELL_COLUMNS, grid_cell
from roadlake.functions.measures import is_valid_reading
from roadlake.operators.fanout import DEFAULT_VEHICLE_TYPE
from roadlake.operators.frames import drop_null_rows

# 2**14 registers take 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# Limits the rank error to 0.1% of the group size.
_RANK_ACCURACY = 1_000


def daily_device_sketches(vehicle_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of device ids for each area and UTC date."""
    sketch = hll_sketch_agg(xxhash64("device_id"), _REGISTER_BITS)
    grouped = fixes(vehicle_df).groupBy(
        *grid_cell(AREA_CELLS_PER_DEGREE), utc_date("timestamp").alias("event_date")
    )
    return grouped.agg(sketch.alias("sketch"))


def devices_per_area(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct device counts per area from daily sketches."""
    week_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches_df.select(
        *CELL_COLUMNS,
        "event_date",
        hll_sketch_estimate("sketch").alias("devices_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "devices_week"
        ),
    )


def speed_quantiles(gps_df: DataFrame) -> DataFrame:
    """Compute the exact record count and approximate p50, p85 and p99 speed per vehicle type and UTC hour of day."""
    percentiles = (50, 85, 99)
    vehicle_type = coalesce(label("vehicle_type"), lit(DEFAULT_VEHICLE_TYPE))
    quantiles = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        drop_null_rows(gps_df, "timestamp")
        .filter(is_valid_reading("speed"))
        .groupBy(
            vehicle_type.alias("vehicle_type"),
            utc_hour("timestamp").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("records"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(messages_df: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the high-volume senders in each topic.

    Includes every sender with at least `min_share` of the topic's messages and none with less than half of that.
    The frequent-items sketch has a maximum error of 3.5 / counters of the total, here a tenth of `min_share`.
    """
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("sender"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(35 / min_share)),
    )
    topics_df = (
        drop_null_rows(messages_df, "sender")
        .groupBy("topic")
        .agg(top_k.alias("top"), count("*").alias("topic_total"))
    )
    senders_df = topics_df.select(
        "topic", inline("top").alias("sender", "messages_estimate"), "topic_total"
    )
    return senders_df.filter(col("messages_estimate") >= col("topic_total") * threshold)
