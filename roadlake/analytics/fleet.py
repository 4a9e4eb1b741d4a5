"""Fleet composition and per-device usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from roadlake.analytics.tracks import (
    TIMELINE_ORDERING,
    TRIP_GAP,
    is_driven,
    points,
    with_legs,
)
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import HOUR, utc_date
from roadlake.functions.columns import label
from roadlake.functions.measures import valid_reading_or_null
from roadlake.operators.frames import drop_null_rows
from roadlake.operators.sequences import Ordering, aggregate_runs, with_following

PROFILE_COLUMNS = ("make", "model", "year", "fuel_type")


def daily_usage(vehicle: DataFrame) -> DataFrame:
    """Return the point count, kilometres, driving hours and cumulative kilometres per device and UTC date.

    Each leg is attributed to its end date. Pauses and position jumps are excluded from distance and time.
    """
    driven = is_driven(TRIP_GAP)
    daily_totals = (
        with_legs(points(vehicle))
        .groupBy("device_id", utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("points"),
            F.sum(when(driven, col("leg_km")).otherwise(0.0)).alias("distance_km"),
            (F.sum(when(driven, col("leg_us")).otherwise(0)) / HOUR).alias(
                "road_hours"
            ),
        )
    )
    return daily_totals.withColumn(
        "total_km",
        F.sum("distance_km").over(
            Window.partitionBy("device_id").orderBy("event_date")
        ),
    )


def mix(vehicle: DataFrame) -> DataFrame:
    """Roll up record counts, device counts and speeds by fuel type, make and model; `depth` 0 is the grand total."""
    dimensions = ("fuel_type", "make", "model")
    per_device = (
        drop_null_rows(vehicle, "device_id")
        .distinct()
        .groupBy(
            "device_id",
            *(coalesce(label(name), lit("unknown")).alias(name) for name in dimensions),
        )
        .agg(
            count("*").alias("records"),
            count(valid_reading_or_null("speed")).alias("speeds"),
            F.sum(valid_reading_or_null("speed")).alias("speed_sum"),
            F.max(valid_reading_or_null("speed")).alias("max_speed"),
        )
    )
    totals = per_device.rollup(*dimensions).agg(
        F.sum("records").alias("records"),
        count_distinct("device_id").alias("devices"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        F.max("max_speed").alias("max_speed"),
    )
    return totals.select(
        array_size(array_compact(array(*dimensions))).alias("depth"), "*"
    )


def profile_history(vehicle: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's make, model, year and fuel type.

    A device's validity periods are contiguous and non-overlapping; the current one has a null `valid_to`.
    If several profiles share a timestamp, the one that sorts first is used.
    """
    complete_records = drop_null_rows(
        vehicle.withColumn("fuel_type", label("fuel_type")), *TICK_KEY, *PROFILE_COLUMNS
    )
    ticks = complete_records.groupBy(*TICK_KEY).agg(
        F.min(struct(*PROFILE_COLUMNS)).alias("profile")
    )
    runs = aggregate_runs(
        ticks,
        TIMELINE_ORDERING,
        lambda prev, curr: prev["profile"] == curr["profile"],
        ["profile"],
    )
    periods = runs.selectExpr(
        "device_id",
        "first.timestamp AS valid_from",
        "first.profile.*",
        "length AS ticks",
    )
    with_next_period = with_following(
        periods, Ordering(("device_id",), ("valid_from",)), ["valid_from"]
    )
    return with_next_period.selectExpr(
        "device_id",
        "valid_from",
        "following.valid_from AS valid_to",
        *PROFILE_COLUMNS,
        "ticks",
    )
