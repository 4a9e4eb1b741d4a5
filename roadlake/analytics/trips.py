"""Trip sessionization and stop detection. A trip is a sequence of a device's points with no gap over ten minutes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from roadlake.analytics.tracks import (
    FIX_COLUMNS,
    TIMELINE_ORDERING,
    TRACK_ORDERING,
    TRIP_GAP,
    fixes,
    points,
    speed_readings,
)
from roadlake.functions.clock import (
    MINUTE,
    elapsed_micros,
    time_bucket,
    elapsed_seconds,
)
from roadlake.functions.geo import AREA_CELLS_PER_DEGREE, distance_km, grid_cell
from roadlake.functions.measures import STOPPED_BELOW_KPH
from roadlake.operators.sequences import SLICE_COLUMN, within_max_gap, aggregate_runs
from roadlake.operators.simplify import simplify_lines

TRIP_KEY = ("device_id", "trip_no")


def trips(vehicle_df: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Return one row per trip, numbered per device, with its start and end times, point count and distance."""
    runs_df = aggregate_runs(
        points(vehicle_df),
        TRACK_ORDERING,
        within_max_gap(max_gap),
        along={"distance_km": distance_km},
    )
    # Window partitions stay small: even a high-volume device has at most one trip per `max_gap`.
    trip_no = row_number().over(
        Window.partitionBy("device_id").orderBy("first.timestamp")
    )
    return runs_df.withColumn("trip_no", trip_no).selectExpr(
        *TRIP_KEY,
        "first.timestamp AS started_at",
        "last.timestamp AS ended_at",
        "length AS points",
        "distance_km",
    )


def with_trips(track_df: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Add `trip_no` and `place`, the zero-based index within the trip, to each distinct point."""
    ordering = replace(TRACK_ORDERING, width=max_gap)
    sliced_df = ordering.sliced(track_df)
    trip_slices_df = _trip_slices(sliced_df, max_gap).select(
        "device_id", SLICE_COLUMN, "trip_no", "_points_before"
    )
    point_index = col("_points_before") + row_number().over(ordering.within_slice) - 1
    return sliced_df.join(trip_slices_df, ["device_id", SLICE_COLUMN]).select(
        *track_df.columns, "trip_no", point_index.alias("place")
    )


def _trip_slices(sliced_df: DataFrame, max_gap: int) -> DataFrame:
    """Return one row per device and time slice, with its `first` and `last` fix and its trip number.

    A slice is no longer than `max_gap`, so it belongs to one trip and trips can be derived from slices alone.
    """
    fix = struct(*FIX_COLUMNS)
    slice_stats_df = sliced_df.groupBy("device_id", SLICE_COLUMN).agg(
        F.min(fix).alias("first"), F.max(fix).alias("last"), count("*").alias("_points")
    )
    window = Window.partitionBy("device_id").orderBy(SLICE_COLUMN)
    gap_us = elapsed_micros(lag("last.timestamp").over(window), "first.timestamp")
    flagged_df = slice_stats_df.withColumns(
        {
            "_opens": coalesce(gap_us > max_gap, lit(True)),
            "_earlier": F.sum("_points").over(window) - col("_points"),
        }
    )
    offset_in_trip = col("_earlier") - F.max(when(col("_opens"), col("_earlier"))).over(
        window
    )
    return flagged_df.withColumns(
        {"trip_no": count_if("_opens").over(window), "_points_before": offset_in_trip}
    )


def origins_and_destinations(
    vehicle_df: DataFrame, cells_per_degree: int = AREA_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the trip count, device count and mean duration per origin-destination pair of grid cells.

    Single-point trips are excluded.
    """
    trip_slices_df = _trip_slices(
        fixes(vehicle_df).withColumn(SLICE_COLUMN, time_bucket("timestamp", TRIP_GAP)),
        TRIP_GAP,
    )
    endpoints_df = trip_slices_df.groupBy(*TRIP_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    cells = [
        *grid_cell(cells_per_degree, col("first"), "from_"),
        *grid_cell(cells_per_degree, col("last"), "to_"),
    ]
    return (
        endpoints_df.filter(col("first") != col("last"))
        .groupBy(*cells)
        .agg(
            count("*").alias("trips"),
            count_distinct("device_id").alias("devices"),
            (avg(elapsed_micros("first.timestamp", "last.timestamp")) / MINUTE).alias(
                "mean_minutes"
            ),
        )
    )


def stops(vehicle_df: DataFrame, min_duration: int = 2 * MINUTE) -> DataFrame:
    """Return one row per run of readings in which a vehicle was stationary for at least `min_duration`."""
    readings_df = speed_readings(vehicle_df).withColumn(
        "still", col("speed") < STOPPED_BELOW_KPH
    )
    is_same_trip = within_max_gap(TRIP_GAP)
    runs_df = aggregate_runs(
        readings_df,
        TIMELINE_ORDERING,
        lambda a, b: (a["still"] == b["still"]) & is_same_trip(a, b),
        ["still"],
    )
    start = col("first.timestamp")
    end = col("last.timestamp")
    return runs_df.filter(
        col("first.still") & (elapsed_micros(start, end) >= min_duration)
    ).select(
        "device_id",
        start.alias("started_at"),
        end.alias("ended_at"),
        elapsed_seconds(start, end).alias("duration_s"),
        col("length").alias("readings"),
    )


def simplify(vehicle_df: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Simplify each trip's polyline to within `tolerance` degrees, always keeping its endpoints."""
    return simplify_trips(with_trips(points(vehicle_df)), tolerance).select(
        "device_id", *FIX_COLUMNS
    )


def simplify_trips(
    trip_points_df: DataFrame, tolerance: float, piece_size: int = 50_000
) -> DataFrame:
    """Apply Douglas-Peucker to the output of `with_trips`. A shared device id can make a trip arbitrarily long."""
    return simplify_lines(trip_points_df, TRIP_KEY, tolerance, piece_size)
