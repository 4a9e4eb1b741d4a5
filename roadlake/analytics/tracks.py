"""Device tracks: time-ordered points and speed readings, and metrics derived from consecutive rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import HOUR, MINUTE, elapsed_micros
from roadlake.functions.columns import floor_div
from roadlake.functions.geo import AXES, distance_km, position, wrap_longitude
from roadlake.functions.measures import MAX_SPEED_KPH, is_valid_reading
from roadlake.operators.frames import drop_null_rows
from roadlake.operators.kalman import kalman_filter
from roadlake.operators.locations import with_valid_coordinates
from roadlake.operators.sequences import Ordering, with_previous

FIX_COLUMNS = ("timestamp", "latitude", "longitude")
TRACK_ORDERING = Ordering(("device_id",), FIX_COLUMNS)
TIMELINE_ORDERING = Ordering(("device_id",), ("timestamp",))

# A gap longer than TRIP_GAP ends a trip. Ticks at most TICK_GAP apart are treated as consecutive.
TRIP_GAP = 10 * MINUTE
TICK_GAP = 2 * MINUTE


def fixes(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select device id, timestamp, `extra_columns` and coordinates, without deduplicating.

    Rows without a device id, timestamp or valid location are dropped.
    """
    return with_valid_coordinates(
        drop_null_rows(df, *TICK_KEY).select(*TICK_KEY, *extra_columns, "location")
    )


def points(vehicle_df: DataFrame) -> DataFrame:
    """Return the distinct `device_id`, `timestamp`, `latitude` and `longitude` rows of the vehicle table."""
    return fixes(vehicle_df).distinct()


def with_legs(track_df: DataFrame) -> DataFrame:
    """Add the `previous` point, and the distance `leg_km` and duration `leg_us` from it to the current point."""
    leg_columns = {
        "leg_km": distance_km(col("previous"), position()),
        "leg_us": elapsed_micros("previous.timestamp", "timestamp"),
    }
    return with_previous(track_df, TRACK_ORDERING, FIX_COLUMNS).withColumns(leg_columns)


def leg_speed() -> Column:
    """Return a leg's implied speed in km/h, or null if its duration is zero."""
    return try_divide("leg_km", col("leg_us") / HOUR)


def is_driven(max_gap: int) -> Column:
    """Check that a leg has a nonzero duration of at most `max_gap` and a plausible speed."""
    return (col("leg_us") <= max_gap) & (leg_speed() <= MAX_SPEED_KPH)


def interpolate_position(fraction: Column) -> Column:
    """Linearly interpolate, in degrees, the position at `fraction` of the way from `previous` to the current point."""
    start = col("previous")
    return position(
        *(start[axis] + (col(axis) - start[axis]) * fraction for axis in AXES)
    )


def subdivide_legs(legs_df: DataFrame, cells_per_degree: int) -> DataFrame:
    """Split each leg into segments of at most half a grid cell, each with `start`, `middle` and `end` positions.

    Legs that cross the antimeridian follow the shorter path.
    """
    north = col("_north")
    east = col("_east")
    num_segments = col("_strides")
    delta_lat, delta_lon = (col(axis) - col(f"previous.{axis}") for axis in AXES)
    delta_columns = {"_north": delta_lat, "_east": wrap_longitude(delta_lon)}

    def interpolate_from_end(offset: float) -> Column:
        fraction = (col("_stride") - offset) / num_segments
        return position(
            col("previous.latitude") + north * fraction,
            wrap_longitude(col("previous.longitude") + east * fraction),
        )

    return (
        legs_df.withColumns(delta_columns)
        .withColumn(
            "_strides",
            floor(greatest(F.abs(north), F.abs(east)) * (2 * cells_per_degree)) + 1,
        )
        .withColumn("_stride", explode(sequence(lit(1), num_segments)))
        .withColumns(
            {
                "start": interpolate_from_end(1),
                "middle": interpolate_from_end(0.5),
                "end": interpolate_from_end(0),
            }
        )
        .drop("_strides", "_stride", *delta_columns)
    )


def speed_readings(df: DataFrame) -> DataFrame:
    """Return the maximum valid `speed`, as a double, for each tick of the vehicle or GPS table."""
    valid_df = drop_null_rows(df, *TICK_KEY).filter(is_valid_reading("speed"))
    return valid_df.groupBy(*TICK_KEY).agg(F.max("speed").cast("double").alias("speed"))


def jumps(vehicle_df: DataFrame, min_km: float = 0.1) -> DataFrame:
    """Find points more than `min_km` from the previous point whose implied speed exceeds `MAX_SPEED_KPH`."""
    exceeds_max_speed = (col("leg_us") == 0) | (leg_speed() > MAX_SPEED_KPH)
    return (
        with_legs(points(vehicle_df))
        .filter((col("leg_km") > min_km) & exceeds_max_speed)
        .select(
            "device_id",
            *FIX_COLUMNS,
            col("previous.timestamp").alias("previous_time"),
            col("leg_km").alias("distance_km"),
            leg_speed().alias("implied_kph"),
        )
    )


def resample(
    vehicle_df: DataFrame, interval: int = MINUTE, max_gap: int = TRIP_GAP
) -> DataFrame:
    """Interpolate each device's position at every multiple of `interval`, skipping gaps longer than `max_gap`."""
    start_us = unix_micros("previous.timestamp")
    first_step = floor_div(start_us - 1, interval) + 1
    last_step = floor_div(unix_micros("timestamp") - 1, interval)
    legs_df = with_legs(points(vehicle_df)).filter(
        (col("leg_us") <= max_gap) & (first_step <= last_step)
    )
    grid_time_us = col("step_no") * interval
    grid_position = interpolate_position((grid_time_us - start_us) / col("leg_us"))
    return (
        legs_df.withColumn("step_no", explode(sequence(first_step, last_step)))
        .select(
            "device_id",
            timestamp_micros(grid_time_us).alias("grid_time"),
            grid_position.alias("place"),
        )
        .select("device_id", "grid_time", "place.*")
    )


def smooth_speed(
    df: DataFrame, measurement_noise: float = 4.0, process_noise_per_second: float = 0.1
) -> DataFrame:
    """Add a Kalman-filtered estimate and its variance to each speed reading, resetting the filter for each trip."""
    smoothed_df = kalman_filter(
        speed_readings(df),
        "device_id",
        "speed",
        measurement_noise,
        process_noise_per_second,
        TRIP_GAP,
    )
    return smoothed_df.withColumnRenamed("estimate", "smoothed_speed")
