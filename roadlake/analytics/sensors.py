"""Detect sensor faults by comparing a device's readings with its other sensors, its movement and nearby devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from roadlake.analytics.tracks import (
    FIX_COLUMNS,
    TICK_GAP,
    fixes,
    is_driven,
    leg_speed,
    points,
    with_legs,
)
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import DAY, HOUR, time_bucket
from roadlake.functions.columns import ColumnLike, floor_div, map_lookup, salt
from roadlake.functions.geo import (
    AREA_CELLS_PER_DEGREE,
    CELL_COLUMNS,
    angle_between,
    bearing,
    grid_cell,
    heading,
    position,
)
from roadlake.functions.measures import is_valid_reading, valid_reading_or_null
from roadlake.operators.frames import drop_null_rows, salted_lookup, union_by_name
from roadlake.sources.scratch import materialize

# Minimum assumed standard deviation for each scored sensor, in that sensor's unit.
NOISE_FLOORS = {
    "temperature_celsius": 0.5,
    "humidity_percent": 2.0,
    "precipitation_mm": 2.0,
    "wind_speed_kph": 2.0,
    "air_quality_index": 5.0,
    "vehicle_speed": 1.5,
    "gps_speed": 1.5,
}
_SPEED_COLUMNS = ("vehicle_speed", "gps_speed")
# For Gaussian noise: the ratio of standard deviation to MAD, and of the median's standard error to the mean's.
_SIGMA_PER_MAD = 1.4826
_MEDIAN_ERROR = 1.2533


def heading_errors(
    vehicle: DataFrame, min_km: float = 0.05, tolerance_deg: float = 45
) -> DataFrame:
    """Return the move count, heading mismatch count and mean heading error per device.

    A mismatch is a move whose bearing differs from the reported direction by more than `tolerance_deg`.
    """
    headings = (
        fixes(vehicle, "direction")
        .groupBy("device_id", *FIX_COLUMNS)
        .agg(F.min(heading("direction")).alias("heading"))
    )
    moves = drop_null_rows(with_legs(headings), "heading").filter(
        (col("leg_us") <= TICK_GAP) & (col("leg_km") >= min_km)
    )
    error = angle_between(bearing(col("previous"), position()), col("heading"))
    errors = moves.select("device_id", error.alias("error"))
    return errors.groupBy("device_id").agg(
        count("*").alias("moves"),
        count_if(col("error") > tolerance_deg).alias("mismatches"),
        avg("error").alias("mean_error_deg"),
    )


def speed_agreement(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Return the means, differences and Pearson correlation of each device's vehicle and GPS speeds at shared ticks."""
    vehicle_speed, gps_speed = (col(name) for name in _SPEED_COLUMNS)
    both_vary = (F.min(vehicle_speed) < F.max(vehicle_speed)) & (
        F.min(gps_speed) < F.max(gps_speed)
    )
    correlation = try_divide(
        covar_pop(vehicle_speed, gps_speed),
        stddev_pop(vehicle_speed) * stddev_pop(gps_speed),
    )
    return (
        _speeds_per_tick(vehicle, gps)
        .groupBy("device_id")
        .agg(
            count("*").alias("pairs"),
            avg(vehicle_speed).alias("mean_vehicle_kph"),
            avg(gps_speed).alias("mean_gps_kph"),
            avg(F.abs(vehicle_speed - gps_speed)).alias("mean_abs_diff"),
            F.max(F.abs(vehicle_speed - gps_speed)).alias("max_abs_diff"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def fault_scores(
    weather: DataFrame,
    vehicle: DataFrame,
    gps: DataFrame,
    threshold: float = 2.0,
    min_hours: int = 3,
) -> DataFrame:
    """Score each device's sensors for bias and drift, and assign each a `status`.

    A reading's residual is how far it falls outside the range of two independent references, so one
    faulty neighbour cannot cause a false positive. For weather, the references are the mean of other
    devices in the same area and hour, and the regional median for that time of day. For speed, they
    are the device's other speed sensor and the speed derived from its positions.

    Residuals are averaged per hour. `bias` is the median of the hourly values and `drift_per_day` their
    linear trend. Each score is the amount by which the bias, or the change over the observed period,
    exceeds its margin of error, in robust standard deviations for that sensor type. `status` is 'biased'
    or 'drifting' when a score reaches `threshold`, 'unknown' with fewer than `min_hours` hourly
    residuals, and 'ok' otherwise. Scoring drift requires twice as many hours.
    """
    residuals = union_by_name(
        [_weather_residuals(weather), _speed_residuals(vehicle, gps)]
    )
    hourly_residuals = materialize(
        residuals.groupBy("device_id", "sensor", "hour").agg(
            avg("error").alias("error")
        )
    )
    robust_std = greatest(
        _median(F.abs("error")) * _SIGMA_PER_MAD, map_lookup(NOISE_FLOORS, "sensor")
    )
    noise_levels = hourly_residuals.groupBy("sensor").agg(robust_std.alias("scatter"))

    error = col("error")
    day = when(error.isNotNull(), col("hour") * (HOUR / DAY))
    sensor_stats = hourly_residuals.groupBy("device_id", "sensor").agg(
        count(error).alias("hours"),
        _median(error).alias("bias"),
        try_divide(covar_pop(error, day), var_pop(day)).alias("drift_per_day"),
        var_pop(error).alias("error_variance"),
        var_pop(day).alias("day_variance"),
        (F.max(day) - F.min(day)).alias("days"),
    )

    hours, slope, robust_std = col("hours"), col("drift_per_day"), col("scatter")
    unexplained_variance = col("error_variance") - slope * slope * col("day_variance")
    noise_std = greatest(
        sqrt(F.abs(try_divide(unexplained_variance * hours, hours - 2))), robust_std
    )
    bias_margin = (
        2
        * _MEDIAN_ERROR
        * try_divide(greatest(sqrt("error_variance"), robust_std), sqrt(hours))
    )
    slope_margin = 3 * try_divide(noise_std, sqrt(hours * col("day_variance")))
    excess_drift = when(
        hours >= 2 * min_hours, (F.abs(slope) - slope_margin) * col("days")
    )
    raw_scores = {
        "bias_score": F.abs("bias") - bias_margin,
        "drift_score": excess_drift,
    }
    status = (
        when(hours < min_hours, "unknown")
        .when(greatest(*raw_scores) < threshold, "ok")
        .when(col("drift_score") > col("bias_score"), "drifting")
        .otherwise("biased")
    )
    scores = {
        name: greatest(value / robust_std, lit(0.0))
        for name, value in raw_scores.items()
    }
    # Safe to broadcast: `noise_levels` has at most one row per NOISE_FLOORS entry.
    scored = sensor_stats.join(broadcast(noise_levels), "sensor").withColumns(scores)
    return scored.select(
        "device_id",
        "sensor",
        "hours",
        "bias",
        "drift_per_day",
        *scores,
        status.alias("status"),
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _median_of_three(*values: ColumnLike) -> Column:
    """Return the median of three values, or null if any of them is null."""
    sorted_values = sort_array(array(*values))
    return when(sorted_values[0].isNotNull(), sorted_values[1])


def _speeds_per_tick(
    vehicle: DataFrame, gps: DataFrame, *extra_sources: DataFrame
) -> DataFrame:
    """Return the ticks at which every source has a speed, with one column per source.

    Uses a union and a single aggregation instead of joins.
    """
    speed_dfs = [
        df.filter(is_valid_reading("speed")).select(
            *TICK_KEY, col("speed").cast("double").alias(name)
        )
        for name, df in zip(_SPEED_COLUMNS, (vehicle, gps))
    ]
    readings = drop_null_rows(union_by_name([*speed_dfs, *extra_sources]), *TICK_KEY)
    speed_cols = readings.columns[len(TICK_KEY) :]
    return drop_null_rows(
        readings.groupBy(*TICK_KEY).agg(
            *(F.max(name).alias(name) for name in speed_cols)
        ),
        *speed_cols,
    )


def _speed_residuals(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    track_speeds = (
        with_legs(points(vehicle))
        .filter(is_driven(TICK_GAP))
        .select(*TICK_KEY, leg_speed().alias("track_speed"))
    )
    median_speed = _median_of_three(*_SPEED_COLUMNS, "track_speed")
    residuals = _speeds_per_tick(vehicle, gps, track_speeds).select(
        "device_id",
        time_bucket("timestamp", HOUR).alias("hour"),
        *((col(name) - median_speed).alias(name) for name in _SPEED_COLUMNS),
    )
    return residuals.unpivot(
        ["device_id", "hour"], list(_SPEED_COLUMNS), "sensor", "error"
    )


def _weather_residuals(weather: DataFrame) -> DataFrame:
    """Return the residual of each device's mean reading per area, hour and sensor; null if no other device was there."""
    measures = [name for name in NOISE_FLOORS if name not in _SPEED_COLUMNS]
    grouped = fixes(weather, *measures).groupBy(
        "device_id",
        *grid_cell(AREA_CELLS_PER_DEGREE),
        time_bucket("timestamp", HOUR).alias("hour"),
    )
    means = grouped.agg(
        *(avg(valid_reading_or_null(name)).alias(name) for name in measures)
    )
    unpivoted = means.unpivot(
        ["device_id", *CELL_COLUMNS, "hour"], measures, "sensor", "value"
    )
    # Baselines are keyed by sensor, one-degree region and hour of day.
    baseline_key = struct(
        "sensor",
        *(floor_div(name, AREA_CELLS_PER_DEGREE).alias(name) for name in CELL_COLUMNS),
        pmod("hour", lit(24)),
    )
    readings = materialize(unpivoted.withColumn("climate", baseline_key))

    peer_keys = [*CELL_COLUMNS, "hour", "climate"]
    value = col("value")
    peer_totals = readings.groupBy(peer_keys).agg(
        F.sum(value).alias("total"), count(value).alias("devices")
    )
    baselines = readings.groupBy("climate").agg(_median(value).alias("usual"))
    joined = salted_lookup(
        readings,
        peer_totals.join(baselines, "climate"),
        peer_keys,
        salt("device_id", count=32),
        "inner",
    )
    peer_mean = try_divide(col("total") - value, col("devices") - 1)
    return joined.select(
        "device_id",
        "hour",
        "sensor",
        (value - _median_of_three(value, peer_mean, "usual")).alias("error"),
    )
