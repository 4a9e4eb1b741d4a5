"""Weather and air quality along the roads, and their effect on driving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnan,
    lit,
    stddev_pop,
    timestamp_micros,
)

from roadlake.analytics.tracks import FIX_COLUMNS, fixes, points
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import HOUR, time_bucket
from roadlake.functions.columns import label
from roadlake.functions.geo import AREA_CELLS_PER_DEGREE, CELL_COLUMNS, grid_cell
from roadlake.functions.measures import is_valid_reading
from roadlake.operators.asof import join_latest
from roadlake.operators.frames import drop_null_rows, union_by_name
from roadlake.operators.locations import with_valid_coordinates


def heavy_rain(weather_df: DataFrame, min_mm: float = 5.0) -> DataFrame:
    """Return rain and thunderstorm records with at least `min_mm` of precipitation.

    The precipitation filter is pushed down to the scan.
    """
    is_heavy = (col("precipitation_mm") >= lit(min_mm).cast("float")) & ~isnan(
        "precipitation_mm"
    )
    heavy_rain_df = weather_df.filter(
        label("condition").isin("rainy", "thunderstorm") & is_heavy
    )
    return heavy_rain_df.select(
        "id", *TICK_KEY, "location", "precipitation_mm", "wind_speed_kph"
    )


def with_latest_weather(
    vehicle_df: DataFrame, weather_df: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """As-of join each point to the latest weather observation from any device in its area.

    The weather columns are null if there is no observation within `max_age`.
    """
    weather_columns = ("temperature_celsius", "condition")
    valid_df = drop_null_rows(weather_df, "timestamp").filter(
        is_valid_reading("temperature_celsius")
    )
    observations_df = with_valid_coordinates(valid_df).select(
        *grid_cell(AREA_CELLS_PER_DEGREE), "timestamp", *weather_columns
    )
    joined_df = join_latest(
        points(vehicle_df).select("*", *grid_cell(AREA_CELLS_PER_DEGREE)),
        observations_df,
        CELL_COLUMNS,
        max_age,
    )
    return joined_df.selectExpr(
        "device_id",
        *FIX_COLUMNS,
        "match.timestamp AS observed_at",
        *(f"match.{name}" for name in weather_columns),
    )


def driving_impact(
    vehicle_df: DataFrame, weather_df: DataFrame, emergency_df: DataFrame
) -> DataFrame:
    """Compute speed statistics and the number and rate of readings with an incident per weather condition.

    The three feeds are unioned and aggregated per tick, so duplicate rows cannot cause join fan-out.
    """
    combined_df = union_by_name(
        [
            vehicle_df.filter(is_valid_reading("speed")).select(
                *TICK_KEY, col("speed").cast("double")
            ),
            weather_df.select(*TICK_KEY, label("condition").alias("condition")),
            emergency_df.select(*TICK_KEY, lit(True).alias("incident")),
        ]
    )
    ticks_df = (
        drop_null_rows(combined_df, *TICK_KEY)
        .groupBy(*TICK_KEY)
        .agg(
            F.max("speed").alias("speed"),
            F.min("condition").alias("condition"),
            F.max("incident").alias("incident"),
        )
    )
    return (
        drop_null_rows(ticks_df, "speed")
        .groupBy(coalesce("condition", lit("unknown")).alias("condition"))
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("mean_speed"),
            stddev_pop("speed").alias("stddev_speed"),
            count("incident").alias("incident_readings"),
            (count("incident") * 1000 / count("*")).alias("incidents_per_1000"),
        )
    )


def rolling_air_quality(weather_df: DataFrame) -> DataFrame:
    """Compute hourly and trailing 24-hour air quality statistics for each area and clock hour with a sample."""
    aqi = col("air_quality_index").cast("double")
    samples_df = fixes(
        weather_df.filter(is_valid_reading("air_quality_index")), "air_quality_index"
    ).distinct()
    hourly_df = samples_df.groupBy(
        *grid_cell(AREA_CELLS_PER_DEGREE), time_bucket("timestamp", HOUR).alias("hour")
    ).agg(
        count("*").alias("samples"), F.sum(aqi).alias("total"), F.max(aqi).alias("peak")
    )
    window_24h = Window.partitionBy(*CELL_COLUMNS).orderBy("hour").rangeBetween(-23, 0)
    return hourly_df.select(
        *CELL_COLUMNS,
        timestamp_micros(col("hour") * HOUR).alias("hour_start"),
        "samples",
        (col("total") / col("samples")).alias("mean_aqi"),
        F.sum("samples").over(window_24h).alias("samples_24h"),
        (F.sum("total").over(window_24h) / F.sum("samples").over(window_24h)).alias(
            "mean_aqi_24h"
        ),
        F.max("peak").over(window_24h).alias("max_aqi_24h"),
    )
