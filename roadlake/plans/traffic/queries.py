"""Derive the road network, traffic and weather conditions from fleet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import road_network, sketches, traffic, weather
from roadlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.sources.datasets import read_feeds, read_table
from roadlake.sources.lake import create_scratch_lake


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the slowdown relative to free-flow speed, per block and hour of day."""
    return traffic.congestion(read_table(spark, data_dir, VEHICLE.table))


def road_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's centrality in the traffic flow graph."""
    return traffic.block_centrality(read_table(spark, data_dir, VEHICLE.table))


def road_network_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer road segments between junctions, with their centerlines, from the fleet's tracks."""
    return road_network.road_segments(read_table(spark, data_dir, VEHICLE.table))


def camera_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between consecutive cameras."""
    return traffic.transit_times(read_table(spark, data_dir, TRAFFIC.table))


def camera_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cameras reachable from each camera within 30 minutes."""
    return traffic.fastest_paths(read_table(spark, data_dir, TRAFFIC.table))


def approx_devices_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per area for each day and trailing week, from a stored table of daily sketches."""
    daily_sketches_df = sketches.daily_device_sketches(
        read_table(spark, data_dir, VEHICLE.table)
    )
    return sketches.devices_per_area(
        create_scratch_lake(spark)
        .versioned("daily_device_sketches")
        .replace(daily_sketches_df)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per vehicle type and hour of day."""
    return sketches.speed_quantiles(read_table(spark, data_dir, GPS.table))


def weather_asof_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vehicle position to the latest weather reported in its area within the preceding hour."""
    return weather.with_latest_weather(
        *read_feeds(spark, data_dir, [VEHICLE, WEATHER]).values()
    )


def weather_driving_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds and incident rates by weather condition."""
    return weather.driving_impact(
        *read_feeds(spark, data_dir, [VEHICLE, WEATHER, EMERGENCY]).values()
    )


def air_quality_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and rolling 24-hour air quality per area."""
    return weather.rolling_air_quality(read_table(spark, data_dir, WEATHER.table))
