"""Detect quality issues in ingested data and faults in the sensors that produce it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import lake_quality, sensors, tracks
from roadlake.feeds import GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.sources.datasets import read_feeds, read_table


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct values and string lengths for every lake column."""
    return lake_quality.column_profile(
        {feed.table: df for feed, df in read_feeds(spark, data_dir).items()}
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks covered by each feed, per device and day."""
    return lake_quality.completeness(read_feeds(spark, data_dir))


def reading_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested readings with valid types but physically impossible values."""
    return lake_quality.out_of_range_readings(
        read_feeds(spark, data_dir, [VEHICLE, GPS, WEATHER])
    )


def snapshot_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera records with missing images, and orphaned images that no record references."""
    traffic_df, frames_df = (
        read_table(spark, data_dir, name) for name in (TRAFFIC.table, "camera_frames")
    )
    return lake_quality.snapshot_links(traffic_df, frames_df)


def frozen_camera_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a camera sent consecutive identical frames."""
    return lake_quality.frozen_frame_runs(read_table(spark, data_dir, "camera_frames"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position fixes that imply an impossible speed."""
    return tracks.jumps(read_table(spark, data_dir, VEHICLE.table))


def heading_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each device's reported heading differs from its direction of travel."""
    return sensors.heading_errors(read_table(spark, data_dir, VEHICLE.table))


def speed_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle speed with GPS speed for each device."""
    return sensors.speed_agreement(
        *read_feeds(spark, data_dir, [VEHICLE, GPS]).values()
    )


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and drift scores for each device's weather and speed sensors."""
    return sensors.fault_scores(
        *read_feeds(spark, data_dir, [WEATHER, VEHICLE, GPS]).values()
    )
