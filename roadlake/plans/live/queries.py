"""Run the streaming jobs over the bounded retained log and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import TICK_KEY, VEHICLE
from roadlake.sources.datasets import read_plans, stream_table
from roadlake.sources.lake import create_scratch_lake
from roadlake.sources.topics import open_retained_log
from roadlake.streaming import boards, lateness, silence, speeding, windows
from roadlake.streaming.live import LiveSettings

_DRAIN_SETTINGS = LiveSettings(drain=True)


def late_data_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle records within two minutes of their partition's latest event time, deduplicated by id."""
    on_time_df = lateness.land_on_time_feed(
        open_retained_log(data_dir), create_scratch_lake(spark), VEHICLE
    )
    return on_time_df.select("id", *TICK_KEY, "msg_partition", "msg_offset")


def stream_feed_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the vehicle, GPS and weather streams into one record per tick."""
    return windows.correlated_ticks(
        open_retained_log(data_dir), create_scratch_lake(spark), _DRAIN_SETTINGS
    )


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics per area over five-minute windows."""
    return windows.speed_windows(
        open_retained_log(data_dir), create_scratch_lake(spark)
    )


def stream_air_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect poor air quality per area over 30-minute sliding windows."""
    return windows.air_quality_alerts(
        open_retained_log(data_dir), create_scratch_lake(spark), _DRAIN_SETTINGS
    )


def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's GPS records into driving sessions."""
    return windows.driving_sessions(
        open_retained_log(data_dir), create_scratch_lake(spark), _DRAIN_SETTINGS
    )


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of three or more consecutive records above 80 km/h."""
    return speeding.speeding_alerts(
        open_retained_log(data_dir), create_scratch_lake(spark), _DRAIN_SETTINGS
    )


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device inactivity gaps longer than five minutes, with the time reporting resumed."""
    return silence.detect_silent_senders(
        open_retained_log(data_dir), create_scratch_lake(spark)
    )


def stream_device_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each device."""
    return boards.device_states(open_retained_log(data_dir), create_scratch_lake(spark))


def stream_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that are still active."""
    return boards.open_incidents(
        open_retained_log(data_dir), create_scratch_lake(spark)
    )


def stream_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an arrival alert for each journey from the tick stream."""
    return boards.arrivals(
        stream_table(spark, data_dir, "ticks"),
        read_plans(spark, data_dir),
        create_scratch_lake(spark),
    )
