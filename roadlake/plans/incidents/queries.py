"""Queries that analyse incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import incidents
from roadlake.feeds import EMERGENCY, TRAFFIC, VEHICLE
from roadlake.sources.datasets import read_feeds, read_table


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 blocks by report count for each incident type."""
    return incidents.hotspots(read_table(spark, data_dir, EMERGENCY.table))


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident episode, from its first 'active' report to its 'resolved' report."""
    return incidents.episodes(read_table(spark, data_dir, EMERGENCY.table))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reports of the same incident into a single event."""
    return incidents.merged_events(read_table(spark, data_dir, EMERGENCY.table))


def vehicles_near_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other vehicles that came within 500 m of each report in the following five minutes."""
    return incidents.nearby_device_counts(
        *read_feeds(spark, data_dir, [EMERGENCY, VEHICLE]).values()
    )


def incident_snapshot_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident record to the nearest-in-time camera snapshot from the same device."""
    return incidents.nearest_snapshots(
        *read_feeds(spark, data_dir, [EMERGENCY, TRAFFIC]).values()
    )
