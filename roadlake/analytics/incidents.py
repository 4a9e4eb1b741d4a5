"""Incident analytics: hotspots, durations, nearby devices and camera snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    row_number,
    when,
)

from roadlake.analytics.tracks import fixes, points
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import MINUTE, utc_date, elapsed_seconds
from roadlake.functions.columns import label
from roadlake.functions.geo import (
    BLOCK_CELLS_PER_DEGREE,
    CELL_COLUMNS,
    chord_to_arc_km,
    grid_cell,
)
from roadlake.operators.asof import join_nearest
from roadlake.operators.clustering import with_clusters
from roadlake.operators.frames import first_per_key, drop_null_rows, union_by_name
from roadlake.operators.proximity import find_nearby_pairs
from roadlake.operators.sequences import Ordering, aggregate_runs
from roadlake.sources.scratch import materialize


def reports(emergency: DataFrame) -> DataFrame:
    """Return distinct incident reports with their device, timestamp, normalised type and coordinates."""
    return fixes(
        drop_null_rows(emergency.withColumn("type", label("type")), "type"), "type"
    ).distinct()


def hotspots(emergency: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` grid blocks by report count per incident type, with distinct device and day counts."""
    block_counts = (
        reports(emergency)
        .groupBy("type", *grid_cell(BLOCK_CELLS_PER_DEGREE))
        .agg(
            count("*").alias("reports"),
            count_distinct("device_id").alias("devices"),
            count_distinct(utc_date("timestamp")).alias("days"),
        )
    )
    # Spark applies the rank limit per partition before the shuffle, so each type's task receives few rows.
    rank = row_number().over(
        Window.partitionBy("type").orderBy(desc("reports"), *CELL_COLUMNS)
    )
    return block_counts.select(
        "type", rank.alias("place"), *CELL_COLUMNS, "reports", "devices", "days"
    ).filter(col("place") <= top_n)


def episodes(emergency: DataFrame) -> DataFrame:
    """Return incident episodes per device and type, each from its first 'active' report to the next 'resolved', if any."""
    normalised = emergency.select(
        *TICK_KEY, label("type").alias("type"), label("status").alias("status")
    )
    statuses = (
        drop_null_rows(normalised, *TICK_KEY, "type")
        .filter(col("status").isin("active", "resolved"))
        .distinct()
    )
    ordering = Ordering(("device_id", "type"), ("timestamp", "status"))
    runs = aggregate_runs(
        statuses, ordering, lambda prev, _: prev["status"] == "active"
    )
    is_resolved = col("last.status") == "resolved"
    resolved_at = when(is_resolved, col("last.timestamp"))
    return runs.filter("first.status = 'active'").select(
        "device_id",
        "type",
        col("first.timestamp").alias("opened_at"),
        resolved_at.alias("resolved_at"),
        (col("length") - is_resolved.cast("int")).alias("active_reports"),
        elapsed_seconds("first.timestamp", resolved_at).alias("duration_s"),
    )


def nearby_device_counts(
    emergency: DataFrame,
    vehicle: DataFrame,
    radius_km: float = 0.5,
    time_window: int = 5 * MINUTE,
) -> DataFrame:
    """Return every report with the number of other devices within `radius_km` in the `time_window` after it."""
    incident_reports = reports(emergency)
    pairs = find_nearby_pairs(
        incident_reports,
        materialize(points(vehicle)),
        radius_km,
        time_window,
        different="device_id",
    )
    matches = pairs.selectExpr(
        "a.*", "b.device_id AS other", "b.timestamp AS seen", "chord"
    )
    return (
        union_by_name([matches, incident_reports])
        .groupBy(*incident_reports.columns)
        .agg(
            count_distinct("other").alias("vehicles"),
            F.min("seen").alias("first_seen"),
            chord_to_arc_km(F.min("chord")).alias("nearest_km"),
        )
    )


def nearest_snapshots(
    emergency: DataFrame, traffic: DataFrame, tolerance: int = 2 * MINUTE
) -> DataFrame:
    """Return every incident record with the same device's snapshot that is nearest in time, within `tolerance`."""
    records = (
        drop_null_rows(emergency, "id", *TICK_KEY).select("id", *TICK_KEY).distinct()
    )
    snapshots = drop_null_rows(traffic, *TICK_KEY).filter(
        col("snapshot").endswith(".jpg")
    )
    candidates = snapshots.select(
        *TICK_KEY, "camera_id", "snapshot", isnull("camera_id").alias("no_camera")
    )
    snapshot_per_tick = first_per_key(
        candidates, TICK_KEY, ["snapshot", "no_camera", "camera_id"]
    ).drop("no_camera")
    joined = join_nearest(records, snapshot_per_tick, ["device_id"], tolerance)
    return joined.selectExpr(
        "id",
        *TICK_KEY,
        "match.timestamp AS snapshot_time",
        "match.camera_id",
        "match.snapshot",
    )


def merged_events(
    emergency: DataFrame, radius_km: float = 0.5, time_window: int = 10 * MINUTE
) -> DataFrame:
    """Return one row per cluster of same-type reports, linked transitively by proximity in space and time."""
    clustered = with_clusters(reports(emergency), radius_km, time_window, same=["type"])
    events = clustered.groupBy("type", "cluster").agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        count("*").alias("reports"),
        count_distinct("device_id").alias("devices"),
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
    )
    return events.drop("cluster")
