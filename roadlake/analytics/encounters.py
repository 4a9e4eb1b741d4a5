"""Detect vehicle encounters and convoys from proximity in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    when,
)

from roadlake.analytics.tracks import points
from roadlake.functions.clock import MINUTE, SECOND, time_bucket
from roadlake.functions.columns import salt
from roadlake.functions.geo import chord_to_arc_km
from roadlake.operators.frames import salted_lookup
from roadlake.operators.graphs import connected_components
from roadlake.operators.proximity import find_nearby_pairs
from roadlake.sources.scratch import materialize

RADIUS_KM = 0.25
TIME_WINDOW = 30 * SECOND


def find_close_point_pairs(
    vehicle: DataFrame, radius_km: float = RADIUS_KM, time_window: int = TIME_WINDOW
) -> DataFrame:
    """Return unique pairs of nearby points from different devices.

    `a` is the earlier point. `device_a` and `device_b` hold the device ids in sorted order.
    """
    track_points = materialize(points(vehicle))
    pairs = find_nearby_pairs(
        track_points, track_points, radius_km, time_window, different="device_id"
    )
    unique_pairs = pairs.filter(
        "a.timestamp < b.timestamp OR a.device_id < b.device_id"
    )
    device_cols = ("a.device_id", "b.device_id")
    return unique_pairs.withColumns(
        {"device_a": least(*device_cols), "device_b": greatest(*device_cols)}
    )


def encounters(
    vehicle: DataFrame, radius_km: float = RADIUS_KM, time_window: int = TIME_WINDOW
) -> DataFrame:
    """Return the number of nearby point pairs, time range and minimum distance for each device pair.

    The time range uses `device_a`'s timestamps.
    """
    device_a_time = when(
        col("a.device_id") == col("device_a"), col("a.timestamp")
    ).otherwise(col("b.timestamp"))
    return (
        find_close_point_pairs(vehicle, radius_km, time_window)
        .groupBy("device_a", "device_b")
        .agg(
            count("*").alias("encounters"),
            F.min(device_a_time).alias("first_time"),
            F.max(device_a_time).alias("last_time"),
            chord_to_arc_km(F.min("chord")).alias("min_km"),
        )
    )


def convoys(vehicle: DataFrame, min_minutes: int = 15) -> DataFrame:
    """Return each device that was near another in at least `min_minutes` distinct minutes, with its group.

    A group is a connected component of these device pairs, identified by its lowest device id.
    """
    edges = materialize(
        find_close_point_pairs(vehicle)
        .groupBy(col("device_a").alias("source"), col("device_b").alias("target"))
        .agg(count_distinct(time_bucket("a.timestamp", MINUTE)).alias("minutes"))
        .filter(col("minutes") >= min_minutes)
    )
    members = connected_components(edges).toDF("device_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    endpoints = edges.select(explode(array("source", "target")).alias("device_id"))
    partner_counts = endpoints.groupBy("device_id").agg(count("*").alias("partners"))
    with_sizes = salted_lookup(
        members, group_sizes, ["group_id"], salt("device_id"), "inner"
    )
    return with_sizes.join(partner_counts, "device_id")
