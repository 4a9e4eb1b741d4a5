"""Congestion, traffic flow between blocks, and travel times between cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct, try_divide

from roadlake.analytics.tracks import TICK_GAP, TRIP_GAP, fixes, points, with_legs
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import elapsed_micros, utc_hour, elapsed_seconds
from roadlake.functions.geo import BLOCK_CELLS_PER_DEGREE, CELL_COLUMNS, grid_cell
from roadlake.functions.measures import is_valid_reading
from roadlake.operators.frames import drop_null_rows
from roadlake.operators.graphs import shortest_paths, page_rank
from roadlake.operators.percentiles import compute_percentiles
from roadlake.operators.sequences import (
    Ordering,
    within_max_gap,
    aggregate_runs,
    with_previous,
)
from roadlake.sources.scratch import materialize

_LINK_KEY = ["from_camera", "to_camera"]


def congestion(vehicle_df: DataFrame, free_flow_percentile: int = 85) -> DataFrame:
    """Compute the mean speed per block and UTC hour of day, and its ratio to the block's free-flow speed."""
    deduplicated_df = fixes(
        vehicle_df.filter(is_valid_reading("speed")), "speed"
    ).distinct()
    hour = utc_hour("timestamp").alias("hour_of_day")
    samples_df = materialize(
        deduplicated_df.select(
            *grid_cell(BLOCK_CELLS_PER_DEGREE), hour, col("speed").cast("double")
        )
    )
    hourly_df = samples_df.groupBy(*CELL_COLUMNS, "hour_of_day").agg(
        count("*").alias("samples"), avg("speed").alias("mean_speed")
    )
    free_flow_df = compute_percentiles(
        samples_df, CELL_COLUMNS, "speed", {"free_flow_speed": free_flow_percentile}
    )
    return hourly_df.join(free_flow_df, list(CELL_COLUMNS)).withColumn(
        "speed_ratio", try_divide("mean_speed", "free_flow_speed")
    )


def block_centrality(vehicle_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each block's PageRank `score`, weighting transitions between blocks by distinct device count."""
    source = struct(*grid_cell(BLOCK_CELLS_PER_DEGREE, col("previous")))
    target = struct(*grid_cell(BLOCK_CELLS_PER_DEGREE))
    transitions_df = with_legs(points(vehicle_df)).filter(
        (col("leg_us") <= TICK_GAP) & (source != target)
    )
    weight = count_distinct("device_id").alias("weight")
    edges_df = transitions_df.groupBy(
        source.alias("source"), target.alias("target")
    ).agg(weight)
    return page_rank(edges_df, iterations).select("node.*", "score")


def transits(traffic_df: DataFrame) -> DataFrame:
    """Return one row per transit between a device's consecutive camera passes, with its duration in `seconds`.

    A pass is a run of detections at one camera. A transit is measured from the start of one pass to
    the start of the next. Passes separated by more than `TRIP_GAP` do not form a transit.
    """
    detections_df = (
        drop_null_rows(traffic_df, *TICK_KEY, "camera_id")
        .select(*TICK_KEY, "camera_id")
        .distinct()
    )
    ordering = Ordering(("device_id",), ("timestamp", "camera_id"))
    is_same_trip = within_max_gap(TRIP_GAP)
    runs_df = aggregate_runs(
        detections_df,
        ordering,
        lambda a, b: (a["camera_id"] == b["camera_id"]) & is_same_trip(a, b),
    )
    passes_df = runs_df.selectExpr("device_id", "first.*", "last.timestamp AS left_at")
    pairs_df = with_previous(passes_df, ordering, ["timestamp", "camera_id", "left_at"])
    return pairs_df.filter(
        elapsed_micros("previous.left_at", "timestamp") <= TRIP_GAP
    ).select(
        col("previous.camera_id").alias("from_camera"),
        col("camera_id").alias("to_camera"),
        "device_id",
        elapsed_seconds("previous.timestamp", "timestamp").alias("seconds"),
    )


def transit_times(traffic_df: DataFrame) -> DataFrame:
    """Compute transit and device counts and the min, median and p90 duration in seconds per ordered camera pair."""
    transits_df = materialize(transits(traffic_df))
    stats_df = transits_df.groupBy(_LINK_KEY).agg(
        count("*").alias("transits"),
        count_distinct("device_id").alias("devices"),
        F.min("seconds").alias("min_s"),
    )
    return stats_df.join(
        compute_percentiles(
            transits_df, _LINK_KEY, "seconds", {"p50_s": 50, "p90_s": 90}
        ),
        _LINK_KEY,
    )


def fastest_paths(
    traffic_df: DataFrame, max_travel_s: int = 1800, min_devices: int = 2
) -> DataFrame:
    """Return the shortest-path travel time and hop count for camera pairs reachable within `max_travel_s`.

    Links are weighted by median transit time and must be used by at least `min_devices` devices,
    which excludes spurious links caused by a shared device id.
    """
    links_df = (
        transit_times(traffic_df)
        .filter(col("devices") >= min_devices)
        .select(*_LINK_KEY, "p50_s")
    )
    return shortest_paths(links_df.toDF("source", "target", "cost"), max_travel_s).toDF(
        *_LINK_KEY, "travel_s", "hops"
    )
