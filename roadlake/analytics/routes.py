"""Compare journeys with their planned routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from roadlake.functions.clock import elapsed_seconds
from roadlake.functions.geo import position, segment_distance_km
from roadlake.operators.journeys import has_arrived, join_valid_ticks_to_plans
from roadlake.operators.percentiles import compute_percentiles
from roadlake.sources.scratch import materialize


def travel_times(ticks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return started and completed journey counts and exact travel time percentiles (in seconds) per route."""
    journey_ticks = join_valid_ticks_to_plans(ticks, plans, "timestamp").filter(
        "timestamp >= start_time"
    )
    travel_seconds = F.min(
        when(has_arrived(), elapsed_seconds("start_time", "timestamp"))
    )
    journeys = materialize(
        journey_ticks.groupBy("route_id", "route_name", "journey_id").agg(
            travel_seconds.alias("travel_s")
        )
    )
    counts = journeys.groupBy("route_id", "route_name").agg(
        count("*").alias("journeys"), count("travel_s").alias("arrived")
    )
    return counts.join(
        compute_percentiles(
            journeys, ["route_id"], "travel_s", {"p50_s": 50, "p90_s": 90}
        ),
        "route_id",
        "left",
    )


def deviations(
    ticks: DataFrame, plans: DataFrame, off_route_km: float = 1.0
) -> DataFrame:
    """Summarise how far each journey's ticks deviate from the straight line between origin and destination."""
    deviation = segment_distance_km(
        position(),
        position("origin_lat", "origin_lon"),
        position("dest_lat", "dest_lon"),
    )
    return (
        join_valid_ticks_to_plans(ticks, plans)
        .withColumn("km", deviation)
        .groupBy("journey_id", "route_id")
        .agg(
            count("*").alias("ticks"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
            count_if(col("km") > off_route_km).alias("off_route_ticks"),
        )
    )
