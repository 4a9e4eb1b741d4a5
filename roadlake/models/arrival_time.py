"""Predict a journey's remaining travel time to its destination."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, nanvl, when

from roadlake.functions.clock import SECOND, elapsed_micros
from roadlake.functions.columns import clamp
from roadlake.functions.geo import distance_km, position
from roadlake.functions.measures import valid_reading_or_null
from roadlake.models.training import fit_predict_regressor
from roadlake.operators.journeys import (
    join_to_ticks,
    has_arrived,
    join_valid_ticks_to_plans,
)
from roadlake.sources.scratch import materialize

# Pace in seconds per kilometre: the default when no data is available, and the plausible range.
_DEFAULT_PACE = 100.0
_PACE_RANGE = (25.0, 400.0)
# A GPS fix more than this many route lengths from the destination is treated as an outlier.
_MAX_DISTANCE_RATIO = 1.2


def predict_remaining_time(
    ticks: DataFrame, plans: DataFrame, cutoff: datetime, model_path: str | None = None
) -> DataFrame:
    """Train on journeys starting before `cutoff` and return `remaining_s` and `predicted_s` for later journeys' ticks.

    The linear model uses three features: remaining distance, remaining time at the journey's average
    pace so far, and remaining time at the current speed. All are derived only from the tick and its plan.
    """
    progress = materialize(_progress(ticks, plans))
    arrivals = (
        progress.filter("arrived")
        .groupBy("journey_id")
        .agg(F.min("timestamp").alias("arrived_at"))
    )
    samples = materialize(
        join_to_ticks(progress, arrivals)
        .filter("timestamp < arrived_at")
        .withColumn("remaining_s", elapsed_micros("timestamp", "arrived_at") / SECOND)
    )
    is_training = col("start_time") < cutoff
    remaining_km = col("km_left")
    time_at_avg_pace = remaining_km * col("pace_so_far")
    features = [remaining_km, time_at_avg_pace, remaining_km * col("pace_now")]
    predictions = fit_predict_regressor(
        samples.filter(is_training),
        samples.filter(~is_training),
        features,
        "remaining_s",
        time_at_avg_pace,
        model_path,
    )
    clamped_prediction = greatest("prediction", lit(0.0))
    return predictions.select(
        "tick_id", "journey_id", "remaining_s", clamped_prediction.alias("predicted_s")
    )


def _progress(ticks: DataFrame, plans: DataFrame) -> DataFrame:
    origin = position("origin_lat", "origin_lon")
    destination = position("dest_lat", "dest_lon")
    route_km = distance_km(origin, destination)
    remaining_km = least(
        distance_km(position(), destination), route_km * _MAX_DISTANCE_RATIO
    )
    travelled_km = least(distance_km(origin, position()), route_km)
    # Smooth with a prior of one kilometre at the default pace to stabilise a journey's first ticks.
    avg_pace = (elapsed_micros("start_time", "timestamp") / SECOND + _DEFAULT_PACE) / (
        travelled_km + 1
    )
    current_pace = when(
        valid_reading_or_null("speed").isNull(), _DEFAULT_PACE
    ).otherwise(3600 / greatest("speed", lit(1.0)))
    return (
        join_valid_ticks_to_plans(ticks, plans, "timestamp", "speed")
        .filter("timestamp >= start_time")
        .select(
            "tick_id",
            "journey_id",
            "timestamp",
            "start_time",
            has_arrived().alias("arrived"),
            nanvl(remaining_km, lit(0.0)).alias("km_left"),
            clamp(avg_pace, *_PACE_RANGE).alias("pace_so_far"),
            clamp(current_pace, *_PACE_RANGE).alias("pace_now"),
        )
    )
