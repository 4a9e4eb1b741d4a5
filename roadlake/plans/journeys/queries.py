"""Reconstruct journeys from their logs and compare them with their routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.analytics import routes
from roadlake.operators.journeys import (
    accumulate_position,
    accumulate_time,
    reconstruct_journeys,
    filter_before_arrival,
)
from roadlake.sources.datasets import read_plans, read_table


def event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event time of each logged step from the journey's start time and the elapsed seconds."""
    return accumulate_time(
        read_table(spark, data_dir, "journey_steps"),
        read_table(spark, data_dir, "journeys"),
    )


def dead_reckoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position at each logged step from the planned route progress and the logged displacements."""
    return accumulate_position(
        read_table(spark, data_dir, "journey_steps"), read_plans(spark, data_dir)
    )


def journey_until_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journey's ticks up to, but not including, its first arrival."""
    columns = (
        "tick_id",
        "journey_id",
        "device_id",
        "timestamp",
        "latitude",
        "longitude",
    )
    return filter_before_arrival(
        read_table(spark, data_dir, "ticks").select(*columns),
        read_plans(spark, data_dir),
    )


def journey_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct timestamped tracks from relative step logs, from the start to just before arrival."""
    return reconstruct_journeys(
        read_table(spark, data_dir, "journey_steps"), read_plans(spark, data_dir)
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of completed journeys and their travel times for each route."""
    return routes.travel_times(
        read_table(spark, data_dir, "ticks"), read_plans(spark, data_dir)
    )


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each journey deviates from its straight-line route."""
    return routes.deviations(
        read_table(spark, data_dir, "ticks"), read_plans(spark, data_dir)
    )
