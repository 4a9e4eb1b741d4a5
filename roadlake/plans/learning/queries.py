"""Train and apply models using a time-based split: fit on earlier rows and predict on later ones."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import EMERGENCY, VEHICLE, WEATHER
from roadlake.models.arrival_time import predict_remaining_time
from roadlake.models.driving_styles import cluster_driving_styles
from roadlake.models.missing_labels import predict_weather_conditions, predict_severity
from roadlake.models.speed_forecast import forecast_speeds
from roadlake.sources.datasets import read_plans, read_table

LAKE_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)
JOURNEY_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def speed_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast speed for every tick from `LAKE_CUTOFF` onwards."""
    return forecast_speeds(read_table(spark, data_dir, VEHICLE.table), LAKE_CUTOFF)


def journey_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted time to arrival at every tick of journeys from `JOURNEY_CUTOFF` onwards."""
    return predict_remaining_time(
        read_table(spark, data_dir, "ticks"),
        read_plans(spark, data_dir),
        JOURNEY_CUTOFF,
    )


def incident_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity using type and text for every incident with a description, from `LAKE_CUTOFF` onwards."""
    return predict_severity(read_table(spark, data_dir, EMERGENCY.table), LAKE_CUTOFF)


def weather_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of every weather record from `LAKE_CUTOFF` onwards, using its measurements."""
    return predict_weather_conditions(
        read_table(spark, data_dir, WEATHER.table), LAKE_CUTOFF
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's driving features and its assignment to one of four driving style clusters."""
    return cluster_driving_styles(read_table(spark, data_dir, VEHICLE.table))
