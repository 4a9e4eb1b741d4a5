"""Forecast a vehicle's speed at its next tick from its last few readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from roadlake.analytics.tracks import (
    TICK_GAP,
    TIMELINE_ORDERING,
    TRIP_GAP,
    speed_readings,
)
from roadlake.feeds import TICK_KEY
from roadlake.functions.clock import SECOND, elapsed_micros
from roadlake.functions.columns import any_of, clamp
from roadlake.functions.measures import VALID_RANGES, STOPPED_BELOW_KPH
from roadlake.models.training import fit_predict_regressor
from roadlake.operators.sequences import with_previous
from roadlake.sources.scratch import materialize

_LAG_COLUMNS = ("previous", "previous_2", "previous_3", "previous_4")
# Minimum reporting interval of a single device. Shorter intervals mean that several devices share an id.
_MIN_TICK_INTERVAL = 29 * SECOND
_DRIVING_REGIMES = ("shared", "standing", "starting", "cruising")


def forecast_speeds(
    vehicle: DataFrame, cutoff: datetime, model_path: str | None = None
) -> DataFrame:
    """Train on readings before `cutoff` and return a `predicted_speed` for each later reading.

    Only readings within `TICK_GAP` of the previous one are included, and predictions use only earlier readings.
    The model is a linear autoregression with separate coefficients for each driving regime.
    """
    samples = materialize(_with_lagged_speeds(vehicle))
    is_training = col("timestamp") < cutoff
    previous_speed = col("previous")
    predictions = fit_predict_regressor(
        samples.filter(is_training),
        samples.filter(~is_training),
        _build_features(),
        "speed",
        previous_speed,
        model_path,
    )
    return predictions.select(
        *TICK_KEY,
        "speed",
        clamp("prediction", *VALID_RANGES["speed"]).alias("predicted_speed"),
    )


def _with_lagged_speeds(vehicle: DataFrame) -> DataFrame:
    """Add four lagged speeds to each reading, replacing lags from an earlier trip with the nearest valid lag."""
    readings = with_previous(
        speed_readings(vehicle),
        TIMELINE_ORDERING,
        ["timestamp", "speed"],
        depth=len(_LAG_COLUMNS),
    )
    lag_ages = [
        elapsed_micros(f"{name}.timestamp", "timestamp") for name in _LAG_COLUMNS
    ]
    same_trip_speeds = [
        when(age <= TRIP_GAP, col(f"{name}.speed"))
        for name, age in zip(_LAG_COLUMNS, lag_ages)
    ]
    speeds = [coalesce(*same_trip_speeds[lag::-1]) for lag in range(len(_LAG_COLUMNS))]
    regime = (
        when(
            any_of(
                age < lag * _MIN_TICK_INTERVAL
                for lag, age in enumerate(lag_ages, start=1)
            ),
            "shared",
        )
        .when(speeds[0] < STOPPED_BELOW_KPH, "standing")
        .when(least(*speeds) < STOPPED_BELOW_KPH, "starting")
        .otherwise("cruising")
    )
    lag_features = [speed.alias(name) for name, speed in zip(_LAG_COLUMNS, speeds)]
    return readings.filter(lag_ages[0] <= TICK_GAP).select(
        *TICK_KEY, "speed", regime.alias("situation"), *lag_features
    )


def _build_features() -> list[Column]:
    base_features = [lit(1.0), *map(col, _LAG_COLUMNS), greatest(*_LAG_COLUMNS)]
    regime_indicators = [col("situation") == regime for regime in _DRIVING_REGIMES]
    return [
        when(indicator, feature).otherwise(0.0)
        for indicator in regime_indicators
        for feature in base_features
    ]
