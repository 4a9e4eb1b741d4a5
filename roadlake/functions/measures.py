"""Range validation for sensor readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from roadlake.functions.columns import in_range_or_null

MAX_SPEED_KPH = 250
STOPPED_BELOW_KPH = 1

# Physically possible (min, max) for each measure, inclusive.
VALID_RANGES = {
    "speed": (0, MAX_SPEED_KPH),
    "temperature_celsius": (-60, 60),
    "humidity_percent": (0, 100),
    "precipitation_mm": (0, 500),
    "wind_speed_kph": (0, 500),
    "air_quality_index": (0, 500),
}


def is_valid_reading(measure: str) -> Column:
    """Check that a reading is in its valid range. Supports Parquet predicate pushdown."""
    return col(measure).between(*VALID_RANGES[measure])


def valid_reading_or_null(measure: str) -> Column:
    """Return the reading as a double, or null if out of range (e.g. fault codes such as -1, 655.35 or NaN)."""
    return in_range_or_null(measure, *VALID_RANGES[measure]).cast("double")
