"""Parse locations from stored JSON strings or wire-format arrays into coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get, when

from roadlake.feeds import TEXT_TYPE
from roadlake.functions.geo import parse_position, is_valid_position, position
from roadlake.operators.frames import flatten, drop_null_rows


def parse_location(df: DataFrame, location_col: str = "location") -> DataFrame:
    """Add `latitude` and `longitude`; both are null unless the location is a valid `[lat, lon]` pair.

    A valid location is an array, or JSON array string, of exactly two numbers within the latitude and
    longitude ranges. Invalid values, including swapped coordinates, are not corrected.
    """
    if df.schema[location_col].dataType == TEXT_TYPE:
        candidate = parse_position(location_col)
    else:
        candidate = when(
            array_size(location_col) == 2,
            position(get(location_col, 0), get(location_col, 1)),
        )
    coordinates = col("_pair")
    return flatten(
        df.withColumn("_pair", candidate),
        when(is_valid_position(coordinates), coordinates),
        keep=df.columns,
    )


def with_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid `location` and replace that column with `latitude` and `longitude`."""
    return drop_null_rows(
        parse_location(drop_null_rows(df, "location")), "latitude"
    ).drop("location")
