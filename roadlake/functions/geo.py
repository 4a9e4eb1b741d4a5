"""Geospatial expressions. A position is a struct with `latitude` and `longitude` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asin,
    atan2,
    concat,
    cos,
    degrees,
    floor,
    format_string,
    greatest,
    hypot,
    least,
    lit,
    nullif,
    pmod,
    radians,
    rint,
    sin,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from roadlake.functions.columns import ColumnLike, to_column, label

AXES = ("latitude", "longitude")
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.195

# Grid resolutions in cells per degree: an area is about 11 km wide, a block about 1.1 km.
AREA_CELLS_PER_DEGREE = 10
BLOCK_CELLS_PER_DEGREE = 100
CELL_COLUMNS = ("lat_cell", "lon_cell")

# Reported directions, clockwise from north in steps of 45 degrees.
COMPASS_DIRECTIONS = (
    "north",
    "north-east",
    "east",
    "south-east",
    "south",
    "south-west",
    "west",
    "north-west",
)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+{_WHITESPACE_PATTERN}"
_NUMBER_PAIR_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_NUMBER_PATTERN},{_NUMBER_PATTERN}\]{_WHITESPACE_PATTERN}\z"


def position(
    latitude: ColumnLike = "latitude", longitude: ColumnLike = "longitude"
) -> Column:
    """Build a position struct from latitude and longitude columns."""
    return struct(
        to_column(latitude).alias("latitude"), to_column(longitude).alias("longitude")
    )


def parse_position(text: ColumnLike) -> Column:
    """Parse a JSON array of exactly two numbers into a position. Any other input returns null."""
    lat_text = substring_index(substring_index(text, ",", 1), "[", -1)
    lon_text = substring_index(substring_index(text, ",", -1), "]", 1)
    return when(
        to_column(text).rlike(_NUMBER_PAIR_PATTERN),
        position(lat_text.try_cast("double"), lon_text.try_cast("double")),
    )


def is_valid_position(point: Column) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. Never true for null or NaN."""
    return point["latitude"].between(-90, 90) & point["longitude"].between(-180, 180)


def wrap_longitude(longitude: Column) -> Column:
    """Wrap a longitude or longitude difference to [-180, 180]."""
    return longitude - rint(longitude / 360) * 360


def mean_position(point: Column, weight: Column | float = 1.0) -> Column:
    """Aggregate nearby positions into a weighted mean, even if they span the antimeridian."""
    lon_rad = radians(point["longitude"])
    mean_lat = F.sum(point["latitude"] * weight) / F.sum(lit(weight))
    return position(
        mean_lat,
        degrees(atan2(F.sum(sin(lon_rad) * weight), F.sum(cos(lon_rad) * weight))),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # Rounding can push the haversine above 1 for antipodes. `least` skips nulls, so the bound must propagate them.
    upper_bound = (
        a["latitude"] + a["longitude"] + b["latitude"] + b["longitude"]
    ) * 0 + 1
    return asin(sqrt(least(haversine, upper_bound))) * (2 * EARTH_RADIUS_KM)


def unit_vector(point: Column) -> list[Column]:
    """Convert a position to x, y and z on the unit sphere, so proximity checks need no trigonometry."""
    lat_rad = radians(point["latitude"])
    lon_rad = radians(point["longitude"])
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def chord_to_arc_km(chord: Column) -> Column:
    """Convert the chord length between two unit vectors to a great-circle distance."""
    return asin(chord / 2) * (2 * EARTH_RADIUS_KM)


def bearing(a: Column, b: Column) -> Column:
    """Compute the initial great-circle bearing from `a` to `b`, in degrees clockwise from north."""
    lat_a = radians(a["latitude"])
    lat_b = radians(b["latitude"])
    dlon = radians(b["longitude"] - a["longitude"])
    north = cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(dlon)
    return pmod(degrees(atan2(sin(dlon) * cos(lat_b), north)), lit(360.0))


def heading(direction: ColumnLike) -> Column:
    """Convert a compass direction such as "North-East" to degrees, or null if it is unrecognized."""
    direction_index = array_position(lit(list(COMPASS_DIRECTIONS)), label(direction))
    return (nullif(direction_index, lit(0)) - 1) * 45


def angle_between(a: Column, b: Column) -> Column:
    """Return the smallest angle between two bearings, in degrees."""
    difference = F.abs(a - b)
    return least(difference, 360 - difference)


def grid_cell(
    cells_per_degree: int, point: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Return `lat_cell` and `lon_cell` for `point`, which defaults to the row's coordinate columns."""
    point = position() if point is None else point
    return [
        floor(point["latitude"] * cells_per_degree)
        .cast("int")
        .alias(f"{prefix}lat_cell"),
        floor(point["longitude"] * cells_per_degree)
        .cast("int")
        .alias(f"{prefix}lon_cell"),
    ]


def plane_offset(origin: Column, point: Column) -> tuple[Column, Column]:
    """Return the east and north offsets in km, using an equirectangular projection centered on `origin`."""
    east_km = (
        (point["longitude"] - origin["longitude"])
        * cos(radians(origin["latitude"]))
        * KM_PER_DEGREE
    )
    return east_km, (point["latitude"] - origin["latitude"]) * KM_PER_DEGREE


def segment_distance_km(point: Column, start: Column, end: Column) -> Column:
    """Compute the shortest distance from `point` to a line segment, using a planar approximation."""
    x, y = plane_offset(start, point)
    end_x, end_y = plane_offset(start, end)
    projection = try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y)
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(x - fraction * end_x, y - fraction * end_y)


def to_wkt_linestring(points: Column) -> Column:
    """Format an array of positions as a WKT LINESTRING for GIS tools."""
    coordinates = transform(
        points,
        lambda point: format_string("%.6f %.6f", point["longitude"], point["latitude"]),
    )
    return concat(lit("LINESTRING ("), array_join(coordinates, ", "), lit(")"))
