"""Feed definitions: the message schema and lake table schema for each record type.

The encoder, decoders and validator share these definitions, so producer and consumer
schemas cannot drift apart. To add a feed, define a new `Feed`; no job has to change.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    TimestampType,
)

from roadlake.functions.clock import MINUTE

TEXT_TYPE = StringType()
MEASURE_TYPE = FloatType()
COORDINATES_TYPE = ArrayType(DoubleType())


@dataclass(frozen=True)
class Field:
    """A column in a feed's schema.

    Attributes:
        name: The column name, and the JSON key it is read from.
        stored: The column's type in the lake.
        wire: The type that producers send, if it differs from `stored`.
        aliases: Alternative JSON keys, tried in order after `name`.
        levels: Lowercase labels that map to the integers 1, 2, 3 and so on.
        extra: Whether the field is sent but is not part of the basic table schema.
    """

    name: str
    stored: DataType = TEXT_TYPE
    wire: DataType | None = None
    aliases: tuple[str, ...] = ()
    levels: tuple[str, ...] = ()
    extra: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        """All JSON keys accepted for this field, in order of precedence."""
        return (self.name, *self.aliases)


ID = Field("id")
DEVICE_ID = Field("device_id")
EVENT_TIME = Field("timestamp", TimestampType())
HEADER_FIELDS = (ID, DEVICE_ID, EVENT_TIME)
LOCATION = Field("location", wire=COORDINATES_TYPE)
SEVERITY = Field("severity", IntegerType(), levels=("low", "medium", "high"))

# Join key across feeds. `id` is unique to each record and never matches across feeds.
TICK_KEY = ("device_id", "timestamp")


@dataclass(frozen=True)
class Feed:
    """A stream of flat JSON records that start with `id`, `device_id` and `timestamp`.

    Attributes:
        name: The feed name, used in queries and in the lake table name `<name>_data`.
        topic: The topic that the records are published to.
        readings: The feed-specific fields that follow the three header fields.
        delay: The allowed lateness relative to the latest event time seen, in microseconds.
        source_tz: The time zone assumed for event times without a UTC offset.
    """

    name: str
    topic: str
    readings: tuple[Field, ...]
    delay: int = 2 * MINUTE
    source_tz: str = "UTC"

    @property
    def table(self) -> str:
        """The name of the feed's lake table and of its checkpoint."""
        return f"{self.name}_data"

    @property
    def fields(self) -> tuple[Field, ...]:
        """All fields that producers send."""
        return (*HEADER_FIELDS, *self.readings)

    @property
    def basic_fields(self) -> tuple[Field, ...]:
        """The basic table schema: all non-extra fields, without their wire types, aliases or levels."""
        return tuple(
            Field(field.name, field.stored) for field in self.fields if not field.extra
        )


VEHICLE = Feed(
    "vehicle",
    "vehicle_topic",
    (
        LOCATION,
        Field("speed", MEASURE_TYPE),
        Field("direction"),
        Field("make"),
        Field("model"),
        Field("year", IntegerType()),
        Field("fuel_type"),
    ),
)
GPS = Feed(
    "gps",
    "gps_topic",
    (Field("speed", MEASURE_TYPE), Field("direction"), Field("vehicle_type")),
)
TRAFFIC = Feed(
    "traffic", "traffic_topic", (LOCATION, Field("camera_id"), Field("snapshot"))
)
WEATHER = Feed(
    "weather",
    "weather_topic",
    (
        LOCATION,
        Field("temperature_celsius", MEASURE_TYPE),
        Field("humidity_percent", MEASURE_TYPE),
        Field("condition"),
        Field("precipitation_mm", MEASURE_TYPE),
        Field("wind_speed_kph", MEASURE_TYPE, aliases=("wind_speed_kmh",)),
        Field("air_quality_index", MEASURE_TYPE),
    ),
)
EMERGENCY = Feed(
    "emergency",
    "emergency_topic",
    (
        Field("type"),
        LOCATION,
        SEVERITY,
        Field("status", extra=True),
        Field("description", extra=True),
    ),
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)


def declared(feeds: Iterable[Feed], default: Feed) -> Feed:
    """Return the feed in `feeds` with the same name as `default`, or `default` if there is none."""
    return next((feed for feed in feeds if feed.name == default.name), default)
