"""Event-time streaming joins, windows and sessions. Each public function runs a job and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, session_window, window
from pyspark.sql.types import DoubleType

from roadlake.feeds import (
    COORDINATES_TYPE,
    GPS,
    MEASURE_TYPE,
    TICK_KEY,
    VEHICLE,
    WEATHER,
    Feed,
    Field,
)
from roadlake.functions.clock import MINUTE, format_interval
from roadlake.functions.geo import AREA_CELLS_PER_DEGREE, CELL_COLUMNS, grid_cell
from roadlake.functions.measures import (
    STOPPED_BELOW_KPH,
    is_valid_reading,
    valid_reading_or_null,
)
from roadlake.operators.correlation import correlate
from roadlake.operators.locations import with_valid_coordinates
from roadlake.sources.lake import Lake
from roadlake.sources.topics import Broker
from roadlake.streaming.live import LiveJob, LiveSettings, is_data_record


def correlated_ticks(
    broker: Broker, lake: Lake, settings: LiveSettings = LiveSettings(), parts: int = 1
) -> DataFrame:
    """Left join vehicle records to GPS and weather records on the tick key and write to `correlated_ticks`.

    Unmatched vehicle records are emitted with nulls once the watermark passes them. Increase `parts` if the
    vehicle topic is skewed toward a single tick. The value is fixed on the first run because join state is
    keyed by part, so changing it would cause buffered records to miss their matches.
    """
    job = LiveJob(broker, lake, "correlated_ticks", settings)
    job.fix("parts", parts)
    speed_field = Field("speed", MEASURE_TYPE)
    fields_by_feed = {
        VEHICLE: [speed_field],
        GPS: [speed_field],
        WEATHER: [Field("condition")],
    }
    streams = {
        feed: job.records(feed, fields).filter(is_data_record())
        for feed, fields in fields_by_feed.items()
    }
    joined_df = correlate(streams, "left", stream_parts=parts)
    reading_columns = [
        f"{feed.name}_{field.name}"
        for feed, fields in fields_by_feed.items()
        for field in fields
    ]
    ticks_df = joined_df.select(
        *TICK_KEY, *(f"{feed.name}_id" for feed in fields_by_feed), *reading_columns
    )
    job.run(ticks_df)
    return lake.read(job.table, ticks_df.schema)


def speed_windows(
    broker: Broker,
    lake: Lake,
    settings: LiveSettings = LiveSettings(),
    length: int = 5 * MINUTE,
) -> DataFrame:
    """Upsert traffic metrics per area and tumbling window into `speed_windows`.

    A window's row is inserted when its first record arrives and updated until the watermark closes the window.
    """
    job = LiveJob(broker, lake, "speed_windows", settings)
    metrics_df = (
        _read_area_samples(job, VEHICLE, "speed")
        .groupBy(window("timestamp", format_interval(length)), *CELL_COLUMNS)
        .agg(
            count("*").alias("records"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            count_if(col("speed") < STOPPED_BELOW_KPH).alias("stopped_records"),
        )
        .transform(_flatten_window_start)
    )
    table = lake.keyed(
        job.table, ["window_start", *CELL_COLUMNS], metrics_df.schema, grows=True
    )
    job.run(metrics_df, table.upsert, mode="update")
    return table.read()


def air_quality_alerts(
    broker: Broker,
    lake: Lake,
    settings: LiveSettings = LiveSettings(),
    threshold: float = 100,
    min_records: int = 3,
    length: int = 30 * MINUTE,
    slide: int = 10 * MINUTE,
) -> DataFrame:
    """Append an alert to `air_quality_alerts` for each area and sliding window whose mean AQI exceeds `threshold`.

    Each alert is written once, when its window closes, so it never needs to be retracted.
    """
    job = LiveJob(broker, lake, "air_quality_alerts", settings)
    alerts_df = (
        _read_area_samples(job, WEATHER, "air_quality_index")
        .groupBy(
            window("timestamp", format_interval(length), format_interval(slide)),
            *CELL_COLUMNS,
        )
        .agg(
            count("*").alias("records"),
            avg("air_quality_index").alias("mean_aqi"),
            F.max("air_quality_index").alias("max_aqi"),
        )
        .filter((col("records") >= min_records) & (col("mean_aqi") > threshold))
        .transform(_flatten_window_start)
    )
    job.run(alerts_df)
    return lake.read(job.table, alerts_df.schema)


def driving_sessions(
    broker: Broker,
    lake: Lake,
    settings: LiveSettings = LiveSettings(),
    gap: int = 10 * MINUTE,
) -> DataFrame:
    """Sessionize GPS records per device with an inactivity timeout of `gap` and append to `driving_sessions`.

    Sessions are merged within each input partition before the shuffle, so a high-volume device sends only
    a few partial sessions to the task that holds its state.
    """
    job = LiveJob(broker, lake, "driving_sessions", settings)
    sessions_df = (
        job.records(GPS, [Field("speed", DoubleType())], lambda df: df.drop("id"))
        .filter(is_data_record())
        .groupBy("device_id", session_window("timestamp", format_interval(gap)))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("records"),
            avg(valid_reading_or_null("speed")).alias("mean_speed"),
            F.max(valid_reading_or_null("speed")).alias("max_speed"),
        )
        .drop("session_window")
    )
    job.run(sessions_df)
    return lake.read(job.table, sessions_df.schema)


def _read_area_samples(job: LiveJob, feed: Feed, measure: str) -> DataFrame:
    """Return a stream of the feed's valid `measure` readings, each with its timestamp and area grid cell."""

    def prepare_samples(df: DataFrame) -> DataFrame:
        return with_valid_coordinates(df.filter(is_valid_reading(measure))).select(
            "timestamp", *grid_cell(AREA_CELLS_PER_DEGREE), measure
        )

    return job.records(
        feed,
        [Field("location", COORDINATES_TYPE), Field(measure, DoubleType())],
        prepare_samples,
    ).filter(is_data_record())


def _flatten_window_start(windows: DataFrame) -> DataFrame:
    return windows.select(col("window.start").alias("window_start"), "*").drop("window")
