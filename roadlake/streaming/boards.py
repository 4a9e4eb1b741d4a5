"""Current-state tables with one row per device, open incident or journey arrival.

Each row is selected by event time, so results do not depend on batch order or size,
and late records are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadlake.feeds import (
    COORDINATES_TYPE,
    DEVICE_ID,
    EMERGENCY,
    EVENT_TIME,
    FEEDS,
    MEASURE_TYPE,
    SEVERITY,
    TICK_KEY,
    VEHICLE,
    Feed,
    Field,
    declared,
)
from roadlake.functions.columns import label
from roadlake.operators.decoding import decode
from roadlake.operators.frames import (
    first_per_key,
    last_per_key,
    create_empty_df,
    drop_null_rows,
    union_by_name,
)
from roadlake.operators.journeys import get_first_arrivals
from roadlake.operators.locations import with_valid_coordinates
from roadlake.operators.validation import VALID
from roadlake.sources.lake import Lake
from roadlake.sources.tables import TOMBSTONE_COLUMN, BatchTable
from roadlake.sources.topics import ARRIVAL_ORDER_COLUMNS, Broker
from roadlake.streaming.flows import Flow, run
from roadlake.streaming.intake import get_released_table


def device_states(
    broker: Broker, lake: Lake, every: str | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Upsert each device's latest valid position, with its reported speed and direction, into `device_states`."""
    fields = [
        DEVICE_ID,
        EVENT_TIME,
        Field("location", COORDINATES_TYPE),
        Field("speed", MEASURE_TYPE),
        Field("direction"),
    ]
    positions_df = with_valid_coordinates(
        drop_null_rows(
            _read_decoded_stream(broker, lake, declared(feeds, VEHICLE), fields),
            *TICK_KEY,
        )
    )
    latest_df = last_per_key(
        positions_df, ["device_id"], ["timestamp", *ARRIVAL_ORDER_COLUMNS]
    )
    states_df = latest_df.select(
        *TICK_KEY, "latitude", "longitude", "speed", "direction"
    )
    return _upsert_stream(states_df, lake, "device_states", ["device_id"], every)


def open_incidents(
    broker: Broker, lake: Lake, every: str | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Maintain `open_incidents`, with one row per device and incident type whose latest report is active.

    A resolved incident is deleted from the table but kept in streaming state, so that an older
    'active' report arriving late cannot reopen it.
    """
    fields = [
        DEVICE_ID,
        EVENT_TIME,
        Field("type"),
        Field("status"),
        SEVERITY,
        Field("description"),
    ]
    decoded_df = _read_decoded_stream(broker, lake, declared(feeds, EMERGENCY), fields)
    normalised_df = decoded_df.withColumns(
        {"type": label("type"), "status": label("status")}
    )
    reports_df = drop_null_rows(normalised_df, *TICK_KEY, "type").filter(
        col("status").isin("active", "resolved")
    )
    incidents_df = last_per_key(
        reports_df, ["device_id", "type"], ["timestamp", *ARRIVAL_ORDER_COLUMNS]
    ).select(
        "device_id",
        "type",
        col("timestamp").alias("reported_at"),
        "severity",
        "description",
        (col("status") == "resolved").alias(TOMBSTONE_COLUMN),
    )
    return _upsert_stream(
        incidents_df, lake, "open_incidents", ["device_id", "type"], every
    )


def last_seen(
    lake: Lake, every: str | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Upsert each device's latest event time into `last_seen`, using messages that `land_validated` marked valid."""
    schema = StructType.fromDDL("verdict string, device_id string, timestamp timestamp")
    valid_df = union_by_name(
        get_released_table(lake, feed.table).stream(schema) for feed in feeds
    ).filter(col("verdict") == VALID)
    latest_df = valid_df.groupBy("device_id").agg(F.max("timestamp").alias("last_time"))
    return _upsert_stream(latest_df, lake, "last_seen", ["device_id"], every)


def arrivals(
    ticks: DataFrame, plans: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Upsert each journey's first arrival into `arrivals`, correcting it if an earlier tick comes in late.

    The first arrivals within each batch feed a streaming minimum, so no batch rereads earlier results.
    """
    staging_table = BatchTable(lake.spark, lake.staging("arrivals_by_batch"))

    def stage_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.append(get_first_arrivals(batch_df, plans), batch_id)

    positions_df = ticks.select(
        "tick_id", "journey_id", "timestamp", "latitude", "longitude"
    )
    staging_flow = Flow(
        positions_df,
        staging_table.path,
        lake.checkpoint("arrivals_by_batch"),
        stage_arrivals,
    )
    candidates_df = staging_table.stream(
        get_first_arrivals(
            create_empty_df(lake.spark, positions_df.schema), plans
        ).schema
    )
    first_arrivals_df = first_per_key(
        candidates_df, ["journey_id"], ["arrived_at", "tick_id"]
    )
    return _upsert_stream(
        first_arrivals_df,
        lake,
        "arrivals",
        ["journey_id"],
        every,
        after=[staging_flow],
        grows=True,
    )


def _read_decoded_stream(
    broker: Broker, lake: Lake, feed: Feed, fields: Sequence[Field]
) -> DataFrame:
    return decode(
        broker.stream(lake.spark, feed.topic),
        fields,
        ARRIVAL_ORDER_COLUMNS,
        feed.source_tz,
    )


def _upsert_stream(
    updates_df: DataFrame,
    lake: Lake,
    name: str,
    keys: Sequence[str],
    every: str | None,
    after: Sequence[Flow] = (),
    grows: bool = False,
) -> DataFrame:
    """Upsert a streaming aggregate's updates into a keyed table and return the table's current rows."""
    table = lake.keyed(name, keys, updates_df.drop(TOMBSTONE_COLUMN).schema, grows)
    run(
        after,
        [
            Flow(
                updates_df,
                lake.data(name),
                lake.checkpoint(name),
                table.upsert,
                mode="update",
            )
        ],
        every=every,
    )
    return table.read()
