"""Exact spatiotemporal single-linkage clustering without an all-pairs comparison within clusters.

Events are bucketed into grid cells small enough that all events in a cell are linked, so only cells
need to be connected. Most neighbouring cell pairs are resolved by comparing their extreme events.
Events are compared pairwise only for unresolved cell pairs that are not already in the same component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    exists,
    greatest,
    struct,
    timestamp_micros,
    when,
)

from roadlake.functions.clock import elapsed_micros
from roadlake.functions.columns import salt
from roadlake.functions.geo import AXES, distance_km, position
from roadlake.operators.frames import salted_lookup, union_by_name
from roadlake.operators.graphs import connected_components
from roadlake.operators.proximity import (
    GRID_CELL_COLUMNS,
    Grid,
    find_nearby_pairs,
    sharded_join,
)
from roadlake.sources.scratch import materialize

# Cell side length as a fraction of the radius, chosen so the diagonal is just under the radius.
_CELL_SIDE_RATIO = 0.7
_EVENT_COLUMNS = ("timestamp", *AXES)


def with_clusters(
    events: DataFrame, radius_km: float, horizon: int, same: Sequence[str] = ()
) -> DataFrame:
    """Add a `cluster` label shared by all directly or transitively linked events.

    Two events are linked if they match on the `same` columns and are at most `radius_km` and `horizon` apart.
    """
    keys = [*same, *GRID_CELL_COLUMNS]
    gridded_events = materialize(
        Grid(radius_km * _CELL_SIDE_RATIO, horizon).place(events)
    )
    cells = materialize(_summarise_cells(gridded_events, keys, horizon))
    salt_col = salt(*events.columns)

    def is_linked(a: Column, b: Column) -> Column:
        within_horizon = (
            F.abs(elapsed_micros(a["timestamp"], b["timestamp"])) <= horizon
        )
        return within_horizon & (distance_km(a, b) <= radius_km)

    a, b = col("a"), col("b")
    max_distance_km = radius_km + a["spread_km"] + b["spread_km"]
    is_candidate_pair = (elapsed_micros("a.latest", "b.earliest") <= horizon) & (
        distance_km(a, b) <= max_distance_km
    )
    has_linked_extremes = exists(
        "a.outermost",
        lambda event_a: exists(
            "b.outermost", lambda event_b: is_linked(event_a, event_b)
        ),
    )
    cell_centres = cells.drop(*GRID_CELL_COLUMNS)
    neighbours = materialize(
        find_nearby_pairs(cell_centres, cell_centres, 2 * radius_km, horizon, same)
        .filter("a.timestamp < b.timestamp OR a.box < b.box")
        .filter(is_candidate_pair)
        .withColumn("proven", has_linked_extremes)
        .withColumns({"a": a.dropFields("outermost"), "b": b.dropFields("outermost")})
    )
    edges = neighbours.filter("proven").selectExpr("a.box AS source", "b.box AS target")
    components = connected_components(edges)

    unresolved_pairs = neighbours.filter(
        "NOT proven AND NOT (a.is_listed AND b.is_listed)"
    )
    unconnected_pairs = materialize(
        _filter_unconnected_pairs(unresolved_pairs, components)
    )
    if not unconnected_pairs.isEmpty():
        cell_events = gridded_events.select(
            struct(*keys).alias("box"), struct(*_EVENT_COLUMNS).alias("event")
        )
        events_a, events_b = (
            _get_candidate_events(cell_events, unconnected_pairs, side, radius_km)
            for side in "ab"
        )
        new_edges = sharded_join(
            events_a, events_b, ["source", "target"], is_linked(a, b)
        ).select("source", "target")
        components = connected_components(
            union_by_name([components.toDF("source", "target"), new_edges])
        )

    clusters = cells.join(components, col("box") == col("node"), "left")
    labels = clusters.select(*keys, coalesce("component", "box").alias("cluster"))
    return salted_lookup(gridded_events, labels, keys, salt_col, "inner").select(
        *events.columns, "cluster"
    )


def _summarise_cells(
    gridded_events: DataFrame, keys: list[str], horizon: int
) -> DataFrame:
    """Aggregate each cell into one row with the centre, bounding radius, time range and extremes of its events."""
    extremes = [
        agg_fn(struct(col(axis).alias("by"), struct(*_EVENT_COLUMNS).alias("event")))[
            "event"
        ]
        for axis in _EVENT_COLUMNS
        for agg_fn in (F.min, F.max)
    ]
    # A cell can span the antimeridian but not the prime meridian, so normalise longitudes to 0-360.
    longitude_360 = when(col("longitude") < 0, col("longitude") + 360).otherwise(
        col("longitude")
    )
    centre = position(
        *((F.min(axis) + F.max(axis)) / 2 for axis in ("latitude", longitude_360))
    )
    corners = [
        position(agg_fn("latitude"), F.min(longitude_360)) for agg_fn in (F.min, F.max)
    ]
    distinct_extremes = array_distinct(array(*extremes))
    cells = gridded_events.groupBy(keys).agg(
        timestamp_micros(col("_slot") * horizon).alias("timestamp"),
        centre["latitude"].alias("latitude"),
        centre["longitude"].alias("longitude"),
        (greatest(*(distance_km(centre, corner) for corner in corners)) + 1e-6).alias(
            "spread_km"
        ),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        distinct_extremes.alias("outermost"),
        (array_size(distinct_extremes) == count("*")).alias("is_listed"),
    )
    return cells.withColumn("box", struct(*keys))


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the cell pairs that are not yet in the same connected component."""
    for side in "ab":
        labels = components.toDF(f"{side}_node", f"{side}_component")
        pairs = pairs.join(labels, col(f"{side}.box") == col(f"{side}_node"), "left")
    return pairs.filter(
        "a_component IS NULL OR a_component IS DISTINCT FROM b_component"
    ).select("a", "b")


def _get_candidate_events(
    cell_events: DataFrame, pairs: DataFrame, side: str, radius_km: float
) -> DataFrame:
    """For each cell pair, return the events in cell `side` that may be within `radius_km` of the other cell's events."""
    other_cell = col("b" if side == "a" else "a")
    joined = cell_events.join(pairs, col("box") == col(f"{side}.box"))
    candidates = joined.filter(
        distance_km(col("event"), other_cell) <= radius_km + other_cell["spread_km"]
    )
    return candidates.selectExpr(
        "a.box AS source", "b.box AS target", f"event AS {side}"
    )
