"""Infer junctions and road centre lines from vehicle tracks.

Legs are mapped onto a grid. Each cell becomes a node at the mean position of the tracks through it,
and cell transitions made by enough devices become links. After this single aggregation, the cost
scales with the size of the road network rather than the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from roadlake.analytics.tracks import (
    TICK_GAP,
    is_driven,
    points,
    subdivide_legs,
    with_legs,
)
from roadlake.functions.geo import distance_km, to_wkt_linestring, mean_position
from roadlake.operators.frames import union_by_name
from roadlake.operators.graphs import split_into_chains
from roadlake.sources.scratch import materialize

_STUB_PASSES = 2


def road_segments(
    vehicle: DataFrame,
    cells_per_degree: int = 300,
    min_devices: int = 2,
    min_share: float = 0.08,
) -> DataFrame:
    """Return one row per road segment between two junctions or dead ends.

    Each row has the id, position and degree (number of roads) of both end nodes, the segment length,
    the mean device count along the segment, and its `centre_line` as WKT.

    Args:
        vehicle: The landed vehicle table.
        cells_per_degree: Grid resolution. Roads less than one cell apart are merged.
        min_devices: Minimum number of distinct devices that must have driven a link.
        min_share: Minimum device count as a fraction of the busiest link at the less busy endpoint. This
            local threshold filters out shortcuts beside a busy road, regardless of traffic elsewhere.
    """
    sub_legs = subdivide_legs(
        with_legs(points(vehicle)).filter(is_driven(TICK_GAP)), cells_per_degree
    )
    start_cell = _cell_id(col("start"), cells_per_degree)
    end_cell = _cell_id(col("end"), cells_per_degree)
    crossing = mean_position(col("middle"))
    transitions = materialize(
        sub_legs.filter(start_cell != end_cell)
        .groupBy(
            least(start_cell, end_cell).alias("source"),
            greatest(start_cell, end_cell).alias("target"),
        )
        .agg(count_distinct("device_id").alias("devices"), crossing.alias("crossing"))
    )
    peak_counts = _symmetrize_links(transitions).groupBy("source").agg(F.max("devices"))
    with_peaks = transitions.join(peak_counts.toDF("source", "one"), "source").join(
        peak_counts.toDF("target", "other"), "target"
    )
    device_threshold = greatest(lit(min_devices), least("one", "other") * min_share)
    frequent_links = materialize(
        with_peaks.filter(col("devices") >= device_threshold).select(
            *transitions.columns
        )
    )
    links = materialize(_break_short_cycles(frequent_links))
    for _ in range(_STUB_PASSES):
        links = materialize(_prune_stubs(links))
    return _build_segments(links, _node_positions(frequent_links))


def _cell_id(point: Column, cells_per_degree: int) -> Column:
    grid_row = floor((point["latitude"] + 90) * cells_per_degree)
    grid_col = floor((point["longitude"] + 180) * cells_per_degree)
    return grid_row * (360 * cells_per_degree + 1) + grid_col


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return union_by_name(
        [links, links.withColumns({"source": col("target"), "target": col("source")})]
    )


def _node_degrees(links: DataFrame) -> DataFrame:
    return (
        _symmetrize_links(links)
        .groupBy(col("source").alias("node"))
        .agg(count("*").cast("int").alias("roads"))
    )


def _node_positions(links: DataFrame) -> DataFrame:
    """Estimate each node's position as the device-weighted mean of its cell's entry and exit points."""
    centroid = mean_position(col("crossing"), col("devices"))
    return (
        _symmetrize_links(links)
        .groupBy(col("source").alias("node"))
        .agg(centroid.alias("place"))
    )


def _break_short_cycles(links: DataFrame) -> DataFrame:
    """Drop the lowest-traffic link of every cycle of three or four cells, preserving connectivity.

    These cycles occur where a road clips the corner or edge of a cell. A cell has at most eight links.
    """
    weighted_links = links.withColumn("strength", struct("devices", "source", "target"))
    steps = _symmetrize_links(weighted_links).selectExpr(
        "source AS at", "target AS next", "strength AS step_strength"
    )
    walks = weighted_links.select(
        "source", "target", "strength", col("source").alias("at")
    )
    alternate_paths = []
    for _ in range(3):
        stronger_steps = walks.join(steps, "at").filter("step_strength > strength")
        walks = stronger_steps.selectExpr("source", "target", "strength", "next AS at")
        alternate_paths.append(walks.filter("at = target"))
    return links.join(
        union_by_name(alternate_paths[1:]), ["source", "target"], "left_anti"
    )


def _prune_stubs(links: DataFrame) -> DataFrame:
    """Drop isolated links and links that connect a junction directly to a dead end."""
    degrees = _node_degrees(links)
    with_degrees = links.join(degrees.toDF("source", "one"), "source").join(
        degrees.toDF("target", "other"), "target"
    )
    return with_degrees.filter(
        "least(one, other) > 1 OR greatest(one, other) = 2"
    ).select(*links.columns)


def _build_segments(links: DataFrame, positions: DataFrame) -> DataFrame:
    nodes = (
        _node_degrees(links)
        .join(positions, "node")
        .select("node", struct("node", "place.*", "roads").alias("end"))
    )
    segment_links = (
        split_into_chains(links)
        .join(_symmetrize_links(links), ["source", "target"])
        .join(nodes.toDF("source", "a"), "source")
        .join(nodes.toDF("target", "b"), "target")
    )
    start_node = min_by("a", "place")
    end_node = max_by("b", "place")
    endpoint_fields = {
        "junction": "node",
        "latitude": "latitude",
        "longitude": "longitude",
        "roads": "roads",
    }
    vertices = array_prepend(
        sort_array(collect_list(struct("place", "b")))["b"], start_node
    )
    return segment_links.groupBy(
        concat_ws("-", "chain.source", "chain.target").alias("segment_id")
    ).agg(
        *(
            start_node[field].alias(f"from_{name}")
            for name, field in endpoint_fields.items()
        ),
        *(
            end_node[field].alias(f"to_{name}")
            for name, field in endpoint_fields.items()
        ),
        F.sum(distance_km(col("a"), col("b"))).alias("length_km"),
        avg("devices").alias("mean_devices"),
        to_wkt_linestring(vertices).alias("centre_line"),
    )
