"""Cluster trips that follow the same path in the same direction.

A path is the set of grid cells that a trip drives through. MinHash LSH assigns similar paths to
shared buckets, and a path's typicality is the total trip count of its buckets. To avoid all-pairs
comparisons, each path is compared only with the representative (most typical path) of each of its
buckets, and linked to the most typical one that meets the similarity threshold. Each connected
component of the resulting graph is a route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadlake.analytics.tracks import (
    TRIP_GAP,
    is_driven,
    points,
    subdivide_legs,
    with_legs,
)
from roadlake.analytics.trips import TRIP_KEY, simplify_trips, with_trips
from roadlake.functions.clock import MINUTE, elapsed_micros
from roadlake.functions.columns import salt
from roadlake.functions.geo import bearing, grid_cell, to_wkt_linestring
from roadlake.operators.frames import drop_null_rows, salted_lookup
from roadlake.operators.graphs import connected_components
from roadlake.sources.scratch import materialize

_CELLS_PER_DEGREE = 200
# Two paths share a bucket with probability 99.7% at Jaccard similarity 0.8, and under 10% at 0.2.
_BANDS = 8
_HASHES_PER_BAND = 3
# Only moving, single-vehicle trips get a path. Devices that share an id cause position jumps.
_MIN_CELLS = 3
_MIN_DRIVEN_SHARE = 0.8
_TRACK_TOLERANCE = 0.0005
_POINTS_PER_SALT = 10_000


def common_routes(
    vehicle: DataFrame, min_similarity: float = 0.6, min_trips: int = 2
) -> DataFrame:
    """Return one row per route with at least `min_trips` trips, with its most typical trip's simplified `track`.

    `min_similarity` is the minimum Jaccard similarity of two paths' cells for the paths to match.
    """
    trip_points = materialize(with_trips(points(vehicle)))
    assigned_trips = drop_null_rows(
        _assign_routes(trip_points, min_similarity, min_trips), "route_id"
    )
    typical_trip = F.max(struct("typicality", *TRIP_KEY))
    routes = assigned_trips.groupBy("route_id").agg(
        count("*").alias("trips"),
        count_distinct("device_id").alias("devices"),
        avg("distance_km").alias("mean_km"),
        (avg(elapsed_micros("started_at", "ended_at")) / MINUTE).alias("mean_minutes"),
        *(typical_trip[name].alias(name) for name in TRIP_KEY),
    )
    routes = materialize(routes)
    typical_points = salted_lookup(
        trip_points,
        routes.select(*TRIP_KEY),
        TRIP_KEY,
        floor(col("place") / _POINTS_PER_SALT),
        "inner",
    )
    vertices = sort_array(collect_list(struct("place", "latitude", "longitude")))
    tracks = (
        simplify_trips(typical_points, _TRACK_TOLERANCE)
        .groupBy(*TRIP_KEY)
        .agg(to_wkt_linestring(vertices).alias("track"))
    )
    summary_cols = ("route_id", "trips", "devices", "mean_km", "mean_minutes")
    typical_trip_cols = (
        "device_id AS typical_device_id",
        "trip_no AS typical_trip_no",
        "track",
    )
    return routes.join(tracks, list(TRIP_KEY)).selectExpr(
        *summary_cols, *typical_trip_cols
    )


def trip_routes(
    vehicle: DataFrame, min_similarity: float = 0.6, min_trips: int = 2
) -> DataFrame:
    """Return every trip with its `route_id` from `common_routes`, or null if it matches no common route."""
    assigned_trips = _assign_routes(
        materialize(with_trips(points(vehicle))), min_similarity, min_trips
    )
    return assigned_trips.select(
        *TRIP_KEY, "started_at", "ended_at", "distance_km", "route_id"
    )


def _assign_routes(
    trip_points: DataFrame, min_similarity: float, min_trips: int
) -> DataFrame:
    trips = materialize(_build_trip_paths(trip_points))
    trips_by_path = drop_null_rows(trips, "path").groupBy("path", "cells", "course")
    paths = materialize(trips_by_path.agg(count("*").alias("trips")))
    buckets = materialize(_assign_lsh_buckets(paths))
    components = connected_components(
        _link_to_representatives(paths, buckets, min_similarity)
    ).toDF("path", "component")
    typicality = buckets.select("path", "typicality").distinct()
    route_id = coalesce("component", "path").alias("route_id")
    routes = paths.join(typicality, "path").join(components, "path", "left")
    routes = materialize(routes.select("path", "typicality", "trips", route_id))
    frequent_routes = (
        routes.groupBy("route_id")
        .agg(F.sum("trips").alias("trips"))
        .filter(col("trips") >= min_trips)
    )
    routes = salted_lookup(
        routes.drop("trips"),
        frequent_routes.drop("trips"),
        ["route_id"],
        salt("path"),
        "inner",
    )
    return salted_lookup(trips, routes, ["path"], salt(*TRIP_KEY))


def _build_trip_paths(trip_points: DataFrame) -> DataFrame:
    """Return each trip's time range and distance, plus its `cells`, `course` and `path` id if it has a valid path."""
    legs = materialize(
        with_legs(trip_points).withColumn(
            "driven", (col("place") > 0) & is_driven(TRIP_GAP)
        )
    )
    driven = col("driven")
    start_point = F.min(when(driven, col("previous")))
    end_point = F.max(when(driven, struct("timestamp", "latitude", "longitude")))
    trips = legs.groupBy(*TRIP_KEY).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.sum(when(driven, col("leg_km")).otherwise(0.0)).alias("distance_km"),
        try_divide(count_if(driven), F.max("place")).alias("driven_share"),
        floor(bearing(start_point, end_point)).alias("course"),
    )
    valid_trips = trips.filter(col("driven_share") >= _MIN_DRIVEN_SHARE).select(
        *TRIP_KEY
    )
    valid_legs = salted_lookup(
        legs.filter(driven),
        valid_trips,
        TRIP_KEY,
        floor(col("place") / _POINTS_PER_SALT),
        "inner",
    )
    visited_cells = subdivide_legs(valid_legs, _CELLS_PER_DEGREE).select(
        *TRIP_KEY, xxhash64(*grid_cell(_CELLS_PER_DEGREE, col("end"))).alias("cell")
    )
    # The number of distinct cells collected per trip is bounded by the area driven, regardless of point count.
    cells = (
        visited_cells.distinct()
        .groupBy(*TRIP_KEY)
        .agg(sort_array(collect_list("cell")).alias("cells"))
    )
    has_enough_cells = array_size("cells") >= _MIN_CELLS
    path_id = md5(concat_ws(",", "course", col("cells").cast("array<string>")))
    path_cols = {
        "path": when(has_enough_cells, path_id),
        "cells": when(has_enough_cells, col("cells")),
    }
    return trips.join(cells, list(TRIP_KEY), "left").withColumns(path_cols)


def _assign_lsh_buckets(paths: DataFrame) -> DataFrame:
    """Return one row per path and LSH band, with its `bucket` and `typicality` (total trips in the path's buckets)."""

    def minhash(seed: int) -> Column:
        return array_min(transform("cells", lambda cell: xxhash64(cell, lit(seed))))

    def hash_band(band: int) -> Column:
        # Hash the compass quadrant to separate opposite directions. Each band offsets the quadrant boundaries.
        quadrant = floor(pmod(col("course") + band * 90 / _BANDS, lit(360)) / 90)
        return xxhash64(
            quadrant,
            *(
                minhash(band * _HASHES_PER_BAND + row)
                for row in range(_HASHES_PER_BAND)
            ),
        )

    buckets = array(*map(hash_band, range(_BANDS)))
    path_buckets = materialize(
        paths.select("path", "trips", explode(buckets).alias("bucket"))
    )
    bucket_sizes = path_buckets.groupBy("bucket").agg(
        F.sum("trips").alias("bucket_trips")
    )
    with_sizes = salted_lookup(
        path_buckets, bucket_sizes, ["bucket"], salt("path"), "inner"
    )
    per_path = with_sizes.groupBy("path").agg(
        F.sum("bucket_trips").alias("typicality"),
        collect_list("bucket").alias("buckets"),
    )
    return per_path.select("path", "typicality", explode("buckets").alias("bucket"))


def _link_to_representatives(
    paths: DataFrame, buckets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return an edge from each path to its most typical bucket representative that meets `min_similarity`."""
    representatives = buckets.groupBy("bucket").agg(
        F.max(struct("typicality", "path")).alias("leader")
    )
    bucket_pairs = salted_lookup(
        buckets, representatives, ["bucket"], salt("path"), "inner"
    ).filter("leader.path != path")
    candidates = bucket_pairs.selectExpr(
        "path", "leader", "leader.path AS target"
    ).distinct()
    representative_cells = paths.selectExpr("path AS target", "cells AS leader_cells")
    with_cells = salted_lookup(
        candidates, representative_cells, ["target"], salt("path"), "inner"
    ).join(paths, "path")
    overlap = array_size(array_intersect("cells", "leader_cells"))
    matches = with_cells.filter(
        overlap
        >= min_similarity * (array_size("cells") + array_size("leader_cells") - overlap)
    )
    return matches.groupBy(col("path").alias("source")).agg(
        F.max("leader")["path"].alias("target")
    )
