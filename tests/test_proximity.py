"""Test proximity joins and clustering against a brute-force reference on spatial grid edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from roadlake.functions.clock import SECOND
from roadlake.operators import proximity
from roadlake.operators.clustering import with_clusters
from tests.builders import (
    at,
    collect_row_counts,
    make_df,
    great_circle_km,
    collect_tuples,
)
from tests.test_graphs import compute_reference_components

EVENT_SCHEMA = (
    "n long, owner string, timestamp timestamp, latitude double, longitude double"
)
RADIUS_KM, HORIZON_S = 0.25, 30


def generate_events(count, width, duration_s):
    """Generate events near both poles, the antimeridian, (0, 0) and a high latitude, skewed towards one owner."""
    rng, events = random.Random(count), []
    for event_id in range(count):
        latitude, longitude, lon_scale = rng.choice(
            [(90, 0, 1e5), (-90, 0, 1e5), (10, 180, 1), (0, 0, 1), (80, 20, 6)]
        )
        latitude = min(max(latitude + rng.uniform(-width, width), -90), 90)
        longitude = (
            longitude + rng.uniform(-width, width) * lon_scale + 180
        ) % 360 - 180
        events.append(
            (
                event_id,
                rng.choice("aaaabc"),
                at(rng.randrange(duration_s)),
                latitude,
                longitude,
            )
        )
    return [*events, (-1, "b", at(0), 10, 180), (-2, "c", at(HORIZON_S), 10, -180)]


def find_pairs_brute_force(events):
    return [
        (a, b)
        for a in events
        for b in events
        if 0 <= (b[2] - a[2]).total_seconds() <= HORIZON_S
        and great_circle_km(a[3:], b[3:]) <= RADIUS_KM
    ]


@pytest.mark.parametrize("rows_per_shard", [3, proximity.ROWS_PER_SHARD])
@pytest.mark.parametrize("different", [None, "owner"])
def test_finds_each_nearby_pair_exactly_once(
    spark, monkeypatch, rows_per_shard, different
):
    monkeypatch.setattr(proximity, "ROWS_PER_SHARD", rows_per_shard)
    events = generate_events(500, 0.004, 90)
    events_df = make_df(spark, EVENT_SCHEMA, events)
    pairs_df = proximity.find_nearby_pairs(
        events_df, events_df, RADIUS_KM, HORIZON_S * SECOND, different=different
    )
    expected = Counter(
        (a[0], b[0])
        for a, b in find_pairs_brute_force(events)
        if not different or a[1] != b[1]
    )
    assert (-1, -2) in expected
    assert (
        collect_row_counts(pairs_df.selectExpr("a.n AS one", "b.n AS other"))
        == expected
    )


def test_skips_same_owner_comparisons_in_dense_cell(spark):
    dense_df = spark.range(200_001).selectExpr(
        "id = 0 AS owner",
        "timestamp_micros(id) AS timestamp",
        "id / 2e8 AS latitude",
        "0.001D AS longitude",
    )
    assert (
        proximity.find_nearby_pairs(
            dense_df, dense_df, RADIUS_KM, HORIZON_S * SECOND, different="owner"
        ).count()
        == 200_000
    )


def collect_cluster_labels(spark, events):
    members_by_cluster = defaultdict(set)
    clustered_df = with_clusters(
        make_df(spark, EVENT_SCHEMA, events),
        RADIUS_KM,
        HORIZON_S * SECOND,
        same=["owner"],
    )
    for event_id, cluster in collect_tuples(clustered_df, "n", "cluster"):
        members_by_cluster[str(cluster)].add(event_id)
    return {
        event_id: min(members)
        for members in members_by_cluster.values()
        for event_id in members
    }


@pytest.mark.parametrize(
    ("count", "width", "seconds"), [(300, 0.008, 200), (1200, 0.007, 240)]
)
def test_clusters_match_connected_components_of_nearby_events(
    spark, count, width, seconds
):
    events = generate_events(count, width, seconds)
    edges = [(a[0], b[0]) for a, b in find_pairs_brute_force(events) if a[1] == b[1]]
    assert collect_cluster_labels(spark, events) == compute_reference_components(edges)


def test_finds_edge_between_interior_events_of_two_cells(spark):
    # Only one cross-cell pair is within both the radius and the time window; neither event is extreme on any axis.
    cell_a = [
        (0, 0.0001, 0.0007),
        (1, 0.0015, 0.0007),
        (2, 0.0007, 0.0015),
        (29, 0.0007, 0.0001),
        (25, 0.0007, 0.0014),
    ]
    cell_b = [
        (45, 0.0007, 0.0046),
        (49, 0.0007, 0.0035),
        (59, 0.0001, 0.004),
        (58, 0.0015, 0.004),
        (57, 0.0007, 0.0034),
    ]
    events = [
        (event_id, "a", at(seconds), *coords)
        for event_id, (seconds, *coords) in enumerate(cell_a + cell_b)
    ]
    edges = [(a[0], b[0]) for a, b in find_pairs_brute_force(events)]
    assert [(a, b) for a, b in edges if a < len(cell_a) <= b] == [(4, 6)]
    assert set(collect_cluster_labels(spark, events).values()) == {0}


def test_clusters_dense_events_without_enumerating_all_pairs(spark):
    dense_df = spark.range(200_000).selectExpr(
        "timestamp_micros(id * 500) AS timestamp",
        "id % 997 / 5e5 AS latitude",
        "id % 991 / 5e5 AS longitude",
    )
    cluster_sizes_df = (
        with_clusters(dense_df, RADIUS_KM, HORIZON_S * SECOND)
        .groupBy("cluster")
        .count()
    )
    assert collect_tuples(cluster_sizes_df, "count") == [(200_000,)]
