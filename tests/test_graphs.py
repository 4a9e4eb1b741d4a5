"""Test the graph algorithms against reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from roadlake.operators.graphs import (
    split_into_chains,
    shortest_paths,
    connected_components,
    page_rank,
)
from tests.builders import make_df, collect_tuples

EDGE_SCHEMA = "source long, target long"


def compute_reference_components(edges):
    """Map each node to the smallest node ID in its connected component."""
    neighbours, components = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack.extend(neighbours[node])
    return components


def test_connected_components_match_reference_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1999, leaf) for leaf in range(1000, 1400)]
    random_edges = [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(170)]
    edges = rng.sample(
        chain + star + random_edges * 2, len(chain + star + random_edges * 2)
    )
    actual = collect_tuples(
        connected_components(make_df(spark, EDGE_SCHEMA, edges).repartition(5))
    )
    assert sorted(actual) == sorted(compute_reference_components(edges).items())


def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = random.Random(2), 12
    edges = {
        (rng.randrange(num_nodes - 2), target): rng.randint(1, 5)
        for target in [*range(1, num_nodes)] * 2
    } | {(0, 1): 1}
    adjacency = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edges.items():
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = make_df(
        spark,
        f"{EDGE_SCHEMA}, weight long",
        [(*pair, weight) for pair, weight in edges.items()],
    )
    assert dict(collect_tuples(page_rank(edges_df, iterations=7))) == pytest.approx(
        dict(enumerate(scores)), abs=1e-12
    )


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(3)
    nodes = range(16)
    max_cost = 14
    costs = {tuple(rng.sample(nodes, 2)): rng.randint(3, 20) for _ in range(25)}
    costs |= {pair: rng.randint(0, 1) for pair in pairwise(nodes)} | {(5, 5): 1}
    shortest = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, source, target in product(nodes, repeat=3):
        if (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                shortest.get((source, target), candidate), candidate
            )
    expected = [
        (*pair, *path)
        for pair, path in shortest.items()
        if path[0] <= max_cost and pair[0] != pair[1]
    ]
    edges_df = make_df(
        spark,
        f"{EDGE_SCHEMA}, cost long",
        [(*pair, cost) for pair, cost in costs.items()],
    )
    assert sorted(collect_tuples(shortest_paths(edges_df, max_cost))) == sorted(
        expected
    )


def test_chains_split_at_junctions_and_preserve_cycles(spark):
    paths = [
        (1, 9, 4, 7, 2, 8, 50),
        (10, 50),
        (20, 22, 21, 50),
        (30, 31, 34, 32, 33, 30),
    ]
    edges_by_chain = defaultdict(list)
    edges_df = make_df(
        spark, EDGE_SCHEMA, [sorted(pair) for path in paths for pair in pairwise(path)]
    )
    for source, target, chain, _ in collect_tuples(
        split_into_chains(edges_df).orderBy("place")
    ):
        edges_by_chain[str(chain)].append((source, target))
    assert Counter(map(tuple, edges_by_chain.values())) == Counter(
        tuple(pairwise(path)) for path in paths
    )
