"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from roadlake.llm.bit_slices import find_hamming_pairs
from roadlake.llm.queries import near_duplicate_groups
from roadlake.llm.simhash import (
    compute_fingerprints,
    near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_row_counts,
    least,
    generate_text,
    table,
    split_words,
)


def compute_reference_simhash(text: str | None, width: int = 3) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_brute_force(fingerprints, radius: int = 3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_expected_groups(rows) -> Counter:
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    group_by_fp = components(fingerprints, find_pairs_brute_force(set(fingerprints)))
    members = {
        group: [row[0] for row, fp in zip(rows, fingerprints) if fp in group]
        for group in set(group_by_fp.values())
    }
    member_ids = (members[group_by_fp[fp]] for fp in fingerprints)
    return Counter(
        (row[0], fp, least(ids), len(ids))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    )


def generate_clustered_fingerprints(
    seed: int, num_clusters: int, size: int, max_flips: int
) -> list[int]:
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(num_clusters)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(size)
    )
    return sorted({rng.choice(centroids) ^ mask for mask in noise_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 20])
def test_hamming_pairs_match_brute_force_within_each_range(radius):
    fingerprints = generate_clustered_fingerprints(radius, 4, 400, 4)
    starts, stops = np.random.default_rng(radius).integers(
        len(fingerprints) + 1, size=(2, len(fingerprints))
    )
    batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    candidates = (
        (i, j) for i in range(len(fingerprints)) for j in range(starts[i], stops[i])
    )
    assert sorted(actual) == [
        (i, j)
        for i, j in candidates
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "radius, key_blocks, tile_size", [(3, 2, 4096), (3, 1, 20), (5, 2, 50)]
)
def test_spanning_edges_preserve_components_regardless_of_bucketing(
    spark, radius, key_blocks, tile_size
):
    fingerprints = [
        fp - (fp >> 63 << 64) for fp in generate_clustered_fingerprints(7, 3, 700, 7)
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, radius, key_blocks, tile_size
    ).collect()
    expected = components(fingerprints, find_pairs_brute_force(fingerprints, radius))
    assert 3 < len(set(expected.values())) < len(fingerprints) - 100
    assert components(fingerprints, edges) == expected


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_widths(spark, width):
    actual = compute_fingerprints(table(spark, EDGE_CASE_DOCS), width).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in actual) == Counter(
        (doc_id, compute_reference_simhash(text, width))
        for doc_id, text in EDGE_CASE_DOCS
    )


def test_handles_edge_cases_edited_texts_and_large_duplicate_group(spark):
    base_text = generate_text(2, 3000)
    edited_docs = [(n, f"{base_text} {generate_text(n, 3 * n)}") for n in range(30)]
    rows = [
        *EDGE_CASE_DOCS,
        *edited_docs,
        *((100 + n, "The same text\tagain and again") for n in range(200)),
    ]
    actual = near_duplicates(table(spark, rows)).collect()
    groups = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
        for row in actual
    )
    assert groups == compute_expected_groups(rows)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)
    assert sum(row.group_size for row in actual if row.kept) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, samples):
    rows = (
        spark.read.parquet(str(samples / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{fp:016x}", component_id): 1
        for doc_id, fp, component_id, _ in compute_expected_groups(rows)
    }
    actual_df = near_duplicate_groups(spark, str(samples / "sf0.01"))
    assert (
        collect_row_counts(actual_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
