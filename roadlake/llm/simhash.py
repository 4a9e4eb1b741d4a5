"""Group near-duplicate documents by their SimHash fingerprints.

Candidates are bucketed using the pigeonhole principle, as in Manku et al., "Detecting Near-Duplicates for
Web Crawling" (2007), and compared with bit slicing. No match is missed, and bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from roadlake.functions.columns import salt
from roadlake.llm.batches import (
    as_list,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    slice_batches,
    segment_sums,
    words,
)
from roadlake.llm.bit_slices import find_hamming_pairs
from roadlake.llm.documents import doc_sort_key, text_hash, texts_for_python
from roadlake.operators.frames import salted_lookup, broadcast_or_salted_lookup
from roadlake.operators.graphs import connected_components
from roadlake.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_EVERY_16TH_BIT = np.uint64(0x0001_0001_0001_0001)
_TILE_KEY = ("bucket", "low", "high")
_PARTS_OF_PLAIN_SIZE = 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 2,
    tile_size: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id`, `group_size` and `kept` for each document.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. `component_id`
    is the minimum id in the connected component, and `kept` flags exactly one row per component, with that id.
    Duplicate rows are preserved and null ids sort last. Texts without words, including nulls,
    have fingerprint 0 and are matched like any other. Empty input returns no rows.

    Args:
        key_blocks: Number of blocks, out of `max_distance + key_blocks`, that must match for two fingerprints
            to be compared. Higher values increase replication but give smaller buckets.
        tile_size: Approximate number of fingerprints on each side of a tile, the unit of pairwise
            comparison within a bucket. Neither this nor `key_blocks` affects the result.
    """
    if max_distance < 0 or key_blocks < 1 or max_distance + key_blocks > 64:
        raise ValueError(
            "max_distance must be at least 0 and key_blocks at least 1, and together at most 64"
        )
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    first_doc = F.min(doc_sort_key("text_hash", "row")).alias("first")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            first_doc, count("*").alias("group_size")
        )
    )
    edges = find_spanning_edges(
        nodes.select("fingerprint"), max_distance, key_blocks, tile_size
    )
    clustered = nodes.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )
    components = clustered.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    component_lookup = salted_lookup(
        clustered.select("fingerprint", "component"),
        components,
        ["component"],
        salt("fingerprint"),
    )
    return salted_lookup(
        fingerprints, component_lookup, ["fingerprint"], salt("row")
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` of each full text, without a shuffle.

    A shingle is `shingle_words` consecutive words (or all words if there are fewer), ASCII-lowercased
    and joined by spaces. A fingerprint bit is set if it is set in the XXH64 of more than half of the shingles.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = texts_for_python(docs, "doc_id", text_hash().alias("text_hash"))
    schema = StructType([*texts.schema[:2], StructField("fingerprint", LongType())])
    return texts.mapInArrow(partial(_fingerprint_batches, width=shingle_words), schema)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        all_words, word_offsets = words(batch["text"], lower=True)
        widths = np.minimum(np.diff(word_offsets), width)
        shingle_counts = np.diff(word_offsets) - np.maximum(widths, 1) + 1
        text_idx = parent_indices(shingle_counts)
        offsets = sizes_to_offsets(shingle_counts)
        shingle_starts = word_offsets[text_idx] + local_indices(shingle_counts)
        bit_counts = np.zeros((len(batch), 64), np.int64)
        for start in range(0, len(text_idx), _SHINGLES_PER_BATCH):
            chunk = slice(start, start + _SHINGLES_PER_BATCH)
            hashes = _shingle_hashes(
                all_words, shingle_starts[chunk], widths[text_idx[chunk]]
            )
            low = text_idx[chunk][0]
            high = text_idx[chunk][-1] + 1
            bit_counts[low:high] += _bit_counts(
                hashes, np.clip(offsets[low : high + 1] - start, 0, len(hashes))
            )
        fingerprints = (
            np.packbits(
                2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
            )
            .view("<i8")
            .ravel()
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _shingle_hashes(
    all_words: pa.Array, shingle_starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    flat_shingles = all_words.take(
        np.repeat(shingle_starts, widths) + local_indices(widths)
    )
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(widths), flat_shingles), b" "
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, as_list(shingles), repeat(_SEED)),
        np.uint64,
        len(shingles),
    )


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each text's hashes. Each addition updates four packed 16-bit counters."""
    counters = [
        segment_sums(hashes >> shift & _EVERY_16TH_BIT, offsets)
        .astype("<u8")
        .view("<u2")
        for shift in range(16)
    ]
    return np.stack(counters, axis=1).reshape(-1, 64)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Return (`source`, `target`) edges with the same connectivity as all distinct pairs within `max_distance`.

    Skewed buckets are hash-partitioned into parts, and each pair of parts forms a tile, which spreads
    the comparisons across tasks. Each task emits a spanning forest instead of all matching pairs.
    """
    masks = _key_masks(max_distance + key_blocks, key_blocks)
    buckets = array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
            for mask in masks
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    # Each row is replicated once per part, so very large buckets scale up part size as well as part count.
    size_ratio = count("*") / tile_size
    num_parts = ceil(least(size_ratio, sqrt(size_ratio * _PARTS_OF_PLAIN_SIZE))).cast(
        "int"
    )
    part_counts = bucketed.groupBy("bucket").agg(num_parts.alias("parts"))
    bucketed = broadcast_or_salted_lookup(
        bucketed,
        materialize(part_counts.filter("parts > 1")),
        ["bucket"],
        salt("fingerprint"),
    )
    num_parts = coalesce("parts", lit(1))
    replicated = bucketed.select(
        "bucket",
        "fingerprint",
        pmod(F.hash("fingerprint"), num_parts).alias("part"),
        explode(sequence(lit(0), num_parts - 1)).alias("other"),
    )
    tiled = replicated.selectExpr(
        "bucket",
        "least(part, other) AS low",
        "greatest(part, other) AS high",
        "part < other AS probe",
        "fingerprint",
    )
    sorted_tiles = tiled.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, desc("probe")
    )
    return sorted_tiles.mapInArrow(
        partial(_link_batches, radius=max_distance), "source long, target long"
    )


def _key_masks(num_blocks: int, key_blocks: int) -> list[int]:
    """Return a signed bitmask per block combination. Blocks are interleaved so false candidates are rejected early."""
    keys = combinations(range(num_blocks), key_blocks)
    unsigned_masks = (
        sum(1 << bit for bit in range(64) if bit % num_blocks in key) for key in keys
    )
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _link_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile. The last tile is buffered, since it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_offsets(rows)[-2]
        pending = [rows.slice(last_tile_start)]
        if last_tile_start:
            yield _link_tiles(rows.slice(0, last_tile_start), radius)
    for rows in pending:
        yield _link_tiles(rows, radius)


def _tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    key_changed = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_KEY], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])


def _link_tiles(rows: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return spanning edges, comparing all pairs in one-part tiles and probe against non-probe rows in two-part tiles."""
    fingerprints = rows["fingerprint"].to_numpy()
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    offsets = _tile_offsets(rows)
    row_idx = np.arange(len(rows))
    tile_idx = parent_indices(np.diff(offsets))
    stops = offsets[tile_idx + 1]
    starts = np.where(
        is_probe, (offsets[:-1] + segment_sums(is_probe, offsets))[tile_idx], stops
    )
    starts = np.where(
        rows["low"].to_numpy() == rows["high"].to_numpy(), row_idx + 1, starts
    )
    roots = row_idx.copy()
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64), starts, stops, radius
    ):
        roots = _union_sets(roots, left, right)
    # Use each component's minimum fingerprint as the target so edges from different tiles coincide where possible.
    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    is_source = component_min[roots] != fingerprints
    return pa.record_batch(
        {"source": fingerprints[is_source], "target": component_min[roots][is_source]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of the given pairs with vectorized union-find and return each row's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
