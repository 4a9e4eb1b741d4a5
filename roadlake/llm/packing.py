"""Pack document chunks (pieces) into sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are hash-partitioned
into pools of bounded size, which are packed in parallel. Each pool is a representative sample of
thousands of lengths, so packing efficiency is close to that of packing the whole corpus at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadlake.functions.columns import salt
from roadlake.llm.batches import MAX_TASKS
from roadlake.llm.documents import text_or_empty

_ROW_BYTES = 256
_SEQUENCES_PER_POOL = 1 << 32
_MAX_COPIES_PER_POOL = 64


@dataclass(frozen=True)
class PoolPlan:
    """Plan for partitioning pieces across packing tasks, as computed by `plan_pools`.

    Attributes:
        count: The number of pools.
        spread_copies: Partition pieces by row position. Otherwise they are partitioned by content hash, which
            avoids a sort and is independent of input partitioning, but sends duplicates to the same pool.
    """

    count: int
    spread_copies: bool = False


def plan_pools(docs: DataFrame, pool_bytes: int = 16 << 20) -> PoolPlan:
    """Plan pools of about `pool_bytes` of text, spreading duplicates if any id (including null) has over 64 rows."""
    size_bytes = F.sum(octet_length(text_or_empty()).cast("long") + _ROW_BYTES)
    stats_by_id = docs.groupBy("doc_id").agg(
        size_bytes.alias("bytes"), F.count("*").alias("rows")
    )
    total_bytes, max_rows_per_id = stats_by_id.agg(
        F.sum("bytes"), F.max("rows")
    ).first()
    return PoolPlan(
        -(-(total_bytes or 1) // pool_bytes),
        (max_rows_per_id or 0) > _MAX_COPIES_PER_POOL,
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_plan: PoolPlan) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing these columns if present.

    Each piece's `length` must be between 1 and `capacity`. Pieces in a sequence are contiguous from
    offset 0. Ties are broken by piece hash, so results are deterministic regardless of input
    partitioning; with `spread_copies`, only for the same partitioning. Duplicate rows are each
    packed, and empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return group_by_pool(pieces, pool_plan).applyInArrow(
        lambda pool_table: _pack_pool(pool_table, capacity), schema
    )


def group_by_pool(pieces: DataFrame, pool_plan: PoolPlan) -> GroupedData:
    """Group pieces into pools. Use `unpack_pool` to read each group."""
    hashed = pieces.select(struct("*").alias("piece")).withColumn(
        "tag", xxhash64("piece")
    )
    salt_key = col("tag")
    if pool_plan.spread_copies:
        # Sort first so a retried task assigns the same row ids regardless of input order.
        hashed = hashed.sortWithinPartitions("tag")
        salt_key = monotonically_increasing_id()
    assigned = hashed.withColumn(
        "pool", salt(salt_key, count=pool_plan.count).cast("int")
    )
    return assigned.repartitionById(min(pool_plan.count, MAX_TASKS), "pool").groupBy(
        "pool"
    )


def unpack_pool(table: pa.Table) -> tuple[int, pa.Table, np.ndarray]:
    """Return a pool's id, its pieces and their tie-breaker hashes."""
    return (
        table["pool"][0].as_py(),
        pa.Table.from_struct_array(table["piece"]),
        table["tag"].to_numpy(),
    )


def _pack_pool(pool_table: pa.Table, capacity: int) -> pa.Table:
    pool_id, pieces, tie_breakers = unpack_pool(pool_table)
    sequence_ids, offsets = best_fit_decreasing(
        pieces["length"].to_numpy(), tie_breakers, capacity
    )
    packed = pieces.append_column(
        "sequence_id", pa.array(pool_id * _SEQUENCES_PER_POOL + sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))


def best_fit_decreasing(
    lengths: np.ndarray, tie_breakers: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's zero-based bin id and its offset in that bin."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must be from 1 to {capacity}")
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    order = np.lexsort((tie_breakers, -lengths))
    open_bins, num_bins = OpenBins(capacity), 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.put(bin_id, free_space - length)
    return bin_ids, offsets


class OpenBins:
    """Open bins indexed by free space, using a segment tree with one leaf per possible value.

    Each node stores the maximum free space of any bin in its subtree, or 0 if there is none. Both operations
    traverse one root-to-leaf path, so they run in O(log capacity) regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.most_room = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def put(self, bin_id: int, free_space: int) -> None:
        """Insert a bin with `free_space` remaining."""
        self.bins.setdefault(free_space, []).append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for `length` and return its id and free space, or None if no bin fits."""
        if self.most_room[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_room[2 * node] < length)
        free_space = node - self.leaves
        bin_id = self.bins[free_space].pop()
        if not self.bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.most_room[node] != value:
            self.most_room[node] = value
            value = max(value, self.most_room[node ^ 1])
            node //= 2
