"""Compute corpus-wide training counts for the n-grams in each block of documents.

The count table grows with the corpus, so it is sharded by n-gram key. Each block sends every distinct
n-gram once, with its local count, to the shard that owns the key. The shard sums the counts and responds
with the totals in request order. An n-gram costs one entry per block regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from roadlake.llm.batches import (
    MAX_TASKS,
    as_list,
    to_binary_array,
    sizes_to_offsets,
    raw,
    slice_batches,
    words,
)
from roadlake.sources.scratch import materialize

END_TOKEN = 0
_KEY_RANGE = 1 << 63
_TOTALS_BLOCK_ID = -1
_COUNT_RESPONSE_SCHEMA = "block long, shard int, counts binary, tokens long, types long"
# Rows in these tables can be megabytes in size, so row groups must be allowed to end after any row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
}


@dataclass(frozen=True)
class CountedBlocks:
    """Blocks cogrouped with their count responses, plus the total and distinct training token counts."""

    blocks: PandasCogroupedOps
    tokens: int
    types: int


class NgramTrie:
    """A trie of the distinct n-grams in a block.

    Node 0 is the empty n-gram, and node 1 + w is the unigram for word w. Longer n-grams follow by length,
    sorted by `parent` (the n-gram without its last word) and `word`. `suffix` is the n-gram without its
    first word. `END_TOKEN` ends every text and also serves as its start context; no n-gram crosses it.
    `keys` are 63-bit hashes that identify n-grams across blocks. Unigram keys are odd.
    """

    def __init__(self, docs: pa.RecordBatch, order: int) -> None:
        doc_words, offsets = words(docs["text"], lower=True)
        encoded = doc_words.dictionary_encode()
        self.tokens = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], END_TOKEN)
        self.offsets = offsets + np.arange(len(offsets))
        self.vocabulary = len(encoded.dictionary) + 1
        train_mask = np.repeat(
            docs["trains"].to_numpy(zero_copy_only=False), np.diff(self.offsets)
        )

        word_bytes = [b"", b"", *as_list(encoded.dictionary)]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        self.word = np.arange(-1, self.vocabulary, dtype=np.int32)
        self.parent = self.suffix = np.zeros(len(hashes), np.int32)
        self.level_offsets = [1, len(hashes)]
        # `node` is the n-gram of the current length that ends at each token, or 0 if there is none.
        node = self.tokens + 1
        self.own_counts = np.bincount(node[train_mask], minlength=len(hashes))
        for length in range(2, order + 1):
            prev_node = np.roll(
                node if length == 2 else node * (self.tokens != END_TOKEN), 1
            )
            positions = np.flatnonzero(prev_node)
            codes = (
                prev_node[positions].astype(np.int64) * self.vocabulary
                + self.tokens[positions]
            )
            codes, inverse = np.unique(codes, return_inverse=True)
            parent, word = (
                part.astype(np.int32) for part in np.divmod(codes, self.vocabulary)
            )
            suffix = np.empty(len(codes), np.int32)
            suffix[inverse] = node[positions]
            node = np.zeros_like(node)
            node[positions] = len(hashes) + inverse
            hashes = np.append(
                hashes,
                _splitmix64_finalize(
                    _splitmix64_finalize(hashes[parent]) + hashes[word + 1]
                ),
            )
            self.parent, self.word = np.append(self.parent, parent), np.append(
                self.word, word
            )
            self.suffix = np.append(self.suffix, suffix)
            self.own_counts = np.append(
                self.own_counts,
                np.bincount(inverse[train_mask[positions]], minlength=len(codes)),
            )
            self.level_offsets.append(len(hashes))
        self.keys = (hashes >> 2 << 1).astype(np.int64) | (self.parent == 0)

    def by_key(self) -> np.ndarray:
        """Return the non-root nodes sorted by key, the order used in count requests and responses."""
        return 1 + np.argsort(self.keys[1:])

    def total_counts(self, responses: pa.Table) -> np.ndarray:
        """Decode each node's corpus-wide training count from this block's responses."""
        counts = np.zeros(len(self.keys), np.int64)
        counts[self.by_key()] = decode_varints(responses.sort_by("shard")["counts"])[0]
        return counts


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def count_ngrams(texts: DataFrame, order: int, block_bytes: int) -> CountedBlocks:
    """Count n-grams of up to `order` words in rows where `trains` is true. `text` must be binary.

    Blocks hold about `block_bytes` of text. They are materialized so that retried tasks see the same blocks.
    """
    packed = texts.mapInArrow(
        partial(_pack_blocks, limit=block_bytes), "size long, docs binary"
    )
    blocks = materialize(
        packed.withColumn("block", monotonically_increasing_id()),
        _LARGE_ROW_WRITE_OPTIONS,
    )
    total_bytes, num_blocks = blocks.agg(F.sum("size"), count("*")).first()
    num_shards = max(
        (total_bytes or 0) * order // block_bytes,
        texts.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    build_requests = partial(
        _build_count_requests, order=order, keys_per_shard=-(-_KEY_RANGE // num_shards)
    )
    requests = blocks.mapInArrow(
        build_requests, "block long, shard int, gaps binary, counts binary"
    )
    by_shard = requests.repartitionById(min(num_shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )
    responses = materialize(
        by_shard.applyInArrow(_resolve_count_requests, _COUNT_RESPONSE_SCHEMA),
        _LARGE_ROW_WRITE_OPTIONS,
    )
    num_tokens, num_types = responses.agg(F.sum("tokens"), F.sum("types")).first()
    block_responses = responses.where(col("block") != _TOTALS_BLOCK_ID).select(
        "block", "shard", "counts"
    )
    # Scale the task count with the number of blocks, regardless of the session's shuffle partition setting.
    num_tasks = min(2 * num_blocks + 1, MAX_TASKS)
    block_groups, response_groups = (
        df.repartition(num_tasks, "block").groupBy("block")
        for df in (blocks, block_responses)
    )
    return CountedBlocks(
        block_groups.cogroup(response_groups), num_tokens or 0, num_types or 0
    )


def deserialize_block(docs: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a block's documents from an Arrow IPC stream."""
    return pa.concat_batches(list(pa.ipc.open_stream(docs.as_buffer())))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for chunk in slice_batches(batches, max(limit // 8, 1)):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= limit:
            yield _serialize_block(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _serialize_block(pa.concat_batches(buffer))


def _serialize_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return pa.record_batch(
        {"size": [docs.nbytes], "docs": [sink.getvalue().to_pybytes()]}
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, keys_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Yield one request row per block and shard. Keys are sorted and delta-encoded within each row."""
    for batch in batches:
        for block_id, docs in zip(batch["block"], batch["docs"]):
            ngrams = NgramTrie(deserialize_block(docs), order)
            nodes = ngrams.by_key()
            keys = ngrams.keys[nodes]
            counts = ngrams.own_counts[nodes]
            shard_starts = np.flatnonzero(np.diff(keys // keys_per_shard, prepend=-1))
            offsets = np.append(shard_starts, len(keys))
            deltas = np.diff(keys, prepend=0)
            deltas[shard_starts] = keys[shard_starts]
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(shard_starts)),
                    "shard": (keys[shard_starts] // keys_per_shard).astype(np.int32),
                    "gaps": encode_varints(deltas, offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Return one response row per requesting block, plus one row with the shard's token and type subtotals."""
    deltas, offsets = decode_varints(questions["gaps"])
    # The cumulative sum can overflow, but it wraps around, so its differences remain correct.
    cumsum = sizes_to_offsets(deltas)
    keys, inverse = np.unique(
        cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets)),
        return_inverse=True,
    )
    totals = np.bincount(inverse, decode_varints(questions["counts"])[0]).astype(
        np.int64
    )
    unigram_counts = totals[keys % 2 == 1]
    responses = questions.select(["block", "shard"]).append_column(
        "counts", encode_varints(totals[inverse], offsets)
    )
    subtotals = pa.table(
        {
            "block": [_TOTALS_BLOCK_ID],
            "tokens": [unigram_counts.sum()],
            "types": [np.count_nonzero(unigram_counts)],
        }
    )
    return pa.concat_tables([responses, subtotals], promote_options="default")


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists of non-negative integers as varints: seven data bits per byte, plus a high continuation bit."""
    width = max(-(-int(values.max()).bit_length() // 7), 1)
    digits = np.empty((len(values), width), np.uint8)
    byte_mask = np.ones((len(values), width), bool)
    for byte_idx in range(width):
        digits[:, byte_idx] = values >> 7 * byte_idx & 0x7F
        byte_mask[:, byte_idx] = byte_idx == 0 or values >> 7 * byte_idx > 0
    digits[:, :-1] |= byte_mask[:, 1:].view(np.uint8) << 7
    data = digits[byte_mask]
    return to_binary_array(data, np.append(0, np.flatnonzero(data < 0x80) + 1)[offsets])


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original values and offsets."""
    data, byte_offsets = raw(encoded)
    ends = np.flatnonzero(data < 0x80)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, widths.max()):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 0x7F
        )
    return values, np.searchsorted(ends, byte_offsets)
