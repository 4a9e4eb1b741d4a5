"""Vectorized helpers for processing Arrow text batches in tasks, without a Python object per word.

A ragged array is stored as flat values and `offsets`: segment i is values[offsets[i]:offsets[i + 1]].
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# With more groups than this, a task processes several groups sequentially.
MAX_TASKS = 100_000
_SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes of `text` to bound task memory usage."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding `limit` by less than its last item's size."""
    boundaries = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return list(pairwise([0, *boundaries.tolist(), len(sizes)])) if len(sizes) else []


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def raw(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_string_array(texts: pa.Array) -> pa.Array:
    """View a binary array as strings. The input must already be valid UTF-8."""
    return texts.cast(pa.binary()).view(pa.string())


def as_list(values: pa.Array) -> list:
    """Convert an array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words and per-text offsets. `lower` lowercases ASCII only."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(to_string_array(texts)) if lower else to_string_array(texts)
    )
    tokens = token_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def passages(texts: pa.Array, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts evenly into passages of at most `max_bytes` and return them with per-text offsets.

    An empty text produces one empty passage.
    """
    data, offsets = raw(texts)
    lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-lengths // max_bytes), 1)
    text_indices = parent_indices(passage_counts)
    starts = (
        offsets[text_indices]
        + local_indices(passage_counts)
        * lengths[text_indices]
        // passage_counts[text_indices]
    )
    return to_binary_array(data, np.append(starts, offsets[-1])), sizes_to_offsets(
        passage_counts
    )
