"""Bit-sliced Hamming distance search: compare a 64-bit fingerprint with 64 others per machine word.

A block stores 64 fingerprints transposed into bit planes: bit j of plane p is bit p of fingerprint j.
XORing a plane with the probe's corresponding bit finds the mismatches in all 64 lanes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadlake.llm.batches import parent_indices, local_indices, chunk_ranges

_BITS = 64
_ALL_BITS_MASK = np.uint64(2**_BITS - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(_BITS + 1)], np.uint64)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs (i, j) with starts[i] <= j < stops[i] and Hamming distance <= `radius`."""
    planes = to_bit_planes(fingerprints)
    first_block = starts // _BITS
    block_counts = np.where(stops > starts, (stops - 1) // _BITS - first_block + 1, 0)
    for batch_start, batch_stop in chunk_ranges(block_counts, _BLOCKS_PER_BATCH):
        probe_indices = batch_start + parent_indices(
            block_counts[batch_start:batch_stop]
        )
        block_indices = first_block[probe_indices] + local_indices(
            block_counts[batch_start:batch_stop]
        )
        start_mask, stop_mask = (
            _LOW_LANE_MASKS[
                np.clip(bounds[probe_indices] - block_indices * _BITS, 0, _BITS)
            ]
            for bounds in (starts, stops)
        )
        match_indices, lane_masks = _find_lanes_within_radius(
            planes,
            block_indices,
            fingerprints[probe_indices],
            stop_mask & ~start_mask,
            radius,
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probe_indices[match_indices[rows]], block_indices[
            match_indices[rows]
        ] * _BITS + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by [plane, block], zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BITS))
    bits_by_plane = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(bits_by_plane, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    block_indices: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with an active lane within `radius` of the probe.

    Distances are also bit-sliced: counter c holds bit c for all 64 lanes. Counters are biased to overflow
    when the distance exceeds `radius`, which masks out the lane. Blocks with no active lanes are pruned.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(block_indices), _ALL_BITS_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]
    candidate_indices = np.arange(len(block_indices))
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[bit][block_indices] ^ ((probes >> bit & 1) * _ALL_BITS_MASK)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at a time; only its carry propagates to the higher counters.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active_indices = np.flatnonzero(lane_masks)
            candidate_indices, block_indices, probes, lane_masks, *counters = (
                array[active_indices]
                for array in (
                    candidate_indices,
                    block_indices,
                    probes,
                    lane_masks,
                    *counters,
                )
            )
            if not len(active_indices):
                break
    return candidate_indices, lane_masks
