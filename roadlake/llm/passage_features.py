"""Extract a fixed-length feature vector from each passage of a text, as input to the quality model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlake.llm.batches import (
    as_list,
    parent_indices,
    passages,
    raw,
    chunk_ranges,
    words,
)

PASSAGE_BYTES = 512
# Repetition is detected within each section of a text, which also bounds memory usage for long texts.
_SECTION_BYTES = 64 * PASSAGE_BYTES
_BYTES_PER_BATCH = 1 << 20

# Two more classes are implicit: all other ASCII bytes, and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if byte in chars),
            len(_BYTE_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5


def extract_passage_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature matrix) in batches of bounded size, with one row per passage in input order."""
    sections, offsets = passages(texts, _SECTION_BYTES)
    text_idx = parent_indices(np.diff(offsets))
    for start, stop in chunk_ranges(
        pc.binary_length(sections).to_numpy() + PASSAGE_BYTES, _BYTES_PER_BATCH
    ):
        passage_texts, passage_offsets = passages(sections[start:stop], PASSAGE_BYTES)
        section_idx = parent_indices(np.diff(passage_offsets))
        yield text_idx[start + section_idx], _compute_features(
            passage_texts, section_idx
        )


def _compute_features(passage_texts: pa.Array, section_idx: np.ndarray) -> np.ndarray:
    """Compute byte-class bigram, word length and hashed word frequencies, repetition rates and passage length."""
    data, offsets = raw(passage_texts)
    sizes = np.diff(offsets)
    byte_classes = _BYTE_CLASS_LOOKUP[data]
    prev_classes = np.roll(byte_classes, 1)
    prev_classes[offsets[:-1][sizes > 0]] = _BYTE_CLASS_LOOKUP[ord(" ")]

    all_words, word_offsets = words(passage_texts, lower=True)
    word_counts = np.diff(word_offsets)
    encoded = all_words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary) + 1
    hash_buckets = (
        np.fromiter(map(zlib.crc32, as_list(encoded.dictionary)), np.int64)
        % _WORD_BUCKETS
    )
    length_bins = (
        np.minimum(pc.binary_length(all_words).to_numpy(), _WORD_LENGTH_BINS) - 1
    )
    passage_idx = parent_indices(word_counts)
    prev_ids = np.where(
        np.diff(passage_idx, prepend=-1) == 0, np.roll(word_ids, 1) + 1, 0
    )
    columns = [
        _sqrt_frequencies(
            prev_classes * _NUM_BYTE_CLASSES + byte_classes, sizes, _NUM_BYTE_CLASSES**2
        ),
        _sqrt_frequencies(length_bins, word_counts, _WORD_LENGTH_BINS),
        _sqrt_frequencies(hash_buckets[word_ids], word_counts, _WORD_BUCKETS),
        _sqrt_frequencies(
            _is_repeated(passage_idx * vocab_size + word_ids), word_counts, 2
        ),
        _sqrt_frequencies(
            _is_repeated(
                (section_idx[passage_idx] * vocab_size + prev_ids) * vocab_size
                + word_ids
            ),
            word_counts,
            2,
        ),
        np.log1p(sizes)[:, None] / np.log1p(PASSAGE_BYTES),
    ]
    return np.hstack(columns, dtype=np.float32)


def _sqrt_frequencies(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Return the square root of the relative frequency of each value in [0, `width`), per passage."""
    flat_idx = np.repeat(np.arange(len(sizes)) * width, sizes) + values
    return np.sqrt(
        np.bincount(flat_idx, minlength=len(sizes) * width).reshape(-1, width)
        / np.maximum(sizes, 1)[:, None]
    )


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
