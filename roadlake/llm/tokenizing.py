"""Tokenize documents with a `tokenizers` file and split the token ids into pieces that fit the sequence length."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from roadlake.llm.batches import (
    as_list,
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    raw,
    slice_batches,
    chunk_ranges,
    to_string_array,
)
from roadlake.llm.documents import texts_for_python

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 150
_ENCODE_BATCH_SIZE = 8 << 10


@dataclass(frozen=True)
class Encoding:
    """Settings for encoding documents as token ids.

    Attributes:
        tokenizer_path: Path to a `tokenizers` JSON file. It is read on the driver and shipped to the executors.
        end_id: The end-of-document token id appended to every document.
        id_type: The NumPy dtype used to store token ids.
        parse_special: Whether to encode special tokens found in the text as their special ids. By default they
            are treated as ordinary text, so a quoted end token does not create a false document boundary.
    """

    tokenizer_path: str
    end_id: int
    id_type: str = "<u4"
    parse_special: bool = False


def tokenize_into_pieces(
    docs: DataFrame, encoding: Encoding, max_length: int
) -> DataFrame:
    """Tokenize documents into pieces: `doc_id`, zero-based `piece`, `start` token offset, `length` and binary `ids`.

    Only documents longer than `max_length` are split. The first piece holds the remainder and the
    rest are full, so no tokens are dropped. Null or empty text yields only the end token. Duplicate
    rows and rows with a null `doc_id` are processed normally. No shuffle is required.
    """
    definition = Path(encoding.tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        encoding.end_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    if max_length < 1 or max_token_id > np.iinfo(encoding.id_type).max:
        raise ValueError(
            f"max_length must be positive, and id {max_token_id} must fit {encoding.id_type}"
        )
    texts = texts_for_python(docs, "doc_id")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_COLUMNS)])
    return texts.mapInArrow(
        partial(
            _tokenize_batches,
            definition=definition,
            encoding=encoding,
            limit=max_length,
        ),
        schema,
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, encoding: Encoding, limit: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or make_encoder(
            definition, encoding.id_type, encoding.parse_special
        )
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], encoding.end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // limit)
        doc_idx = parent_indices(piece_counts)
        piece_idx = local_indices(piece_counts)
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * limit
        start = np.maximum(stop - limit, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": to_binary_array(
                    ids.view(np.uint8), sizes_to_offsets(stop - start) * ids.itemsize
                ),
            }
        )


class Encoder:
    """Encodes whole texts without adding special tokens. Single-threaded, since Spark provides the parallelism."""

    def __init__(self, definition: str, id_type: str, parse_special: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.id_type = np.dtype(id_type)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not parse_special
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        encodings = self.tokenizer.encode_batch_fast(
            as_list(to_string_array(texts)), add_special_tokens=False
        )
        ids_per_text = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids_per_text), self.id_type
        ), sizes_to_offsets(np.array(list(map(len, ids_per_text))))


class ChunkEncoder(Encoder):
    """Caching encoder for plain byte-level BPE. Produces the same ids without re-tokenizing repeated words.

    Byte-level BPE pre-tokenizes with a fixed regex and never merges across the splits. Texts can
    therefore be chunked wherever that regex is guaranteed to split, and the ids cached per chunk.
    """

    def __init__(self, definition: str, id_type: str, parse_special: bool) -> None:
        super().__init__(definition, id_type, parse_special)
        added_tokens = {
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        }
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(t.encode() if t in added_tokens else t) for t in vocabulary
        ]
        self.cuts_after, self.cuts_before = _build_split_rules(
            set(string.punctuation) - set("".join(added_tokens))
        )
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = raw(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        is_boundary[2:-1] = self.cuts_after[byte_pairs] & self.cuts_before[data[2:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = raw(self._ids_of(chunks.dictionary).take(chunks.indices))
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(boundaries, offsets)] // self.id_type.itemsize,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self.known_bytes > _CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        cached_ids = pa.array(list(map(self.known.get, as_list(chunks))), pa.binary())
        is_cache_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_chunks = chunks.filter(is_cache_miss)
        new_ids = self._tokenize(new_chunks)
        self.known.update(zip(as_list(new_chunks), as_list(new_ids)))
        self.known_bytes += (
            new_chunks.nbytes + new_ids.nbytes + len(new_chunks) * _CACHE_ENTRY_BYTES
        )
        take_indices = np.where(
            is_cache_miss,
            len(chunks) + np.cumsum(is_cache_miss) - 1,
            np.arange(len(chunks)),
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks in batches. Tokens cover the input bytes exactly, so their lengths give the chunk boundaries."""
        texts = as_list(to_string_array(chunks))
        offsets = raw(chunks)[1]
        batches = (
            texts[start:stop]
            for start, stop in chunk_ranges(np.diff(offsets), _ENCODE_BATCH_SIZE)
        )
        encode = partial(
            self.tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([batch])[0].ids for batch in batches),
            self.id_type,
        )
        return to_binary_array(
            ids.view(np.uint8),
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
            * ids.itemsize,
        )


def make_encoder(definition: str, id_type: str, parse_special: bool) -> Encoder:
    """Return the fastest encoder that exactly reproduces the ids of the given JSON tokenizer definition."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )
    return (ChunkEncoder if is_plain_bpe else Encoder)(
        definition, id_type, parse_special
    )


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = any(map(token.get, ("single_word", "lstrip", "rstrip")))
    return not is_context_sensitive and token["content"].split() == [token["content"]]


def _build_split_rules(punctuation: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build bitmask tables for the two bytes before a position and the byte after it. A shared flag allows a split.

    The pre-tokenizer regex always splits between a visible character and whitespace, between a letter
    and a `punctuation` character, and between a single newline and a visible character.
    """
    space_flag, punct_flag, newline_flag = 1, 2, 4
    visible_ascii = slice(0x21, 0x7F)
    split_after = np.zeros((256, 256), np.uint8)
    split_before = np.zeros(256, np.uint8)
    split_after[:, visible_ascii] = space_flag
    split_after[:, list(string.ascii_letters.encode())] |= punct_flag
    for letter in map(chr, range(0x80, 0x800)):
        if unicodedata.ucd_3_2_0.category(letter) in ("Ll", "Lu") and letter.isalpha():
            split_after[tuple(letter.encode())] = space_flag | punct_flag
    split_after[visible_ascii, ord("\n")] = newline_flag
    split_before[visible_ascii] = newline_flag
    split_before[list(b" \t\n\r")] = space_flag
    split_before[list(map(ord, punctuation))] |= punct_flag
    return split_after.ravel(), split_before
