"""Write a corpus as shards of packed token ids that a training job can memory-map.

Each shard consists of two NumPy files. `<shard>.npy` is the right-padded token id matrix, with one row
per sequence. `<shard>.npz` contains its metadata:

- `position_ids`: a matrix of the same shape that restarts at 0 in every segment and is 0 in padding.
- `cu_seqlens`: each row's cumulative segment lengths with a leading 0, as expected by variable-length
  attention. The values for row r are `cu_seqlens[cu_offsets[r]:cu_offsets[r + 1]]`.
"""

from __future__ import annotations

import io
import zlib
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from roadlake.llm.batches import sizes_to_offsets, raw
from roadlake.llm.packing import (
    best_fit_decreasing,
    unpack_pool,
    plan_pools,
    group_by_pool,
)
from roadlake.llm.tokenizing import Encoding, tokenize_into_pieces
from roadlake.sources import files
from roadlake.sources.objects import resolve_arrow_filesystem

_MANIFEST_COLUMNS = "shard string, row int, n_tokens long, ids_crc32 long, cu_seqlens array<int>, starts array<long>"


@dataclass(frozen=True)
class Shard:
    """Token ids and segment metadata for one shard."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    cu_offsets: np.ndarray


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    seq_len: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack documents into sequences of `seq_len` tokens, and write them to a new or empty `folder`.

    Each shard holds about `shard_bytes` of text and is written by the task that packs it, after one
    shuffle. Task retries are idempotent. The `manifest` table in the folder is committed last and
    returned. It has one row per sequence: `shard`, `row`, `n_tokens`, `ids_crc32` (of the stored row,
    excluding padding), `cu_seqlens`, `doc_ids` (each segment's document) and `starts` (each segment's
    token offset in that document).

    Long documents are split, not truncated. Null or empty text produces only the end-of-text token. Duplicate
    rows and null ids are preserved. Empty input produces no shards and an empty manifest.
    """
    spark = docs.sparkSession
    if files.has_visible_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    pieces = tokenize_into_pieces(docs, encoding, seq_len)
    doc_ids_field = StructField("doc_ids", ArrayType(pieces.schema["doc_id"].dataType))
    schema = StructType([*StructType.fromDDL(_MANIFEST_COLUMNS), doc_ids_field])
    uri = files.qualify_path(spark, folder)

    def write_pool(pool_table: pa.Table) -> pa.Table:
        return _write_shard(pool_table, uri, encoding.id_type, seq_len, pad_id)

    group_by_pool(pieces, plan_pools(docs, shard_bytes)).applyInArrow(
        write_pool, schema
    ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def read_shard(folder: str, name: str) -> Shard:
    """Load a shard by its name in the manifest. `folder` is a URI."""
    fs, root = resolve_arrow_filesystem(folder)
    with fs.open_input_file(f"{root}/{name}.npy") as ids_file, fs.open_input_file(
        f"{root}/{name}.npz"
    ) as metadata_file:
        return Shard(
            np.load(io.BytesIO(ids_file.read())),
            **np.load(io.BytesIO(metadata_file.read())),
        )


def _write_shard(
    pool_table: pa.Table, folder: str, id_type: str, seq_len: int, pad_id: int
) -> pa.Table:
    pool_id, pieces, tie_breakers = unpack_pool(pool_table)
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = best_fit_decreasing(lengths, tie_breakers, seq_len)
    input_ids = np.full((sequence_ids.max() + 1, seq_len), pad_id, id_type)
    positions = np.arange(seq_len, dtype=np.min_scalar_type(seq_len))
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    token_ids = raw(pieces["ids"])[0].view(id_type)
    for row, dst_offset, size, src_offset in zip(
        sequence_ids, offsets, lengths, sizes_to_offsets(lengths)
    ):
        input_ids[row, dst_offset : dst_offset + size] = token_ids[
            src_offset : src_offset + size
        ]
        position_ids[row, dst_offset : dst_offset + size] = positions[:size]

    order = np.lexsort((offsets, sequence_ids))
    segment_offsets = sizes_to_offsets(np.bincount(sequence_ids))
    cu_seqlens = np.insert((offsets + lengths)[order], segment_offsets[:-1], 0).astype(
        np.int32
    )
    cu_offsets = segment_offsets + np.arange(len(segment_offsets))
    name = f"shard-{pool_id:06d}"
    _save_shard_atomically(
        folder, name, Shard(input_ids, position_ids, cu_seqlens, cu_offsets)
    )

    token_counts = cu_seqlens[cu_offsets[1:] - 1]
    return pa.table(
        {
            "shard": [name] * len(token_counts),
            "row": np.arange(len(token_counts), dtype=np.int32),
            "n_tokens": token_counts.astype(np.int64),
            "ids_crc32": [
                zlib.crc32(row[:size]) for row, size in zip(input_ids, token_counts)
            ],
            "cu_seqlens": pa.ListArray.from_arrays(cu_offsets, cu_seqlens),
            "starts": pa.ListArray.from_arrays(
                segment_offsets, pieces["start"].to_numpy()[order]
            ),
            "doc_ids": pa.ListArray.from_arrays(
                segment_offsets, pieces["doc_id"].take(order).combine_chunks()
            ),
        }
    )


def _save_shard_atomically(folder: str, name: str, shard: Shard) -> None:
    """Write each file to a temporary path and then rename it, so concurrent or failed attempts are safe."""
    ids_buffer = io.BytesIO()
    metadata_buffer = io.BytesIO()
    np.save(ids_buffer, shard.input_ids)
    np.savez_compressed(
        metadata_buffer,
        **{key: value for key, value in vars(shard).items() if key != "input_ids"},
    )
    fs, root = resolve_arrow_filesystem(folder)
    for suffix, buffer in (("npy", ids_buffer), ("npz", metadata_buffer)):
        tmp_path = f"{root}/_draft-{uuid4().hex}"
        with fs.open_output_stream(tmp_path, compression=None) as sink:
            sink.write(buffer.getbuffer())
        fs.move(tmp_path, f"{root}/{name}.{suffix}")
