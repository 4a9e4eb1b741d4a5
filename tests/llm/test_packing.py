"""Test tokenization, packing and token shards against the reference tokenizer and naive best-fit bin packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, col, lit, xxhash64
from tokenizers import Tokenizer

from roadlake.llm.packing import PoolPlan, best_fit_decreasing, pack_pieces, plan_pools
from roadlake.llm.queries import packed_pieces, token_shard_manifest
from roadlake.llm.token_shards import read_shard, write_token_shards
from roadlake.llm.tokenizing import (
    ChunkEncoder,
    Encoding,
    tokenize_into_pieces,
    make_encoder,
)
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    collect_row_counts,
    generate_text,
    table,
    get_tokenizer_path,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
# Synthetic fragments whose boundaries exercise different branches of the tokenizer's split pattern.
TEXT_FRAGMENTS = [
    *"aZ7 \n\t\r'.,-<|>éß× \u0085 　\x1c\x00漢\U0001f697",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
DOCS = [*EDGE_CASE_DOCS, *((n, generate_text(n, n * 7 % 90)) for n in range(120))]


@cache
def tokenizer(name: str = BYTE_BPE, parse_special: bool = True) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = not parse_special
    return hf_tokenizer


@cache
def encoder(name: str, parse_special: bool):
    return make_encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), "<u4", parse_special
    )


def encode_text(
    text: str | None, name: str = BYTE_BPE, parse_special: bool = True
) -> list[int]:
    return (
        tokenizer(name, parse_special).encode(text or "", add_special_tokens=False).ids
    )


def generate_expected_pieces(rows, limit: int, end_id: int = 0):
    for doc_id, text in rows:
        ids = [*encode_text(text), end_id]
        boundaries = sorted({0, *range(len(ids), 0, -limit)})
        for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, tuple(ids[start:stop])


def compute_reference_best_fit(lengths, capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_lengths(placements) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(sum(length for _, length in pieces) for pieces in sequences.values())


@pytest.mark.parametrize("parse_special", [True, False])
@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoders_match_reference_tokenizer(name, parse_special, texts):
    ids, offsets = encoder(name, parse_special).encode(
        pa.array([text.encode() for text in texts])
    )
    expected = [encode_text(text, name, parse_special) for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert isinstance(encoder(name, parse_special), ChunkEncoder) == (name == BYTE_BPE)


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_decreasing_matches_reference(case):
    capacity, lengths = case
    bins, offsets = best_fit_decreasing(
        np.array(lengths, int), np.arange(len(lengths)), capacity
    )
    assert get_sequence_lengths(
        zip(bins, offsets, lengths)
    ) == compute_reference_best_fit(lengths, capacity)


def test_rejects_oversized_pieces_and_token_id_overflow(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        best_fit_decreasing(np.array([9]), np.array([0]), 8)
    with pytest.raises(ValueError, match="must fit"):
        tokenize_into_pieces(
            table(spark, []), Encoding(get_tokenizer_path(BYTE_BPE), 0, "u1"), 8
        )


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    def pack(num_partitions: int):
        pieces_df = tokenize_into_pieces(
            table(spark, DOCS, parts=num_partitions),
            Encoding(get_tokenizer_path(BYTE_BPE), end_id=0),
            128,
        )
        return pack_pieces(
            pieces_df.withColumns(
                dict.fromkeys(["pool", "tag", "offset"], lit("clash"))
            ),
            128,
            PoolPlan(3),
        )

    actual = pack(2).collect()
    pieces = Counter(
        (row.doc_id, row.piece, row.start, tuple(np.frombuffer(row.ids, "<u4")))
        for row in actual
    )
    assert pieces == Counter(generate_expected_pieces(DOCS, 128))
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert (
        max(sequence_lengths) == 128
        and len(sequence_lengths) <= sum(sequence_lengths) / 128 + 8
    )
    assert collect_row_counts(pack(5)) == Counter(map(tuple, actual))
    # One of the two shuffles comes from building the test DataFrame.
    assert get_physical_plan(pack(5)).count(") Exchange") == 2


@pytest.mark.parametrize("hot_id", [-1, None])
def test_heavily_duplicated_row_does_not_skew_pools(spark, hot_id):
    rows = [
        *((n, generate_text(n, n % 20)) for n in range(2000)),
        *[(hot_id, generate_text(0, 9))] * 1000,
    ]
    docs_df = table(spark, rows)
    pool_plan = plan_pools(docs_df, pool_bytes=100_000)
    actual = pack_pieces(
        tokenize_into_pieces(
            docs_df, Encoding(get_tokenizer_path(BYTE_BPE), end_id=0), 128
        ),
        128,
        pool_plan,
    ).collect()
    pieces = Counter(
        (row.doc_id, row.piece, row.start, tuple(np.frombuffer(row.ids, "<u4")))
        for row in actual
    )
    assert pieces == Counter(generate_expected_pieces(rows, 128))
    assert (
        max(
            get_sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in actual
            )
        )
        == 128
    )
    pool_sizes = Counter(row.sequence_id >> 32 for row in actual)
    assert (
        len(pool_sizes) == pool_plan.count > 8
        and max(pool_sizes.values()) < 1.3 * len(actual) / pool_plan.count
    )
    assert not plan_pools(table(spark, DOCS)).spread_copies


def test_packing_duplicates_across_pools_is_independent_of_row_order(spark):
    pieces_df = spark.range(600, numPartitions=2).selectExpr(
        "id", "id % 7 AS doc_id", "id % 7 + 1 AS length"
    )

    def pack(sort_key) -> Counter:
        return collect_row_counts(
            pack_pieces(
                pieces_df.sortWithinPartitions(sort_key).drop("id").coalesce(2),
                16,
                PoolPlan(4, True),
            )
        )

    assert pack(asc("id")) == pack(xxhash64("id"))


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # These bytes are deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff b").cast("string").alias("text")
    )
    piece = tokenize_into_pieces(
        docs_df, Encoding(get_tokenizer_path(BYTE_BPE), end_id=0), 16
    ).first()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*encode_text("a� b"), 0]


def test_shards_round_trip_all_documents(spark, tmp_path):
    encoding = Encoding(get_tokenizer_path(BYTE_BPE), end_id=50256, id_type="<u2")
    manifest_df = write_token_shards(
        table(spark, DOCS), str(tmp_path), encoding, 256, pad_id=7, shard_bytes=200_000
    )
    sequences = manifest_df.collect()
    pieces = Counter()
    shards = {
        name: read_shard(tmp_path.as_uri(), name)
        for name in {row.shard for row in sequences}
    }
    assert len(shards) > 2 and sum(
        len(shard.input_ids) for shard in shards.values()
    ) == len(sequences)
    for row in sequences:
        shard = shards[row.shard]
        ids, positions = shard.input_ids[row.row], shard.position_ids[row.row]
        assert (
            shard.cu_seqlens[
                shard.cu_offsets[row.row] : shard.cu_offsets[row.row + 1]
            ].tolist()
            == row.cu_seqlens
        )
        assert (
            row.cu_seqlens[-1] == row.n_tokens
            and zlib.crc32(ids[: row.n_tokens]) == row.ids_crc32
        )
        assert (ids[row.n_tokens :] == 7).all() and not positions[row.n_tokens :].any()
        for doc_id, doc_offset, (start, stop) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            pieces[doc_id, doc_offset, tuple(ids[start:stop])] += 1
    assert pieces == Counter(
        (doc_id, doc_offset, ids)
        for doc_id, _, doc_offset, ids in generate_expected_pieces(DOCS, 256, 50256)
    )
    assert np.load(tmp_path / "shard-000000.npy", mmap_mode="r").shape[1] == 256
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, DOCS), str(tmp_path), encoding)


def test_literal_eos_token_does_not_end_document_in_shard(spark, tmp_path):
    text = "Models stop at <|endoftext|>, as a rule."
    table(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = token_shard_manifest(
        spark, str(tmp_path), folder=str(tmp_path / "shards")
    ).collect()
    *ids, end_id = (
        read_shard((tmp_path / "shards").as_uri(), row.shard)
        .input_ids[0, : row.n_tokens]
        .tolist()
    )
    assert end_id == 50256 and end_id not in ids and tokenizer().decode(ids) == text
    (piece,) = packed_pieces(spark, str(tmp_path)).collect()
    assert piece.ids_crc32 == zlib.crc32(np.array([*encode_text(text), 0], "<u4"))


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    docs_df = table(spark, [])
    encoding = Encoding(get_tokenizer_path(BYTE_BPE), end_id=0)
    assert (
        pack_pieces(
            tokenize_into_pieces(docs_df, encoding, 8), 8, plan_pools(docs_df)
        ).collect()
        == []
    )
    assert write_token_shards(docs_df, str(tmp_path), encoding).collect() == []
    assert not list(tmp_path.glob("shard-*"))


def test_queries_match_reference_on_sample_documents(spark, samples):
    rows = (
        spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *key, ids in generate_expected_pieces(rows, 2048)
    ]
    actual = packed_pieces(spark, str(samples / "sf0.001")).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    expected_lengths = compute_reference_best_fit([row.length for row in actual], 2048)
    assert (
        get_sequence_lengths(
            (row.sequence_id, row.offset, row.length) for row in actual
        )
        == expected_lengths
    )
    assert (
        sorted(
            row.n_tokens
            for row in token_shard_manifest(spark, str(samples / "sf0.001")).collect()
        )
        == expected_lengths
    )
