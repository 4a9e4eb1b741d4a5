"""Queries that run each corpus operator on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding). Tokenizer files are read from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from roadlake.llm.documents import fold_id
from roadlake.llm.exact_dedup import exact_duplicates
from roadlake.llm.language_id import identify_languages, learn_languages
from roadlake.llm.lm_scoring import score_texts
from roadlake.llm.mixing import Mix, round_robin_weights, draw_mix
from roadlake.llm.packing import pack_pieces, plan_pools
from roadlake.llm.quality import learn_quality, score_quality
from roadlake.llm.simhash import near_duplicates
from roadlake.llm.token_counts import count_tokens, read_vocabulary
from roadlake.llm.token_shards import write_token_shards
from roadlake.llm.tokenizing import Encoding, tokenize_into_pieces
from roadlake.llm.vector_search import quantize, top_inner_products
from roadlake.sources.datasets import read_table
from roadlake.sources.scratch import new_scratch_path

SEQUENCE_LENGTH = 2048
_BYTE_BPE = "byte_bpe_50k.json"
_END_OF_TEXT = 50256

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

NEAREST_BY_INNER_PRODUCT_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's minimum id (Hamming distance <= 3)."""
    groups = near_duplicates(
        _documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset after best-fit packing, with a checksum in place of its token ids."""
    docs = _documents(spark, data_dir)
    pieces = checksummed_pieces(docs, tokenizer_dir).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH, plan_pools(docs, pool_bytes=64 << 20))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `standard_mix` samples from each document."""
    allocation = standard_mix(_documents(spark, data_dir)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    groups = exact_duplicates(_documents(spark, data_dir))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = _documents(spark, data_dir)
    predictions = identify_languages(docs, learn_languages(docs.filter(fold_id() != 0)))
    return predictions.select(
        "doc_id", _is_held_out(0), "lang_pred", "score", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on four of five folds."""
    scores = score_texts(_documents(spark, data_dir), trains=fold_id() != 1, order=2)
    return scores.select("doc_id", _is_held_out(1), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a positive quality label, training on four of five folds."""
    docs = _documents(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(fold_id() != 0)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    scores = score_quality(docs, learn_quality(docs, labels))
    return scores.select("doc_id", _is_held_out(0), "score", predicted, "n_passages")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the WordPiece tokens in each document using a 32,000-token vocabulary."""
    vocabulary = read_vocabulary(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(_documents(spark, data_dir), vocabulary)


def token_shard_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents as packed 16-bit token ids to `folder` (default: a new scratch path); return the manifest."""
    encoding = Encoding(
        _tokenizer_path(_BYTE_BPE, tokenizer_dir), end_id=_END_OF_TEXT, id_type="<u2"
    )
    folder = folder or new_scratch_path(spark, "token-shards")
    return write_token_shards(
        _documents(spark, data_dir),
        folder,
        encoding,
        SEQUENCE_LENGTH,
        pad_id=_END_OF_TEXT,
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Sample a mix targeting 150% of all words, with round-robin source weights 5, 2, 1 and up to two copies per document."""
    return draw_mix(docs, round_robin_weights([5, 2, 1]), volume=1.5, max_copies=2)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of 32-bit byte-level BPE ids and add each piece's CRC-32.

    Each document ends with token id 0. Special tokens are parsed, matching the tokenizer's default settings.
    """
    encoding = Encoding(
        _tokenizer_path(_BYTE_BPE, tokenizer_dir), end_id=0, parse_special=True
    )
    pieces = tokenize_into_pieces(docs, encoding, SEQUENCE_LENGTH)
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(fold: int) -> Column:
    return fold_id().eqNullSafe(fold).alias("held_out")


def _tokenizer_path(name: str, folder: str | None) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)
