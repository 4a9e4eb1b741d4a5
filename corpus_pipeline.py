"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns, including extra columns of any name. Every stage returns an empty
result for empty input, processes texts without truncation, and treats a null id as a regular id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm.documents import filter_kept_documents
from roadlake.llm.exact_dedup import exact_duplicates
from roadlake.llm.language_id import learn_languages
from roadlake.llm.packing import pack_pieces, plan_pools
from roadlake.llm.queries import SEQUENCE_LENGTH, checksummed_pieces, standard_mix
from roadlake.llm.simhash import near_duplicates
from roadlake.sources.datasets import read_table
from roadlake.sources.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or gets an ambiguous language prediction.

    The language model is trained on documents with a `lang` label and also applied to unlabelled ones.
    """
    return docs.filter(~learn_languages(docs).predict("text")["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping one row with the lowest id.

    Fully duplicated rows are deduplicated too. Null text is treated as empty.
    """
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping one row with the lowest id per cluster.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 3.
    Texts that are null or have no words form a single cluster.
    """
    return filter_kept_documents(
        docs, near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source mix, returning each row zero, one or two times.

    A null source is treated as a separate source. Texts without words are excluded.
    """
    return standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences.

    Returns one row per piece of each document copy, with its token `ids`, sequence id and offset in
    that sequence. A null or empty text produces only the end token.
    """
    packed = pack_pieces(checksummed_pieces(docs), SEQUENCE_LENGTH, plan_pools(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
