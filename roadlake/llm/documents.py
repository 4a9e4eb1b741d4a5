"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from roadlake.functions.columns import ColumnLike, to_column
from roadlake.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_FRACTION_BITS = 52
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: ColumnLike = "text") -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(to_column(text).cast("string"), lit(""))


def text_bytes(text: ColumnLike = "text") -> Column:
    """Encode text as UTF-8, replacing invalid sequences with U+FFFD. Null becomes empty bytes."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def texts_for_python(docs: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select `columns` followed by `text` encoded with `text_bytes`, as input for Python tasks.

    Spark sizes Arrow batches for narrow rows and keeps several off-heap copies of each, so this
    sets a 4 MiB batch size limit on the session unless one is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "4m"))
    return docs.select(*columns, text_bytes().alias("text"))


def word_count(text: ColumnLike = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def single_spaced(text: ColumnLike = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(text_or_empty(text), f"[{_WHITESPACE_CHARS}]+", " ")


def text_hash(text: ColumnLike = "text") -> Column:
    """Compute a fast hash of the raw text to distinguish documents that share an id."""
    return xxhash64(text_or_empty(text))


def fold_id(num_folds: int = 5) -> Column:
    """Assign a document to a fold using the CRC-32 of its id as a string. Returns null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def uniform(*columns: ColumnLike) -> Column:
    """Hash `columns` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 64 - _FRACTION_BITS) + 0.5) / (
        1 << _FRACTION_BITS
    )


def doc_sort_key(*tie_breakers: ColumnLike) -> Column:
    """Build a struct that sorts documents by `doc_id` (nulls last), then by `tie_breakers`."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", *tie_breakers)


def filter_kept_documents(docs: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication, with all their columns.

    `verdicts_df` has `doc_id`, `text_hash` and `kept` for every document. Among rows with the same
    id and text, at most one is kept: the one whose JSON representation sorts first.
    """
    grouped_verdicts = verdicts_df.groupBy(struct("doc_id", "text_hash").alias("key"))
    duplicate_keys_df = grouped_verdicts.agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    ).filter("NOT all_stay")
    duplicate_keys_df = materialize(duplicate_keys_df)
    keyed_df = docs.select(
        struct("doc_id", text_hash().alias("text_hash")).alias("key"),
        struct("*").alias("row"),
    )
    deduplicated_df = keyed_df.join(duplicate_keys_df, "key", "left_anti").select("row")
    keep_one_keys_df = duplicate_keys_df.filter("one_stays")
    if not keep_one_keys_df.isEmpty():
        duplicate_groups = keyed_df.join(keep_one_keys_df, "key", "left_semi").groupBy(
            "key"
        )
        deduplicated_df = deduplicated_df.union(
            duplicate_groups.agg(min_by("row", to_json("row")).alias("row")).select(
                "row"
            )
        )
    return deduplicated_df.select("row.*")
