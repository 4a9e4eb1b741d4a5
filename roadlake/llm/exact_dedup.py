"""Exact deduplication of a growing document directory using stateful streaming.

State is keyed by digest, stored in RocksDB and never expires. Each entry holds the id of the first
document seen with that digest and its locator (file path and row index). A later document with the
same digest is a hit: both texts are fetched by locator and compared in full, so a hash collision
never drops a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    first,
    floor,
    lit,
    pmod,
    posexplode,
    raise_error,
    sha2,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadlake.functions.columns import salt
from roadlake.llm.documents import doc_sort_key, single_spaced, text_hash
from roadlake.llm.locators import fetch_rows, locator
from roadlake.operators.frames import salted_lookup, union_by_name
from roadlake.sources.datasets import stream_parquet
from roadlake.sources.scratch import materialize, new_scratch_path
from roadlake.sources.tables import BatchTable
from roadlake.streaming.flows import Flow, run


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as a lowercase hex string."""
    return sha2(text, 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run a new `Deduplicator` once over `docs` and return its duplicate `groups`."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    source = _get_parquet_path(docs)
    if source is None:
        texts.write.parquet(source := new_scratch_path(spark, "documents"))
    deduplicator = Deduplicator(
        spark, source, new_scratch_path(spark, "dedup"), texts.schema
    )
    deduplicator.run()
    return deduplicator.groups()


def _get_parquet_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a plain Parquet scan that can be streamed in place, else None."""
    paths = sorted(docs.inputFiles())
    if (
        paths
        and paths[0].endswith(".parquet")
        and docs._jdf.queryExecution().analyzed().children().isEmpty()
    ):
        for path in map(unquote, (paths[0], paths[0].rpartition("/")[0])):
            if (
                sorted(
                    docs.sparkSession.read.schema(docs.schema)
                    .parquet(path)
                    .inputFiles()
                )
                == paths
            ):
                return path
    return None


@dataclass(frozen=True)
class Deduplicator:
    """Incrementally deduplicates a source of immutable Parquet files against all previously seen texts.

    Texts are equal if they are identical after `normalize`; null is treated as empty. Each file row
    is a separate document, so repeated rows are duplicates of each other. Null ids sort last. An empty
    source produces no groups.

    Attributes:
        source: Input file or directory. Locators reference its files, so they must not be removed.
        folder: Directory for state, checkpoints and results. Later runs resume from it.
        schema: Schema of the `doc_id` and `text` columns.
        digest: Maps normalized text to a string state key. Groups are correct even if keys collide.
    """

    spark: SparkSession
    source: str
    folder: str
    schema: StructType | str = "doc_id long, text string"
    normalize: Callable[[Column], Column] = single_spaced
    digest: Callable[[Column], Column] = sha256

    def run(
        self, every: str | None = None, options: Mapping[str, str] | None = None
    ) -> None:
        """Process new documents and return, or keep running if the trigger interval `every` is set.

        `options`, such as `maxBytesPerTrigger`, are passed to the file source. Texts are read and hashed
        once into a narrow digest log, and only that log goes through the stateful aggregation.
        """
        digest_log = BatchTable(self.spark, f"{self.folder}/digests")
        checkpoint_dir = f"{self.folder}/checkpoints"
        digests = self._digested(
            stream_parquet(self.spark, self.source, self.schema, options)
        )
        log_stream = digest_log.stream(digests.schema)
        # Order by batch timestamp first, so later batches never replace a digest's first document.
        arrival = struct(
            current_timestamp().alias("time"), doc_sort_key("locator").alias("document")
        )
        state = log_stream.withColumn("arrival", arrival).groupBy("digest")
        state = state.agg(
            F.min("arrival")["document"].alias("first"), count("*").alias("seen")
        )
        combined = union_by_name([log_stream, state])
        run(
            [Flow(digests, digest_log.path, f"{checkpoint_dir}/digests")],
            [
                Flow(
                    combined,
                    self._table.path,
                    f"{checkpoint_dir}/state",
                    self._judge,
                    "update",
                    reads_once=True,
                )
            ],
            every=every,
        )

    def verdicts(self) -> DataFrame:
        """Return the immutable deduplication result recorded for each document on arrival.

        The columns are `doc_id`, `text_hash`, `digest`, `locator`, `first_id` (the id stored in the
        state), `hit` and `variant`. `variant` is empty if the text equals the first text with its digest
        and contains the text otherwise, so (`digest`, `variant`) uniquely identifies a normalized text.
        """
        digests = self._digested(self._documents())
        result_columns = {
            "first_id": col("doc_id"),
            "hit": lit(False),
            "variant": lit(""),
        }
        return self._table.read(digests.withColumns(result_columns).schema)

    def groups(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `text_hash` per processed document.

        Exactly one row per duplicate group is `kept`: one with the lowest id, regardless of arrival order.
        """
        results = self.verdicts()
        group_keys = ["digest", "variant"]
        canonical_doc = F.min(doc_sort_key("text_hash", "locator")).alias("keeper")
        groups = results.groupBy(group_keys).agg(
            canonical_doc, count("*").alias("group_size")
        )
        group_columns = (
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
        )
        joined = salted_lookup(results, groups, group_keys, salt("locator"))
        return joined.selectExpr("doc_id", *group_columns, "digest", "text_hash")

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/verdicts")

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _text(self) -> Column:
        return coalesce(self.normalize(col("text")), lit(""))

    def _digested(self, docs: DataFrame) -> DataFrame:
        digest = self.digest(self._text()).alias("digest")
        return docs.select("doc_id", text_hash().alias("text_hash"), digest, locator())

    def _judge(self, batch: DataFrame, batch_id: int) -> None:
        """A batch holds the new documents and, apart from them, the state of their digests."""
        batch.write.parquet(staging_path := new_scratch_path(self.spark, "step"))
        if self._table.has(batch_id):
            return
        staged = self.spark.read.schema(batch.schema).parquet(staging_path)
        state = staged.filter("seen IS NOT NULL").select("digest", "first", "seen")
        new_docs = salted_lookup(
            staged.filter("seen IS NULL").drop("first", "seen"),
            state,
            ["digest"],
            salt("locator"),
        )
        new_docs = materialize(
            new_docs.withColumn("hit", col("locator") != col("first.locator"))
        )
        fetch_error = raise_error(
            concat(lit("cannot read both texts of a hit on "), to_json("first.locator"))
        )
        hits = new_docs.filter("hit")
        hits = hits.join(self._compared(hits), "locator", "left").withColumn(
            "variant", coalesce("variant", fetch_error)
        )
        results = hits.unionByName(
            new_docs.filter("NOT hit").withColumn("variant", lit(""))
        )
        columns = (
            "doc_id",
            "text_hash",
            "digest",
            "locator",
            "first.doc_id AS first_id",
            "hit",
            "variant",
        )
        self._table.append(results.selectExpr(*columns), batch_id)

    def _compared(self, hits: DataFrame) -> DataFrame:
        """Compare each hit with the first text for its digest, and return `locator` and `variant`.

        To limit skew, a digest seen n times is salted into sqrt(n) buckets of about sqrt(n) hits each.
        """
        salt_bucket = pmod(xxhash64("locator"), floor(sqrt("seen"))).alias("lane")
        pair_locators = posexplode(array("first.locator", "locator")).alias(
            "is_hit", "locator"
        )
        requests = hits.select("digest", salt_bucket, pair_locators)
        fetched = fetch_rows(self._documents(), requests).select(
            "locator", "content.text"
        )
        texts = (
            requests.distinct()
            .join(fetched, "locator")
            .withColumn("text", self._text())
        )
        window = (
            Window.partitionBy("digest", "lane")
            .orderBy("is_hit")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        paired = texts.withColumn(
            "original", first(when(col("is_hit") == 0, col("text"))).over(window)
        )
        is_duplicate = col("text") == col("original")
        variant = when(is_duplicate, "").when(~is_duplicate, concat(lit("="), "text"))
        return paired.filter("is_hit = 1").select("locator", variant.alias("variant"))
