"""Three ways to write a Parquet table atomically: append a batch, replace the table, or upsert by key.

Each write creates new data files and then commits them with one small metadata file. No directory is
renamed and nothing is overwritten or deleted, so this is also safe on object stores: readers never
see a partial write, and a job can stop at any point. Each table assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from roadlake.operators.frames import create_empty_df, union_by_name
from roadlake.session import as_active
from roadlake.sources import files
from roadlake.sources.datasets import stream_parquet

COMMIT_LOG = "_spark_metadata"
BATCH_COLUMN = "batch"
KEY_COLUMN = "_key"
TOMBSTONE_COLUMN = "_removed"
_COMMITTED = "_COMMITTED"
_SNAPSHOT = "_copy"
_SNAPSHOT_MANIFEST_ID = -1


@dataclass(frozen=True)
class BatchTable:
    """An append-only table for micro-batch handlers, in the same format as a Parquet streaming sink.

    Spark's file sink records each batch in the table's commit log, and every read of the directory
    uses that log. Batch IDs are consecutive from 0, and replayed batches are skipped.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        entries = files.names(self.spark, f"{self.path}/{COMMIT_LOG}", "[0-9]*")
        return 1 + max(
            (int(name.removesuffix(".compact")) for name in entries), default=-1
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Only reliable for recent batches."""
        return any(
            files.exists(self.spark, f"{self.path}/{COMMIT_LOG}/{batch_id}{suffix}")
            for suffix in ("", ".compact")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append and commit a batch, skipping it if it is already committed."""
        session, jvm = df.sparkSession, self.spark._jvm
        execution = jvm.org.apache.spark.sql.execution
        sink_args = jvm.PythonUtils.toSeq(
            list(self.partition_by)
        ), jvm.PythonUtils.toScalaMap({})
        file_format = execution.datasources.parquet.ParquetFileFormat()
        with as_active(session):
            sink = execution.streaming.sinks.FileStreamSink(
                session._jsparkSession, self.path, file_format, *sink_args
            )
            sink.addBatch(batch_id, df._jdf)

    def read(self, schema: StructType) -> DataFrame:
        """Return all committed rows, or an empty DataFrame before the first batch."""
        if not files.has_visible_entries(self.spark, f"{self.path}/{COMMIT_LOG}"):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def stream(self, schema: StructType) -> DataFrame:
        """Stream complete batches to a downstream stage, using the commit log instead of listing data files."""
        files.make_folder(self.spark, f"{self.path}/{COMMIT_LOG}")
        return stream_parquet(self.spark, self.path, schema)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced on each write. The latest committed `version-<n>` directory is current."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        committed = (
            n
            for n in self._begun()
            if files.exists(self.spark, f"{self.path}/version-{n}/{_COMMITTED}")
        )
        return next(committed, 0)

    def location(self) -> str | None:
        """Return the current version's path, None if none is committed, or the root path if unversioned."""
        if not self._begun():
            return self.path
        return f"{self.path}/version-{version}" if (version := self.version()) else None

    def read(self) -> DataFrame:
        """Read the current version."""
        if (location := self.location()) is None:
            raise FileNotFoundError(f"no version of {self.path} is committed")
        return self.spark.read.parquet(location)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Commit `df` as the next version and read it back. `df` may derive from the current version."""
        versions = self._begun()
        if not versions and files.has_visible_entries(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds an appended table, which a version would hide; write to a new folder"
            )
        version_path = f"{self.path}/version-{max(versions, default=0) + 1}"
        df.write.partitionBy(*partition_by).parquet(version_path)
        files.write_text(self.spark, f"{version_path}/{_COMMITTED}", "")
        return (
            self.spark.read.schema(df.schema).parquet(version_path).select(*df.columns)
        )

    def _begun(self) -> list[int]:
        version_dirs = files.list_subfolders(self.spark, self.path, "version-[0-9]*")
        return sorted(
            (int(name.removeprefix("version-")) for name in version_dirs), reverse=True
        )


@dataclass(frozen=True)
class BatchStateStore:
    """State persisted between micro-batches. A replayed batch reads the same state as its first attempt."""

    spark: SparkSession
    path: str
    schema: StructType

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Save the state of batch `batch_id` for the next batch."""
        self._table(batch_id).replace(df.select(*self.schema.names))

    def left_for(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch, or an empty DataFrame for the first batch."""
        if not batch_id:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._table(batch_id - 1).location()
        )

    def _table(self, batch_id: int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{BATCH_COLUMN}-{batch_id}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored in the `batch=<n>` partitions of `changes`.

    A batch writes only changed rows, so its cost is independent of table size. Reads merge the changes
    into the latest snapshot. A new snapshot is written every `compact_every` batches or, for unbounded
    tables (`grows`), at doubling intervals, which keeps the amortized cost per batch constant.
    """

    changes: BatchTable
    keys: Sequence[str]
    schema: StructType
    compact_every: int = 50
    grows: bool = False

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have at most one row per key. A true `TOMBSTONE_COLUMN` deletes the key."""
        output_df = self._as_changes(df)
        cycle, cycle_offset = divmod(batch_id, self.compact_every)
        is_snapshot = cycle_offset == 0 and (cycle.bit_count() <= 1 or not self.grows)
        if is_snapshot and batch_id:
            output_df = output_df.unionByName(
                self._as_changes(self.read()).join(output_df, KEY_COLUMN, "left_anti")
            )
        output_df = output_df.withColumns(
            {BATCH_COLUMN: lit(batch_id), _SNAPSHOT: lit(None).cast("int")}
        )
        if is_snapshot:
            manifest_df = df.sparkSession.sql(
                f"SELECT {_SNAPSHOT_MANIFEST_ID} AS {BATCH_COLUMN}, {batch_id} AS {_SNAPSHOT}"
            )
            output_df = union_by_name(
                [output_df.filter(~col(TOMBSTONE_COLUMN)), manifest_df]
            )
        self.changes.append(output_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        spark = self.changes.spark
        path = self.changes.path
        if not files.has_visible_entries(spark, f"{path}/{COMMIT_LOG}"):
            return create_empty_df(spark, self.schema)
        return spark.sql(current_rows_sql(path))

    def _as_changes(self, df: DataFrame) -> DataFrame:
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
        )
        return df.select(
            struct(*self.keys).alias(KEY_COLUMN),
            *self.schema.names,
            is_deleted.alias(TOMBSTONE_COLUMN),
        )


def committed_rows_sql(path: str) -> str:
    """Build SQL that reads the rows committed to a `BatchTable` or Parquet streaming sink at query time."""
    return f"SELECT * FROM parquet.`{path.replace('`', '``')}`"


def current_rows_sql(path: str) -> str:
    """Build SQL that reads a `KeyedTable` from its latest snapshot at query time, pruning older partitions."""
    return f"""
        WITH stored AS ({committed_rows_sql(path)}),
        copy AS (SELECT max({_SNAPSHOT}) FROM stored WHERE {BATCH_COLUMN} = {_SNAPSHOT_MANIFEST_ID}),
        changed AS (
            SELECT max_by(struct(*), {BATCH_COLUMN}) AS latest FROM stored WHERE {BATCH_COLUMN} > (TABLE copy) GROUP BY {KEY_COLUMN}
        )
        SELECT * EXCEPT ({KEY_COLUMN}, {TOMBSTONE_COLUMN}, {_SNAPSHOT}, {BATCH_COLUMN}) FROM (
            SELECT * FROM stored ANTI JOIN changed ON {KEY_COLUMN} = latest.{KEY_COLUMN} WHERE {BATCH_COLUMN} = (TABLE copy)
            UNION ALL
            SELECT latest.* FROM changed WHERE NOT latest.{TOMBSTONE_COLUMN}
        )
    """
