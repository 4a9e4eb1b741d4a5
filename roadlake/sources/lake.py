"""Lake directory layout: `data/<table>`, `checkpoints/<table>` and `quarantine/` under one root."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from roadlake.feeds import Feed
from roadlake.operators.frames import create_empty_df
from roadlake.sources import files
from roadlake.sources.scratch import new_scratch_path
from roadlake.sources.tables import (
    BATCH_COLUMN,
    COMMIT_LOG,
    KEY_COLUMN,
    BatchTable,
    KeyedTable,
    VersionedTable,
    current_rows_sql,
)


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at any URI that Spark can write to."""

    spark: SparkSession
    root: str

    def data(self, table: str) -> str:
        """Return a table's data directory."""
        return f"{self.root}/data/{table}"

    def checkpoint(self, table: str) -> str:
        """Return the checkpoint directory for the stream that writes a table."""
        return f"{self.root}/checkpoints/{table}"

    def staging(self, name: str) -> str:
        """Return the directory of a staging table, which is read only by the job that writes it."""
        return f"{self.root}/staging/{name}"

    def quarantine(self, topic: str) -> BatchTable:
        """Return the quarantine table for a topic's rejected messages."""
        return self.batches(f"{self.root}/quarantine/{topic}")

    def quarantined(self) -> list[BatchTable]:
        """Return the quarantine tables that have at least one committed batch."""
        tables = map(
            self.quarantine,
            files.list_subfolders(self.spark, f"{self.root}/quarantine"),
        )
        return [
            table
            for table in tables
            if files.has_visible_entries(self.spark, f"{table.path}/{COMMIT_LOG}")
        ]

    def tables(self) -> list[str]:
        """Return the names of the table directories under `data/`."""
        return files.list_subfolders(self.spark, f"{self.root}/data")

    def versioned(self, table: str) -> VersionedTable:
        """Return a versioned table that batch jobs overwrite in full."""
        return VersionedTable(self.spark, self.data(table))

    def batches(self, path: str, partition_by: Sequence[str] = ()) -> BatchTable:
        """Return the lake table at `path` that a stream's micro-batch handler appends to."""
        return BatchTable(self.spark, path, partition_by)

    def keyed(
        self, table: str, keys: Sequence[str], schema: StructType, grows: bool = False
    ) -> KeyedTable:
        """Return a table that supports upserts and deletes by key."""
        return KeyedTable(
            self.batches(self.data(table), [BATCH_COLUMN]), keys, schema, grows=grows
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table from a batch job."""
        if (
            files.exists(self.spark, f"{self.data(table)}/{COMMIT_LOG}")
            or self.versioned(table).version()
        ):
            raise ValueError(
                f"{table} is written by a stream or in versions; readers would not see appended rows"
            )
        df.write.mode("append").parquet(self.data(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's committed rows. If `schema` is given, a table with no files yields an empty DataFrame.

        The table is read by directory so that Spark uses the stream's commit log and skips uncommitted
        files left by a crash. A `*.parquet` glob would include those files.
        """
        if schema is None:
            stored_df = self.versioned(table).read()
            return (
                self.spark.sql(current_rows_sql(self.data(table)))
                if KEY_COLUMN in stored_df.columns
                else stored_df
            )
        location = self.versioned(table).location()
        if not (location and files.has_visible_entries(self.spark, location)):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)

    def records(self, feed: Feed) -> DataFrame:
        """Read a feed's ingested rows with exactly the feed's fields. Fields missing from the table are null."""
        return self.read(
            feed.table,
            StructType(
                [StructField(field.name, field.stored) for field in feed.fields]
            ),
        )


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
