"""Read tables from a data directory, where table `t` is the Parquet file or directory `t.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlake.feeds import FEEDS, Feed
from roadlake.operators.frames import broadcast_if_small
from roadlake.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the ingested table for each feed."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in feeds}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet directory as new files arrive, or a single Parquet file."""
    if files.is_file(spark, path):
        # The streaming file source accepts only directories and globs, so match the file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join journeys to their routes. Route columns are null for unmatched journeys."""
    routes_df = broadcast_if_small(read_table(spark, data_dir, "routes"))
    return read_table(spark, data_dir, "journeys").join(routes_df, "route_id", "left")
