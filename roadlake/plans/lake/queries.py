"""Catalog, join and maintain the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadlake.analytics.fleet import profile_history
from roadlake.analytics.lake_quality import column_profile
from roadlake.feeds import EMERGENCY, FEEDS, GPS, LOCATION, VEHICLE, Feed
from roadlake.operators.correlation import correlate
from roadlake.operators.frames import union_by_name
from roadlake.operators.locations import parse_location
from roadlake.session import run_concurrently
from roadlake.sources import catalog
from roadlake.sources.datasets import read_feeds, read_table
from roadlake.sources.lake import create_scratch_lake
from roadlake.sources.topics import open_retained_log
from roadlake.streaming.landing import land_feeds


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables into a lake, crawl it, and return the catalog metadata for every column."""
    lake = create_scratch_lake(spark)
    database = catalog.generate_database_name()
    run_concurrently(
        spark,
        lambda feed: lake.append(feed.table, read_table(spark, data_dir, feed.table)),
        FEEDS,
    )
    return catalog.describe_tables(spark, database, list(catalog.crawl(lake, database)))


def sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle feed, register it in the catalog, and query its ten earliest rows by table name."""
    lake = create_scratch_lake(spark)
    database = catalog.generate_database_name()
    landed = land_feeds(open_retained_log(data_dir), lake, [VEHICLE])[VEHICLE]
    if VEHICLE.table not in catalog.crawl(lake, database):
        return landed
    sort_columns = dict.fromkeys(["timestamp", *landed.columns])
    return catalog.preview_table(
        spark, database, VEHICLE.table, order_by=list(sort_columns)
    )


def multi_feed_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: land the five topics losslessly, register the tables and profile their columns."""
    lake = create_scratch_lake(spark)
    database = catalog.generate_database_name()
    landed = {
        feed.table: df
        for feed, df in land_feeds(
            open_retained_log(data_dir), lake, lossless=True
        ).items()
    }
    registered = {
        table: spark.table(f"{database}.{table}")
        for table in catalog.crawl(lake, database)
    }
    return column_profile(landed | registered)


def location_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored location string into coordinates, which are null for an invalid pair."""
    tables = read_feeds(
        spark, data_dir, [feed for feed in FEEDS if LOCATION in feed.fields]
    )
    locations = union_by_name(
        df.select(lit(feed.name).alias("feed"), "id", "location")
        for feed, df in tables.items()
    )
    return parse_location(locations)


def feed_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the five feeds into one wide row per tick, dropping exact duplicates."""
    return correlate(read_feeds(spark, data_dir), distinct=True)


def feed_correlate_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each distinct vehicle record to the other feeds' records for the same tick."""
    return correlate(read_feeds(spark, data_dir), "left", distinct=True)


def vehicle_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of which vehicle each device was installed in, and when."""
    history = profile_history(read_table(spark, data_dir, VEHICLE.table))
    return (
        create_scratch_lake(spark).versioned("vehicle_profile_history").replace(history)
    )
