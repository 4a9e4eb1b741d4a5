"""End-to-end pipeline from fleet ticks to catalog tables that can be queried with SQL."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from roadlake.jobs.publishing import send_ticks
from roadlake.operators.frames import drop_null_rows
from roadlake.operators.journeys import filter_before_arrival
from roadlake.site import Site
from roadlake.sources import catalog
from roadlake.sources.scratch import materialize
from roadlake.sources.topics import Broker
from roadlake.streaming.intake import read_progress
from roadlake.streaming.lateness import LATE, land_on_time_feeds

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryResult:
    """A feed's table, the number of messages published in this run, and cumulative landed and late counts."""

    table: DataFrame
    published: int
    landed: int
    late: int


def deliver_ticks(
    ticks_df: DataFrame,
    plans_df: DataFrame,
    broker: Broker,
    site: Site,
    num_partitions: int,
    database: str,
) -> dict[str, DeliveryResult]:
    """Publish pre-arrival ticks, land the on-time records and register the tables in the catalog.

    Every partition is written in event-time order, so none of the records are late. Returns the
    delivery results keyed by feed name.
    """
    lake = site.lake(ticks_df.sparkSession)
    outgoing_df = materialize(
        filter_before_arrival(drop_null_rows(ticks_df, "device_id"), plans_df)
    )
    send_ticks(
        outgoing_df.withColumn("snapshot", lit(None).cast("string")),
        broker,
        site.feeds,
        num_partitions,
    )
    landed_by_feed = land_on_time_feeds(broker, lake, site.feeds, drain=True)
    registered_tables = catalog.crawl(lake, database)
    published_count = outgoing_df.count()
    results = {}
    for feed, landed_df in landed_by_feed.items():
        table_df = (
            catalog.read_catalog_table(lake.spark, database, feed.table)
            if feed.table in registered_tables
            else landed_df
        )
        counts = (
            published_count,
            table_df.count(),
            read_progress(lake, feed.table).verdicts.get(LATE, 0),
        )
        _log.info("%s: %d published, %d landed, %d late", feed.name, *counts)
        results[feed.name] = DeliveryResult(table_df, *counts)
    return results
