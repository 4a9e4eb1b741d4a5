"""Configuration shared by all jobs in a deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from roadlake.feeds import FEEDS, Feed
from roadlake.sources.lake import Lake


@dataclass(frozen=True)
class Site:
    """A site's lake location, topic names and device time zone.

    Attributes:
        lake_root: The root URI of the lake.
        topics: Overrides for the default topic names, keyed by feed name.
        source_tz: The time zone of event timestamps that have no UTC offset.
    """

    lake_root: str
    topics: Mapping[str, str] = field(default_factory=dict)
    source_tz: str = "UTC"

    @property
    def feeds(self) -> tuple[Feed, ...]:
        """The five feeds with this site's topic names and time zone applied. Used by every job."""
        return tuple(
            replace(
                feed,
                topic=self.topics.get(feed.name, feed.topic),
                source_tz=self.source_tz,
            )
            for feed in FEEDS
        )

    def lake(self, spark: SparkSession) -> Lake:
        """Return the site's lake."""
        return Lake(spark, self.lake_root.rstrip("/"))
