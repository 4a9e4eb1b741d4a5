"""Producer jobs that store camera images and publish fleet ticks or lake records to topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.columns import salt
from roadlake.operators.encoding import encode
from roadlake.operators.fanout import build_tick_messages
from roadlake.operators.frames import drop_null_rows, union_by_name
from roadlake.operators.journeys import filter_before_arrival
from roadlake.operators.snapshots import resolve_snapshots, snapshot_url
from roadlake.sources.lake import Lake
from roadlake.sources.objects import write_objects
from roadlake.sources.scratch import materialize
from roadlake.sources.tables import KeyedTable
from roadlake.sources.topics import Broker

_MANIFEST_SCHEMA = "frame_id string, source string, object_name string, snapshot string, size_bytes long, sha256 string"


@dataclass(frozen=True)
class ImageStore:
    """The storage folder and base URL for images, and the lake that holds their manifest table.

    `is_shared` indicates that a local `folder` is mounted on every cluster node.
    """

    folder: str
    base_url: str
    lake: Lake
    is_shared: bool = False

    @property
    def manifest(self) -> KeyedTable:
        """The `snapshot_manifest` table, with one row for every frame ever stored."""
        return self.lake.keyed(
            "snapshot_manifest",
            ["frame_id"],
            StructType.fromDDL(_MANIFEST_SCHEMA),
            grows=True,
        )


def store_snapshots(
    frames_df: DataFrame, store: ImageStore, read_back: bool = True
) -> DataFrame:
    """Write one image object per frame, then upsert into the manifest and return its contents.

    The manifest has `frame_id`, `source`, `object_name`, `snapshot`, and the object's `size_bytes`
    and `sha256`. The last two are null for placeholder images, which do not count as evidence.
    """
    _write_snapshots(frames_df, store, read_back)
    return store.manifest.read()


def _write_snapshots(frames_df: DataFrame, store: ImageStore, read_back: bool) -> None:
    written_df = write_objects(
        resolve_snapshots(frames_df, store.base_url),
        store.folder,
        read_back,
        store.is_shared,
    )
    is_real_image = col("source") != "placeholder"
    integrity_columns = {
        name: when(is_real_image, col(name)) for name in ("size_bytes", "sha256")
    }
    manifest = store.manifest
    manifest.upsert(
        written_df.withColumns(integrity_columns), manifest.changes.next_batch()
    )


def publish_ticks(
    ticks_df: DataFrame,
    plans_df: DataFrame,
    frames_df: DataFrame,
    broker: Broker,
    store: ImageStore,
    feeds: Sequence[Feed] = FEEDS,
    num_partitions: int | None = None,
) -> None:
    """Publish one message per feed for each tick that precedes its journey's arrival, in event-time order.

    Ticks without a device id or timestamp are dropped. Each tick uses the image with its lowest
    `frame_id`. All images are stored before publishing starts, so consumers never see a broken
    link. Images are only stored for ticks that are published.
    """
    tick_frames_df = (
        drop_null_rows(frames_df, "tick_id")
        .groupBy("tick_id")
        .agg(F.min("frame_id").alias("frame_id"))
    )
    en_route_df = filter_before_arrival(drop_null_rows(ticks_df, "device_id"), plans_df)
    outgoing_df = materialize(en_route_df.join(tick_frames_df, "tick_id", "left"))
    _write_snapshots(
        frames_df.join(
            drop_null_rows(outgoing_df, "frame_id"), "frame_id", "left_semi"
        ),
        store,
        read_back=False,
    )
    send_ticks(
        outgoing_df.withColumn("snapshot", snapshot_url(store.base_url)),
        broker,
        feeds,
        num_partitions,
    )


def send_ticks(
    ticks_df: DataFrame,
    broker: Broker,
    feeds: Sequence[Feed] = FEEDS,
    num_partitions: int | None = None,
) -> None:
    """Publish ticks to the feed topics in event-time order per partition, so consumers see no late data.

    Ticks are hashed evenly across `num_partitions`, which defaults to the lowest partition count among the topics.
    """
    num_partitions = num_partitions or min(
        broker.partition_count(ticks_df.sparkSession, feed.topic) for feed in feeds
    )
    salted_df = ticks_df.withColumn(
        "msg_partition", salt("tick_id", count=num_partitions).cast("int")
    )
    sorted_df = salted_df.repartitionById(
        num_partitions, "msg_partition"
    ).sortWithinPartitions("timestamp", "tick_id")
    broker.publish(build_tick_messages(sorted_df, feeds, keep=["msg_partition"]))


def republish(tables: Mapping[Feed, DataFrame], broker: Broker) -> None:
    """Replay landed records to their feed topics, for consumers that joined after topic retention expired."""
    broker.publish(union_by_name(encode(df, feed) for feed, df in tables.items()))
