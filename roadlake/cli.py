"""The command line: one subcommand per job. Cluster settings and credentials come from Spark's own configuration."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from roadlake.analytics.consumer_lag import consumer_lag
from roadlake.feeds import FEEDS, Feed
from roadlake.functions.clock import HOUR
from roadlake.jobs.maintenance import backfill, compact_by_day, merge_backlog
from roadlake.jobs.publishing import ImageStore, publish_ticks, republish
from roadlake.jobs.salvage import salvage
from roadlake.plans.registry import discover_queries
from roadlake.session import build_session
from roadlake.site import Site
from roadlake.sources import catalog
from roadlake.sources.datasets import read_plans, read_table
from roadlake.sources.lake import Lake
from roadlake.sources.topics import Broker, FolderBroker, KafkaBroker
from roadlake.streaming import boards, silence, speeding, windows
from roadlake.streaming.landing import (
    archive_topic,
    land_feeds,
    land_validated,
    read_quarantine,
)
from roadlake.streaming.lateness import land_on_time_feeds
from roadlake.streaming.live import LiveSettings
from roadlake.streaming.timely import land_timely

# The live jobs by the table that each keeps. Those in event time hold results back until they are final.
_EVENT_TIME_JOBS = {
    "correlated_ticks": windows.correlated_ticks,
    "speed_windows": windows.speed_windows,
    "air_quality_alerts": windows.air_quality_alerts,
    "driving_sessions": windows.driving_sessions,
    "speeding_alerts": speeding.speeding_alerts,
}
_BOARD_JOBS = {
    "device_states": boards.device_states,
    "open_incidents": boards.open_incidents,
    "silences": lambda broker, lake, every, _: silence.detect_silent_senders(
        broker, lake, every
    ),
    "last_seen": lambda _, lake, every, feeds: boards.last_seen(lake, every, feeds),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadlake").setLevel(logging.INFO)
    args.command(args)


def _land(args: Namespace) -> None:
    """Append every message of the feeds' topics to the lake."""
    land_feeds(
        _build_broker(args),
        _build_lake(args),
        _resolve_feeds(args),
        every=args.every,
        lossless=args.lossless,
        by_day=args.by_day,
    )


def _validate(args: Namespace) -> None:
    """Land each valid record once, with all its fields, and quarantine the other messages."""
    land_validated(
        _build_broker(args),
        _build_lake(args),
        _resolve_feeds(args),
        **_get_ingest_settings(args),
    )


def _drop_late(args: Namespace) -> None:
    """Land each record once, unless it is more than its feed's delay behind the newest of its partition."""
    land_on_time_feeds(
        _build_broker(args),
        _build_lake(args),
        _resolve_feeds(args),
        **_get_ingest_settings(args),
    )


def _land_timely(args: Namespace) -> None:
    """Land each record of all five feeds once if it is close to broker time, and account for every hour."""
    site = Site(
        args.lake, {feed.name: feed.topic for feed in args.feeds}, args.source_tz
    )
    _write_or_show(
        land_timely(
            build_session(), _build_broker(args), site, **_get_ingest_settings(args)
        ),
        args,
    )


def _lag(args: Namespace) -> None:
    """Show how far landing is behind each partition."""
    _write_or_show(
        consumer_lag(_build_broker(args), _build_lake(args), _resolve_feeds(args)), args
    )


def _salvage(args: Namespace) -> None:
    """Recover what can be read of the quarantined messages into `<table>_salvaged`."""
    lake = _build_lake(args)
    for feed in _resolve_feeds(args):
        recovered = lake.versioned(f"{feed.table}_salvaged")
        salvage(read_quarantine(lake), lake.records(feed), feed, recovered)


def _replay(args: Namespace) -> None:
    """Archive a topic's payloads as text, from a point in time."""
    archive_topic(
        _build_broker(args), _build_lake(args), args.topic, args.since, args.every
    )


def _live(args: Namespace) -> None:
    """Keep a live table up to date from the topics."""
    if args.table in _BOARD_JOBS:
        table = _BOARD_JOBS[args.table](
            _build_broker(args), _build_lake(args), args.every, _resolve_feeds(args)
        )
    else:
        settings = LiveSettings(
            **_get_ingest_settings(args), feeds=_resolve_feeds(args)
        )
        job = _EVENT_TIME_JOBS[args.table]
        options = {"parts": args.join_parts} if job is windows.correlated_ticks else {}
        table = job(_build_broker(args), _build_lake(args), settings, **options)
    _write_or_show(table, args)


def _publish(args: Namespace) -> None:
    """Store the images of a data folder's ticks and publish the ticks to the feeds' topics."""
    lake = _build_lake(args)
    ticks, frames = (
        read_table(lake.spark, args.data, name) for name in ("ticks", "camera_frames")
    )
    store = ImageStore(args.images, args.image_url, lake, args.images_shared)
    publish_ticks(
        ticks,
        read_plans(lake.spark, args.data),
        frames,
        _build_broker(args),
        store,
        _resolve_feeds(args),
        args.partitions,
    )


def _republish(args: Namespace) -> None:
    """Send the landed rows to the feeds' topics again."""
    lake = _build_lake(args)
    republish(
        {feed: lake.records(feed) for feed in _resolve_feeds(args)}, _build_broker(args)
    )


def _merge(args: Namespace) -> None:
    """Merge each feed's table and topic into `<table>_merged`, with the last version of each record."""
    lake = _build_lake(args)
    broker = _build_broker(args)
    for feed in _resolve_feeds(args):
        merged = lake.versioned(f"{feed.table}_merged")
        merge_backlog(
            lake.records(feed), broker.read(lake.spark, feed.topic), feed, merged
        )


def _backfill(args: Namespace) -> None:
    """Rewrite each feed's table as `<table>_repaired`, with missing values restored from its topic."""
    lake = _build_lake(args)
    broker = _build_broker(args)
    for feed in _resolve_feeds(args):
        repaired = lake.versioned(f"{feed.table}_repaired")
        columns = [field.name for field in feed.readings]
        backfill(
            lake.records(feed),
            broker.read(lake.spark, feed.topic),
            feed,
            repaired,
            columns,
        )


def _compact(args: Namespace) -> None:
    """Rewrite each feed's table as `<table>_by_day`, without empty and repeated rows."""
    lake = _build_lake(args)
    for feed in _resolve_feeds(args):
        compact_by_day(lake.records(feed), lake.versioned(f"{feed.table}_by_day"))


def _crawl(args: Namespace) -> None:
    """Register the lake's tables in the catalog."""
    _write_or_show(catalog.crawl_report(_build_lake(args), args.database), args)


def _sql(args: Namespace) -> None:
    """Register the lake's tables and answer a statement about them."""
    lake = _build_lake(args)
    catalog.crawl(lake, args.database)
    _write_or_show(lake.spark.sql(args.statement), args)


def _query(args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(discover_queries()[args.name](build_session(), args.data), args)


def _list(_: Namespace) -> None:
    """Name the ready-made queries and say what each returns."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="roadlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for add_group in groups:
            add_group(sub)
        return sub

    streaming = (_broker_options, _lake_options, _trigger_options)
    land = add(_land, *streaming, _feed_options)
    land.add_argument("--lossless", action="store_true", help="keep every sent field")
    land.add_argument(
        "--by-day", action="store_true", help="partition the tables by event date"
    )
    for command in (_validate, _drop_late):
        add(command, *streaming, _feed_options, _state_options)
    add(_land_timely, *streaming, _feed_options, _state_options, _output_options)
    add(_lag, _broker_options, _lake_options, _feed_options, _output_options)
    add(_salvage, _lake_options, _feed_options)

    replay = add(_replay, *streaming)
    replay.add_argument("topic")
    replay.add_argument(
        "--since",
        type=_instant,
        help="ISO-8601 broker time; UTC unless it has an offset",
    )

    live = add(_live, *streaming, _feed_options, _state_options, _output_options)
    live.add_argument("table", choices=[*_EVENT_TIME_JOBS, *_BOARD_JOBS])
    parts = "for correlated_ticks: split each tick's vehicle records over N tasks; fixed by the first start"
    live.add_argument("--join-parts", type=int, default=1, metavar="N", help=parts)

    publish = add(
        _publish, _data_options, _broker_options, _lake_options, _feed_options
    )
    publish.add_argument("--images", required=True, help="the folder for image objects")
    publish.add_argument(
        "--image-url",
        required=True,
        help="the address under which that folder is served",
    )
    publish.add_argument(
        "--images-shared",
        action="store_true",
        help="a local folder is mounted on every machine",
    )

    for command in (_republish, _merge, _backfill):
        add(command, _broker_options, _lake_options, _feed_options)
    add(_compact, _lake_options, _feed_options)
    add(_crawl, _lake_options, _catalog_options, _output_options)
    add(_sql, _lake_options, _catalog_options, _output_options).add_argument(
        "statement"
    )
    add(_query, _data_options, _output_options).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    add(_list)
    return parser


def _broker_options(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="HOST:PORT", help="Kafka bootstrap servers")
    where.add_argument("--topics", metavar="PATH", help="topics kept as Parquet")
    limits = (
        "a source or sink option, such as maxOffsetsPerTrigger=1000000; may be repeated"
    )
    parser.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=limits,
    )
    parser.add_argument(
        "--partitions", type=int, default=0, help="how many partitions each topic has"
    )
    parser.add_argument(
        "--in-order",
        action="store_true",
        help="new Parquet files never bring older messages",
    )


def _lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="URI", help="the root of the lake"
    )


def _trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "10 seconds"; by default, catch up',
    )


def _state_options(parser: ArgumentParser) -> None:
    memory = "how long record ids are remembered to drop repeats; by default for good"
    parser.add_argument("--forget-ids-after", type=_hours, metavar="HOURS", help=memory)
    parser.add_argument(
        "--drain",
        action="store_true",
        help="the topics have ended: emit what is still open",
    )


def _feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feeds",
        type=_feed,
        nargs="+",
        default=FEEDS,
        metavar="FEED[=TOPIC]",
        help="default: all",
    )
    parser.add_argument(
        "--source-tz", default="UTC", help="the zone of event times that have no offset"
    )


def _data_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="URI",
        help="a folder with one <table>.parquet per table",
    )


def _catalog_options(parser: ArgumentParser) -> None:
    parser.add_argument("--database", default="telemetry", help="default: %(default)s")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="URI",
        help="write the whole result as Parquet instead of showing some",
    )


def _feed(text: str) -> Feed:
    name, _, topic = text.partition("=")
    known = {feed.name: feed for feed in FEEDS}
    if name not in known:
        raise ArgumentTypeError(
            f"unknown feed {name!r}; choose from {', '.join(known)}"
        )
    return replace(known[name], topic=topic) if topic else known[name]


def _option(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _hours(text: str) -> int:
    return int(float(text) * HOUR)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_broker(args: Namespace) -> Broker:
    options = dict(args.option)
    if args.kafka:
        return KafkaBroker(args.kafka, options)
    return FolderBroker(args.topics, options, args.in_order, args.partitions)


def _resolve_feeds(args: Namespace) -> list[Feed]:
    return [replace(feed, source_tz=args.source_tz) for feed in args.feeds]


def _get_ingest_settings(args: Namespace) -> dict[str, object]:
    return {
        "every": args.every,
        "drain": args.drain,
        "forget_ids_after": args.forget_ids_after,
    }


def _build_lake(args: Namespace) -> Lake:
    return Lake(build_session(), args.lake.rstrip("/"))


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=60)
