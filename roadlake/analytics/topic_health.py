"""Topic health reports: message volume, missing data, late records and malformed payloads.

Every function takes messages in the schema returned by a `Broker`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    map_entries,
    octet_length,
    sha2,
    struct,
    transform_values,
    unhex,
    when,
)

from roadlake.feeds import EVENT_TIME, HEADER_FIELDS, ID, TEXT_TYPE, Feed
from roadlake.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    time_bucket_start,
)
from roadlake.functions.columns import any_of, map_lookup
from roadlake.functions.payloads import (
    is_object,
    json_type,
    parse_entries,
    payload_text,
)
from roadlake.operators.decoding import decode, parse_json_objects
from roadlake.operators.frames import drop_null_rows, union_by_name
from roadlake.operators.lag import OFFSET_ORDERING, with_lag
from roadlake.operators.percentiles import FREQUENCY, compute_percentiles
from roadlake.operators.sequences import with_previous
from roadlake.session import use_default_settings
from roadlake.sources.scratch import materialize
from roadlake.sources.topics import TOPIC_PARTITION_COLUMNS


def partition_stats(messages_df: DataFrame) -> DataFrame:
    """Compute the message count, offset range, payload bytes and broker time range per topic partition."""
    return messages_df.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        coalesce(F.sum(octet_length("msg_value")), lit(0)).alias("value_bytes"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    )


def offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    lag_columns = ["msg_offset", "broker_time"]
    pairs_df = with_previous(
        messages_df.select(*TOPIC_PARTITION_COLUMNS, *lag_columns),
        OFFSET_ORDERING,
        lag_columns,
    )
    return pairs_df.filter("msg_offset - previous.msg_offset > 1").selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "previous.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - previous.msg_offset - 1 AS missing_offsets",
        "previous.broker_time AS time_before",
        "broker_time AS time_after",
    )


def redeliveries(messages_df: DataFrame) -> DataFrame:
    """Return one row per topic and key that was sent more than once, with its distinct payload count.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    versions_df = (
        messages_df.filter(octet_length("msg_key") > 0)
        .groupBy("topic", "msg_key", unhex(sha2("msg_value", 256)))
        .agg(
            count("*").alias("copies"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    key_counts_df = versions_df.groupBy("topic", "msg_key").agg(
        make_valid_utf8(col("msg_key").cast("string")).alias("record_id"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    return key_counts_df.filter("copies > 1").drop("msg_key")


def delay_profile(messages_df: DataFrame, max_delay: int = 2 * MINUTE) -> DataFrame:
    """Compute exact percentiles of event-to-broker latency, in microseconds, per topic and arrival hour."""
    delays_df = _decode_event_times(messages_df, "topic", "broker_time").select(
        "topic",
        time_bucket_start("broker_time", HOUR).alias("hour_start"),
        elapsed_micros("timestamp", "broker_time").alias("delay"),
    )
    late_count = when(col("delay") > max_delay, col(FREQUENCY)).otherwise(0)
    aggregations = [
        F.sum(FREQUENCY).alias("records"),
        F.sum(late_count).alias("late_records"),
    ]
    percentiles = {"p50_us": 50, "p95_us": 95, "max_us": 100}
    profile_df = compute_percentiles(
        delays_df, ["topic", "hour_start"], "delay", percentiles, aggregations
    )
    return profile_df.select(
        "topic", "hour_start", "records", "late_records", *percentiles
    )


def lateness_by_delay(
    messages_df: DataFrame, delays_s: Sequence[int] = (30, 120, 600, 3600, 86400)
) -> DataFrame:
    """Count, per topic, the records whose event-time lag within their partition exceeds each candidate delay."""
    lags_df = with_lag(
        materialize(
            _decode_event_times(messages_df, *TOPIC_PARTITION_COLUMNS, "msg_offset")
        )
    )
    late_counts = [
        struct(
            lit(delay).alias("delay_s"),
            count_if(col("lag") > delay * SECOND).alias("late_records"),
        )
        for delay in delays_s
    ]
    topics_df = lags_df.groupBy("topic").agg(
        count("*").alias("records"), array(*late_counts).alias("choices")
    )
    return topics_df.select("topic", "records", inline("choices")).selectExpr(
        "topic",
        "delay_s",
        "records",
        "late_records",
        "late_records / records AS late_share",
    )


def malformed_message_counts(messages_df: DataFrame) -> DataFrame:
    """Count each sender's messages that are not JSON objects and those missing an id, device id or timestamp."""
    parsed_df = parse_json_objects(
        messages_df, {field.name: TEXT_TYPE for field in HEADER_FIELDS}
    )
    is_malformed = any_of(isnull(f"record.{field.name}") for field in HEADER_FIELDS)
    total_count = count("*")
    malformed_count = count_if(is_malformed)
    unparseable_count = count_if(isnull("record"))
    return parsed_df.groupBy("sender").agg(
        total_count.alias("messages"),
        unparseable_count.alias("unreadable"),
        (malformed_count - unparseable_count).alias("incomplete"),
        (malformed_count / total_count).alias("fault_share"),
        F.max(when(is_malformed, col("broker_time"))).alias("last_fault_time"),
    )


def schema_drift(messages_df: DataFrame, tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the message count and lake column type for each topic, top-level key and JSON type.

    A null `stored_type` means the feed's table has no column for the field. Only the tables'
    schemas are read. Messages are pre-aggregated by payload schema, since most share the same one.
    """
    text, entries = col("text"), col("entries")
    payloads_df = messages_df.select(
        "topic", "broker_time", payload_text().alias("text")
    )
    values = when(is_object(text), parse_entries(text, "variant"))
    json_types = transform_values(
        values, lambda key, value: json_type(value, parse_entries(text, "string")[key])
    )
    counts_df = payloads_df.groupBy(
        "topic", map_entries(json_types).alias("entries")
    ).agg(
        count("*").alias("messages"),
        F.min("broker_time").alias("first"),
        F.max("broker_time").alias("last"),
    )
    with use_default_settings(
        messages_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        schemas_df = materialize(counts_df)
    unique_entries = F.filter(
        entries, lambda entry, i: array_position(entries["key"], entry["key"]) == i + 1
    )
    fields_df = schemas_df.select(
        "*", inline(unique_entries).alias("field", "json_type")
    )
    field_stats_df = fields_df.groupBy("topic", "field", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    stored_types = {
        f"{feed.topic} {name}": dtype
        for feed, df in tables.items()
        for name, dtype in df.dtypes
    }
    return field_stats_df.withColumn(
        "stored_type", map_lookup(stored_types, concat_ws(" ", "topic", "field"))
    )


def reconcile(messages_df: DataFrame, tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compare topic and lake counts for each record id in a feed's topic, flagging missing and duplicate rows.

    Both sides are counted in a single aggregation to avoid a join.
    """
    feed_by_topic = {feed.topic: feed.name for feed in tables}
    subscribed_df = messages_df.filter(col("topic").isin(*feed_by_topic))
    topic_df = decode(
        subscribed_df,
        [ID],
        keep=[
            map_lookup(feed_by_topic, "topic").alias("feed"),
            lit(True).alias("in_topic"),
        ],
    )
    lake_dfs = [
        df.select(lit(feed.name).alias("feed"), "id") for feed, df in tables.items()
    ]
    topic_copies = count("in_topic")
    lake_copies = count("*") - count("in_topic")
    state = (
        when(lake_copies == 0, "missing")
        .when(lake_copies == 1, "landed")
        .otherwise("repeated")
    )
    counts_df = (
        drop_null_rows(union_by_name([topic_df, *lake_dfs]), "id")
        .groupBy("feed", "id")
        .agg(
            topic_copies.alias("topic_copies"),
            lake_copies.alias("lake_copies"),
            state.alias("state"),
        )
    )
    return counts_df.filter("topic_copies > 0")


def _decode_event_times(messages_df: DataFrame, *keep_columns: str) -> DataFrame:
    return drop_null_rows(decode(messages_df, [EVENT_TIME], keep_columns), "timestamp")
