"""Join the records that different feeds sent for the same tick."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadlake.feeds import TICK_KEY, Feed
from roadlake.functions.columns import any_of
from roadlake.operators.frames import drop_null_rows, union_by_name

# A tick is a hot key if the sample has at least this many of its rows. The list of hot ticks is broadcast.
_SAMPLES_PER_SALT = 10
_MAX_HOT_TICKS = 10_000
_MAX_SALT_BUCKETS = 1_024


def correlate(
    records_by_feed: Mapping[Feed, DataFrame],
    how: str = "inner",
    distinct: bool = False,
    rows_per_part: int = 2_000,
    stream_parts: int = 1,
) -> DataFrame:
    """Join the feeds on device and timestamp, renaming the other columns to `<feed>_<column>`.

    With `how="left"`, every record of the first feed is kept, even if its join key is null. With
    `distinct`, exact duplicates are removed. Streams must have a watermark on `timestamp`.

    Each feed is shuffled once by tick key. The key includes the timestamp, so a busy device causes
    no skew. In batch mode, ticks with more than about `rows_per_part` rows in one feed (e.g. after
    a mass clock reset) are detected by sampling and salted. Streams cannot be sampled in advance:
    `stream_parts` salts every tick of the first feed into that many buckets, at the cost of
    replicating the other feeds to each bucket.
    """
    feed_dfs = [_prefix_columns(df, feed.name) for feed, df in records_by_feed.items()]
    keyed_dfs, results = [drop_null_rows(df, *TICK_KEY) for df in feed_dfs], []

    def maybe_deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if distinct else df

    hot_ticks = (
        None
        if feed_dfs[0].isStreaming
        else _find_hot_ticks(keyed_dfs, rows_per_part, distinct)
    )
    if hot_ticks is not None:
        results.append(
            _salted_join(
                [
                    maybe_deduplicate(df.join(hot_ticks, list(TICK_KEY)))
                    for df in keyed_dfs
                ],
                how,
            )
        )
        keyed_dfs = [
            df.join(hot_ticks, list(TICK_KEY), "left_anti") for df in keyed_dfs
        ]
    if feed_dfs[0].isStreaming and stream_parts > 1:
        salt_columns = {"_split": lit(0), "_parts": lit(stream_parts)}
        results.append(
            _salted_join(
                [maybe_deduplicate(df).withColumns(salt_columns) for df in keyed_dfs],
                how,
            )
        )
    else:
        results.append(
            _join_feeds(
                (
                    [df.repartition(*TICK_KEY).distinct() for df in keyed_dfs]
                    if distinct
                    else keyed_dfs
                ),
                TICK_KEY,
                how,
            )
        )
    if how == "left":
        # Null keys bypass the join: they never match and would all be shuffled to one task.
        results.append(
            maybe_deduplicate(
                feed_dfs[0].filter(any_of(isnull(name) for name in TICK_KEY))
            )
        )
    return union_by_name(results).select(
        *dict.fromkeys(name for df in feed_dfs for name in df.columns)
    )


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        *TICK_KEY,
        *(
            col(name).alias(f"{prefix}_{name}")
            for name in df.columns
            if name not in TICK_KEY
        ),
    )


def _join_feeds(
    feed_dfs: Sequence[DataFrame], join_keys: Sequence[str], how: str
) -> DataFrame:
    return reduce(lambda left, right: left.join(right, list(join_keys), how), feed_dfs)


def _find_hot_ticks(
    feed_dfs: Sequence[DataFrame], rows_per_part: int, distinct: bool
) -> DataFrame | None:
    """Return the most skewed ticks, if any, with the index of the feed to salt (`_split`) and the bucket count (`_parts`)."""
    tagged = union_by_name(
        df.selectExpr(*TICK_KEY, f"{i} AS feed", "xxhash64(*) AS content")
        for i, df in enumerate(feed_dfs)
    )
    sample = tagged.sample(min(_SAMPLES_PER_SALT / rows_per_part, 1.0), seed=0).groupBy(
        *TICK_KEY, "feed"
    )
    if sample.count().filter(col("count") >= _SAMPLES_PER_SALT).isEmpty():
        return None
    join_row_count = count_distinct("content") if distinct else count("*")
    counts = sample.agg(count("*").alias("rows"), join_row_count.alias("joining"))
    num_buckets = least(
        ceil(F.max("joining") / _SAMPLES_PER_SALT), lit(_MAX_SALT_BUCKETS)
    )
    tick_stats = counts.groupBy(*TICK_KEY).agg(
        F.max("rows").alias("rows"),
        max_by("feed", "joining").alias("_split"),
        num_buckets.alias("_parts"),
    )
    hot_ticks = (
        tick_stats.filter(col("rows") >= _SAMPLES_PER_SALT)
        .orderBy(desc("rows"))
        .limit(_MAX_HOT_TICKS)
    )
    return broadcast(
        tagged.sparkSession.createDataFrame(hot_ticks.drop("rows").toArrow())
    )


def _salted_join(feed_dfs: Sequence[DataFrame], how: str) -> DataFrame:
    """Join on tick key and salt, hashing each row of the `_split` feed to one bucket and replicating other feeds to all."""
    salted_dfs = []
    for feed_index, df in enumerate(feed_dfs):
        is_split = col("_split") == feed_index
        num_buckets = col("_parts")
        salts = when(is_split, array(pmod(xxhash64("*"), num_buckets))).otherwise(
            sequence(lit(0), num_buckets - 1)
        )
        salted = df.select(
            "*",
            is_split.alias(f"_is_split_{feed_index}"),
            explode(salts).alias("_part"),
        )
        salted_dfs.append(salted.drop("_split", "_parts"))
    # Without the filter, a left join would also return replicas from buckets with no row of the split feed.
    return _join_feeds(salted_dfs, [*TICK_KEY, "_part"], how).filter(
        any_of(col(f"_is_split_{i}") for i in range(len(feed_dfs)))
    )
