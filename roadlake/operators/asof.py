"""As-of joins that match each row to the closest observation in time without generating candidate pairs.

Rows and observations are unioned into one time-ordered sequence per key, and observations are
forward-filled. The cost is a sort, regardless of how many observations fall within the tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, least, lit, struct, when

from roadlake.functions.clock import elapsed_micros
from roadlake.operators.frames import last_per_key, union_by_name
from roadlake.operators.sequences import (
    Ordering,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
)


def join_latest(
    rows: DataFrame, observations: DataFrame, keys: Sequence[str], max_age: int
) -> DataFrame:
    """Add `match`: the latest observation with the same key at or before each row, at most `max_age` old.

    Both sides need non-null `keys` and `timestamp`. `match` is a struct of the observation's timestamp
    and value columns, or null if unmatched. Timestamp ties are broken by taking the greatest struct.
    """
    filled = _carry(
        rows,
        last_per_key(observations, [*keys, "timestamp"], []),
        keys,
        look_ahead=False,
    )
    age = elapsed_micros("_before.timestamp", "timestamp")
    return filled.select(
        *rows.columns, when(age <= max_age, col("_before")).alias("match")
    )


def join_nearest(
    rows: DataFrame, observations: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add `match`: the nearest observation within `tolerance` in either direction, preferring the earlier on a tie.

    Like `join_latest`, but observations must be unique per key and timestamp.
    """
    filled = _carry(rows, observations, keys, look_ahead=True)
    gap_before = elapsed_micros("_before.timestamp", "timestamp")
    gap_after = elapsed_micros("timestamp", "_after.timestamp")
    match = when(gap_before <= least(gap_after, lit(tolerance)), col("_before")).when(
        gap_after <= tolerance, col("_after")
    )
    return filled.select(*rows.columns, match.alias("match"))


def _carry(
    rows: DataFrame, observations: DataFrame, keys: Sequence[str], look_ahead: bool
) -> DataFrame:
    value_columns = [
        name for name in observations.columns if name not in (*keys, "timestamp")
    ]
    combined = union_by_name(
        [
            rows,
            observations.select(
                *keys, "timestamp", struct("timestamp", *value_columns).alias("_seen")
            ),
        ]
    )
    look_ahead_aggs = {"_after": min_aggregate("_seen")} if look_ahead else None
    filled = with_running_aggregates(
        combined,
        Ordering(tuple(keys), ("timestamp",)),
        {"_before": max_aggregate("_seen")},
        look_ahead_aggs,
    )
    return filled.filter(isnull("_seen"))
