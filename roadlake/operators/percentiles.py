"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from roadlake.operators.frames import drop_null_rows
from roadlake.operators.sequences import Ordering, with_running_aggregates, total

FREQUENCY = "frequency"
_BUCKETS_PER_LOG_UNIT = 16


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles (rank ceil(percent / 100 * n)) per group, one column per name in `percentiles`.

    Spark's built-in exact percentile holds a whole group in one task's memory. This instead counts equal
    values first and ranks them in log-scale buckets about 6% wide, so a skewed group spans many tasks.
    `extra_aggs` are evaluated over the group's distinct values, with their counts in the `FREQUENCY` column.
    """
    counts = (
        drop_null_rows(df, *keys, value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias(FREQUENCY))
    )
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    ordering = Ordering(tuple(keys), ("_band", value_col), width=1)
    bucketed = counts.withColumn("_band", bucket)
    ranked = with_running_aggregates(
        bucketed,
        ordering,
        so_far={"_rank": total(FREQUENCY)},
        from_here={"_rest": total(FREQUENCY)},
    )
    rank = col("_rank")
    group_size = rank + col("_rest") - col(FREQUENCY)
    rank_conditions = {
        name: rank * 100 >= group_size * percent
        for name, percent in percentiles.items()
    }
    percentile_aggs = [
        F.min(when(condition, col(value_col))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return ranked.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)
