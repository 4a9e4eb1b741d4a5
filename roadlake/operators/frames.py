"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

from roadlake.functions.columns import ColumnLike, all_of

_BROADCAST_THRESHOLD_BYTES = 8 << 20


def flatten(
    rows: DataFrame, struct_col: ColumnLike, keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Expand a struct into top-level columns, preceded by the `keep` columns.

    The struct is evaluated once per row. With a plain `select`, the optimizer would inline its
    expression, often a JSON parse, into every downstream filter on one of its fields.
    """
    return rows.select(*keep, inline(array(struct_col)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame, wanted: bool = True) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, unless it is already cached or `wanted` is false."""
    owns_cache = wanted and not rows.is_cached
    try:
        yield rows.persist() if owns_cache else rows
    finally:
        if owns_cache:
            rows.unpersist()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate total input size from plan statistics, without running a job. Unknown sizes are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(table_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table whose files total at most 8 MiB; larger tables are left to shuffle."""
    return (
        broadcast(table_df)
        if estimate_input_bytes(table_df) <= _BROADCAST_THRESHOLD_BYTES
        else table_df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return rows.filter(all_of(col(name).isNotNull() for name in columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order` with nulls first. The remaining columns break ties."""
    return _select_per_key(F.min, rows, keys, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order` with nulls first. The remaining columns break ties."""
    return _select_per_key(F.max, rows, keys, order)


def _select_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Select one row per key. Unlike window ranking, aggregation reduces hot keys before the shuffle."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected = rows.groupBy(*keys).agg(
        agg_fn(struct(*order, *other_columns)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)


def salted_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_expr: Column,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key, using a salted join.

    `salt_expr` must be a deterministic function of the fact row, such as its time bucket. Each lookup
    row is replicated only to the salts that occur for its key, so typical keys get a few replicas, hot
    keys get as many as needed, and neither side has to fit in memory. `how` must be left or inner.
    """
    salted = fact_df.withColumn("_salt", xxhash64(salt_expr))
    replicated_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_expr: Column,
) -> DataFrame:
    """Left join to a stored table, broadcasting it if its files total at most 8 MiB and using `salted_lookup` otherwise."""
    if estimate_input_bytes(lookup_df) <= _BROADCAST_THRESHOLD_BYTES:
        return fact_df.join(broadcast(lookup_df), list(join_keys), "left")
    return salted_lookup(fact_df, lookup_df, join_keys, salt_expr)
