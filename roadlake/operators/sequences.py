"""Skew-resistant window operations that stay parallel when one key holds most of the rows.

A plain `Window.partitionBy(key)` sorts all rows of a key in one task, and one factory id, journey
or topic partition can be a third of a table. This module splits each key's sequence into slices.
Rows are only sorted within their slice, and state is carried across slice boundaries by one or two
summary rows per slice. The results are identical to those of the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from roadlake.functions.clock import MINUTE, elapsed_micros, time_bucket
from roadlake.functions.columns import ColumnLike, to_column, floor_div
from roadlake.operators.frames import drop_null_rows

SLICE_COLUMN = "_slice"
SLICE_ROWS_CONF = "spark.roadlake.sliceRows"
_DEFAULT_SLICE_ROWS = 10_000
_BOUNDARY_BITS = 9
_MAX_BOUNDARIES = 200_000

PairFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Ordering:
    """Defines one sequence per value of `keys`, sorted ascending by `order`. None of these columns may be null.

    Attributes:
        keys: The partition columns that identify a sequence.
        order: The sort columns. The first is a timestamp, or an integer with few ties within a sequence.
        width: The range of the first sort column covered by one slice, in microseconds for a timestamp.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    width: int = 10 * MINUTE

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, an id that is non-decreasing within a sequence. No slice spans more than `width`.

        This bounds the slice size for integers, but a time bucket can hold any number of rows. Bucket
        sizes are therefore estimated by sampling, and oversized buckets are split at the sampled rows into
        slices of about `spark.roadlake.sliceRows` rows, up to the boundary limits. Ties share a slice.
        """
        # A join on the slices would infer this null filter for only one side. Applying it explicitly
        # keeps both plans identical, so Spark can reuse the shuffle exchange.
        return drop_null_rows(self._with_slice(df), *self.keys, SLICE_COLUMN)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        sort_column = self.order[0]
        if df.schema[sort_column].dataType != TimestampType():
            return df.withColumn(SLICE_COLUMN, floor_div(sort_column, self.width))
        bucketed = df.withColumn(
            SLICE_COLUMN, time_bucket(sort_column, self.width) * (1 << _BOUNDARY_BITS)
        )
        boundaries = self._cuts(bucketed)
        if boundaries is None:
            return bucketed

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(
                get("_cuts", index + step - 1) <= struct(*self.order), index + step
            ).otherwise(index)

        boundary_index = F.aggregate(
            lit([1 << bit for bit in reversed(range(_BOUNDARY_BITS))]),
            lit(0),
            binary_search_step,
        )
        slice_offset = when(isnull("_cuts"), 0).otherwise(boundary_index)
        with_boundaries = bucketed.join(
            broadcast(boundaries), [*self.keys, SLICE_COLUMN], "left"
        )
        return with_boundaries.select(
            *df.columns, (col(SLICE_COLUMN) + slice_offset).alias(SLICE_COLUMN)
        )

    def _cuts(self, bucketed: DataFrame) -> DataFrame | None:
        """Return sorted boundaries (`_cuts`) per oversized bucket, if any, capped at `_MAX_BOUNDARIES` in total."""
        spark = bucketed.sparkSession
        bucket_keys = [*self.keys, SLICE_COLUMN]
        row_hash = xxhash64(*self.keys, *self.order)
        sample = bucketed.filter(
            row_hash % int(spark.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS)))
            == 0
        )
        candidates = sample.select(
            *bucket_keys, struct(*self.order).alias("_cut"), row_hash.alias("_draw")
        ).distinct()
        window = Window.partitionBy(bucket_keys).orderBy("_draw")
        ranked = candidates.withColumn("_rank", row_number().over(window)).filter(
            col("_rank") < 1 << _BOUNDARY_BITS
        )
        # Skip the first sampled row, since even a small bucket can have one by chance.
        boundaries = (
            ranked.filter("_rank > 1")
            .orderBy("_draw")
            .limit(_MAX_BOUNDARIES)
            .select(*bucket_keys, "_cut")
            .toArrow()
        )
        if not boundaries.num_rows:
            return None
        return (
            spark.createDataFrame(boundaries)
            .groupBy(bucket_keys)
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )

    @property
    def within_slice(self) -> WindowSpec:
        """The ordered window over the rows of one slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged. Nulls are ignored.

    Build one with `total`, `min_aggregate` or `max_aggregate`.
    """

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    merge: PairFunction


def total(value: ColumnLike) -> MergeableAggregate:
    """Return a mergeable sum of `value`."""
    return MergeableAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_aggregate(value: ColumnLike) -> MergeableAggregate:
    """Return a mergeable minimum of `value`."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: ColumnLike) -> MergeableAggregate:
    """Return a mergeable maximum of `value`."""
    return MergeableAggregate(value, F.max, greatest)


def within_max_gap(max_gap: int) -> PairFunction:
    """Return a predicate that checks whether consecutive rows' `timestamp` values are at most `max_gap` apart."""
    return (
        lambda previous, current: elapsed_micros(
            previous["timestamp"], current["timestamp"]
        )
        <= max_gap
    )


def with_previous(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], depth: int = 1
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row, null at the start of a sequence.

    A `depth` above 1 also adds `previous_2` and so on.
    """
    names = ["previous", *(f"previous_{offset}" for offset in range(2, depth + 1))]
    return _with_neighbours(df, ordering, columns, names, lag, lead)


def with_following(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add `following`, a struct of `columns` from the next row, null at the end of a sequence."""
    return _with_neighbours(df, ordering, columns, ["following"], lead, lag)


def _with_neighbours(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    names: Sequence[str],
    shift: Callable[[str, int], Column],
    reverse_shift: Callable[[str, int], Column],
) -> DataFrame:
    """Add lag or lead columns within each slice, using a per-key window only for rows at slice boundaries."""

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: shift("_item", offset).over(window)
            for offset, name in enumerate(names, start=1)
        }

    slice_window = ordering.within_slice
    depth = len(names)
    flags = {
        "_asks": shift(SLICE_COLUMN, depth).over(slice_window).isNull(),
        "_gives": reverse_shift(SLICE_COLUMN, depth).over(slice_window).isNull(),
    }
    flagged = (
        ordering.sliced(df)
        .withColumn("_item", struct(*columns))
        .withColumns({**neighbour_columns(slice_window), **flags})
    )
    key_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)
    boundary_rows = (
        flagged.filter("_asks OR _gives")
        .withColumns(neighbour_columns(key_window))
        .filter("_asks")
    )
    return (
        flagged.filter("NOT _asks")
        .unionByName(boundary_rows)
        .select(*df.columns, *names)
    )


def with_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    so_far: Mapping[str, MergeableAggregate],
    from_here: Mapping[str, MergeableAggregate] | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates, each including the current row and its ties.

    Aggregates in `so_far` start at the beginning of the sequence and those in `from_here` run to its
    end. `details`, a table with at most one row per key, is also left-joined. It is joined to the
    slice summaries rather than the rows, so a hot key cannot skew that join.
    """
    key_window = Window.partitionBy(*ordering.keys)
    slice_window = Window.partitionBy(*ordering.keys, SLICE_COLUMN)
    descending = [desc(name) for name in ordering.order]
    aggregates = {**so_far, **(from_here or {})}
    carry_columns, results = [], {}
    for name, agg in aggregates.items():
        forward = name in so_far
        prior_slices = key_window.orderBy(
            asc(SLICE_COLUMN) if forward else desc(SLICE_COLUMN)
        ).rowsBetween(Window.unboundedPreceding, -1)
        carry_columns.append(
            agg.aggregate(name).over(prior_slices).alias(f"_carry_{name}")
        )
        slice_result = agg.aggregate(agg.value).over(
            slice_window.orderBy(*(ordering.order if forward else descending))
        )
        results[name] = agg.merge(col(f"_carry_{name}"), slice_result)

    sliced = ordering.sliced(df)
    slice_keys = [*ordering.keys, SLICE_COLUMN]
    summaries = sliced.groupBy(slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover = summaries.select(*slice_keys, *carry_columns)
    if details is not None:
        carryover = carryover.join(details, list(ordering.keys), "left")
    return (
        sliced.join(carryover, slice_keys)
        .withColumns(results)
        .drop(SLICE_COLUMN, *(f"_carry_{name}" for name in aggregates))
    )


def aggregate_runs(
    df: DataFrame,
    ordering: Ordering,
    same_run: PairFunction,
    columns: Sequence[str] = (),
    aggregates: Mapping[str, MergeableAggregate] | None = None,
    along: Mapping[str, PairFunction] | None = None,
) -> DataFrame:
    """Return one row per maximal run of rows whose consecutive pairs satisfy `same_run` (gaps and islands).

    `same_run` receives the previous and current rows as structs of the sort columns and `columns`.
    Each result row has the keys, `first` and `last` (structs of the same shape), `length`, each of
    `aggregates`, and the sum of each function in `along` over the run's consecutive pairs.
    """
    aggregates = {"length": total(lit(1)), **(aggregates or {})}
    along = along or {}
    row_struct = struct(*ordering.order, *columns)
    projected = ordering.sliced(df).select(
        *ordering.keys,
        SLICE_COLUMN,
        *(
            col(name).alias(f"_order_{index}")
            for index, name in enumerate(ordering.order)
        ),
        row_struct.alias("_item"),
        *(to_column(agg.value).alias(name) for name, agg in aggregates.items()),
    )

    # Aggregate rows into partial runs within each slice.
    sort_columns = [f"_order_{index}" for index in range(len(ordering.order))]
    slice_window = Window.partitionBy(*ordering.keys, SLICE_COLUMN).orderBy(
        *sort_columns
    )
    previous, current = col("_before"), col("_item")
    ends_slice = lead(SLICE_COLUMN).over(slice_window).isNull()
    lagged = projected.withColumns(
        {"_before": lag(current).over(slice_window), "_ends_slice": ends_slice}
    )
    partial_runs = (
        _with_run_number(
            lagged,
            slice_window,
            previous.isNotNull() & same_run(previous, current),
            "_piece",
        )
        .groupBy(*ordering.keys, SLICE_COLUMN, "_piece")
        .agg(
            F.min(current).alias("first"),
            F.max(current).alias("last"),
            F.max("_ends_slice").alias("_ends_slice"),
            *(agg.aggregate(name).alias(name) for name, agg in aggregates.items()),
            *(
                F.sum(_zero_at_run_start(pair_fn(previous, current))).alias(name)
                for name, pair_fn in along.items()
            ),
        )
    )

    # Only a slice's first and last partial runs can merge across slices. The rest stay partitioned by slice.
    starts_slice = col("_piece") == 1
    merge_window = Window.partitionBy(*ordering.keys, "_lane").orderBy(
        SLICE_COLUMN, "_piece"
    )
    keyed_runs = partial_runs.withColumn(
        "_lane", when(~starts_slice & ~col("_ends_slice"), col(SLICE_COLUMN))
    )
    lagged = keyed_runs.withColumn("_before", lag("last").over(merge_window))
    current = col("first")
    return (
        _with_run_number(
            lagged,
            merge_window,
            starts_slice & previous.isNotNull() & same_run(previous, current),
            "_run",
        )
        .groupBy(*ordering.keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(agg.aggregate(name).alias(name) for name, agg in aggregates.items()),
            *(
                F.sum(col(name) + _zero_at_run_start(pair_fn(previous, current))).alias(
                    name
                )
                for name, pair_fn in along.items()
            ),
        )
        .drop("_lane", "_run")
    )


def _with_run_number(
    df: DataFrame, window: WindowSpec, continues_run: Column, name: str
) -> DataFrame:
    """Add a 1-based run number that increments wherever `continues_run` is false or null."""
    run_number = count_if(~col("_joined")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("_joined", coalesce(continues_run, lit(False))).withColumn(
        name, run_number
    )


def _zero_at_run_start(value: Column) -> Column:
    return when(col("_joined"), value).otherwise(0)
