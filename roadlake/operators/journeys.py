"""Reconstruct journey timestamps and positions from relative step logs, and detect arrivals.

A plan is a row of `journeys` left-joined to its row of `routes`. No operation here requires
collecting a whole journey in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from roadlake.functions.clock import SECOND, add_duration
from roadlake.functions.columns import all_of, finite_or_null, floor_div
from roadlake.functions.geo import is_valid_position, position
from roadlake.operators.frames import drop_null_rows, salted_lookup
from roadlake.operators.sequences import (
    MergeableAggregate,
    Ordering,
    with_running_aggregates,
    total,
)
from roadlake.sources.scratch import materialize

DEFAULT_PLANNED_STEPS = 100
STEP_ORDERING = Ordering(("journey_id",), ("step_no",), width=10_000)
_TICKS_PER_SALT = 1_000
_AXIS_ABBREVIATIONS = {"latitude": "lat", "longitude": "lon"}


def filter_plans_with_destination(plans: DataFrame) -> DataFrame:
    """Return the plans that have a destination, which excludes patrols."""
    return drop_null_rows(plans, "dest_lat", "dest_lon")


def has_arrived(point: Column | None = None) -> Column:
    """Return whether `point` (default: the row's position) is at or beyond the destination on both axes.

    Direction is relative to the origin. An axis on which origin and destination are equal always passes.
    """

    def has_reached_on_axis(axis: str, suffix: str) -> Column:
        origin = col(f"origin_{suffix}")
        destination = col(f"dest_{suffix}")
        value = col(axis) if point is None else point[axis]
        return (destination == origin) | when(
            destination > origin, value >= destination
        ).otherwise(value <= destination)

    return all_of(
        has_reached_on_axis(axis, suffix)
        for axis, suffix in _AXIS_ABBREVIATIONS.items()
    )


def join_to_ticks(
    ticks: DataFrame, details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ticks to a table with one row per journey, salting by tick id range to avoid skew from long journeys."""
    return salted_lookup(
        ticks, details, ["journey_id"], floor_div("tick_id", _TICKS_PER_SALT), how
    )


def join_valid_ticks_to_plans(
    ticks: DataFrame, plans: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join distinct ticks with valid coordinates to plans that have a destination."""
    distinct_ticks = (
        _filter_valid_positions(ticks)
        .select("tick_id", "journey_id", *_AXIS_ABBREVIATIONS, *extra_columns)
        .distinct()
    )
    return join_to_ticks(distinct_ticks, filter_plans_with_destination(plans))


def get_first_arrivals(ticks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the device, route and first arrival tick (by timestamp, then id) of each journey that arrives."""
    positions = _filter_valid_positions(drop_null_rows(ticks, "timestamp")).select(
        "tick_id", "journey_id", "timestamp", *_AXIS_ABBREVIATIONS
    )
    arrivals = join_to_ticks(positions, filter_plans_with_destination(plans)).filter(
        has_arrived()
    )
    first_arrival = F.min(struct("timestamp", "tick_id"))
    return arrivals.groupBy("journey_id", "device_id", "route_id").agg(
        first_arrival["tick_id"].alias("tick_id"),
        first_arrival["timestamp"].alias("arrived_at"),
    )


def filter_before_arrival(ticks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the distinct, timestamped ticks strictly before their journey's first arrival.

    Later ticks are dropped even if the vehicle turns back. A journey that never arrives keeps them all.

    Ticks are bucketed by journey and id range, which bounds bucket size and deduplicates before the
    shuffle. The table is scanned twice: once for positions to find the arrivals, and once for full rows.
    """
    bucket_keys = ["journey_id", "_lot"]
    order = ("timestamp", "tick_id")
    bucketed = drop_null_rows(ticks, "timestamp").withColumn(
        "_lot", floor_div("tick_id", _TICKS_PER_SALT)
    )
    positions = materialize(
        bucketed.groupBy(bucket_keys).agg(
            collect_set(struct(*order, *_AXIS_ABBREVIATIONS)).alias("fixes")
        )
    )
    with_plans = positions.join(
        positions.select(bucket_keys).join(
            filter_plans_with_destination(plans), "journey_id"
        ),
        bucket_keys,
    )
    bucket_arrival = array_min(
        F.filter("fixes", lambda point: is_valid_position(point) & has_arrived(point))
    ).dropFields(*_AXIS_ABBREVIATIONS)
    arrivals = with_plans.select(*bucket_keys, bucket_arrival.alias("_end"))
    arrivals = arrivals.withColumn(
        "_end", F.min("_end").over(Window.partitionBy("journey_id"))
    )
    tick_buckets = bucketed.groupBy(bucket_keys).agg(
        collect_set(struct(*ticks.columns)).alias("_ticks")
    )
    with_arrivals = tick_buckets.join(arrivals, bucket_keys, "left").select(
        "_end", inline("_ticks")
    )
    return with_arrivals.filter(isnull("_end") | (struct(*order) < col("_end"))).drop(
        "_end"
    )


def _filter_valid_positions(ticks: DataFrame) -> DataFrame:
    return drop_null_rows(ticks, "journey_id").filter(is_valid_position(position()))


def accumulate_time(steps: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute each distinct step's event time as the journey start plus the inclusive running sum of elapsed seconds."""
    distinct_steps = steps.select("journey_id", "step_no", "elapsed_s").distinct()
    running_totals = with_running_aggregates(
        distinct_steps, STEP_ORDERING, {"seconds": total("elapsed_s")}, details=journeys
    )
    return running_totals.select("journey_id", "step_no", "device_id", _clock())


def accumulate_position(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute each distinct step's position by dead reckoning from the route origin.

    Each step advances an equal fraction of the way to the destination, plus its logged displacement,
    so deviations accumulate. Positions are not clamped at the destination.
    """
    distinct_steps = steps.select("journey_id", "step_no", "d_lat", "d_lon").distinct()
    running_totals = with_running_aggregates(
        distinct_steps, STEP_ORDERING, _displacement_aggregates(), details=plans
    )
    return running_totals.select("journey_id", "step_no", *_dead_reckon_position())


def reconstruct_journeys(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Return timestamped positions for journeys with a start time and a route, up to the step before arrival."""
    valid_plans = drop_null_rows(plans, "start_time", "origin_lat")
    running_totals = with_running_aggregates(
        steps.distinct(),
        STEP_ORDERING,
        {"seconds": total("elapsed_s"), **_displacement_aggregates()},
        details=valid_plans,
    )
    positions = drop_null_rows(running_totals, "start_time").select(
        "*", _clock(), *_dead_reckon_position()
    )
    columns = ["journey_id", "step_no", "device_id", "timestamp", *_AXIS_ABBREVIATIONS]
    tracks = materialize(positions.select(*columns, has_arrived().alias("arrived")))
    arrivals = (
        tracks.filter("arrived")
        .groupBy("journey_id")
        .agg(F.min("step_no").alias("arrival_step"))
    )
    with_arrivals = salted_lookup(
        tracks, arrivals, ["journey_id"], floor_div("step_no", STEP_ORDERING.width)
    )
    return with_arrivals.filter(
        "arrival_step IS NULL OR step_no < arrival_step"
    ).select(*columns)


def _clock() -> Column:
    return add_duration("start_time", coalesce("seconds", lit(0)) * SECOND).alias(
        "timestamp"
    )


def _displacement_aggregates() -> dict[str, MergeableAggregate]:
    displacements = {
        f"moved_{suffix}": total(finite_or_null(f"d_{suffix}"))
        for suffix in _AXIS_ABBREVIATIONS.values()
    }
    return {"steps_taken": total(lit(1)), **displacements}


def _dead_reckon_position() -> list[Column]:
    planned_steps = when(col("planned_steps") > 0, col("planned_steps")).otherwise(
        DEFAULT_PLANNED_STEPS
    )
    has_destination = isnotnull("dest_lat") & isnotnull("dest_lon")

    def compute_coordinate(suffix: str) -> Column:
        origin = col(f"origin_{suffix}")
        step_size = when(
            has_destination, (col(f"dest_{suffix}") - origin) / planned_steps
        ).otherwise(0.0)
        return origin + (
            step_size * col("steps_taken") + coalesce(f"moved_{suffix}", lit(0.0))
        )

    return [
        compute_coordinate(suffix).alias(axis)
        for axis, suffix in _AXIS_ABBREVIATIONS.items()
    ]
