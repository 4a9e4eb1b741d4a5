"""An exact one-dimensional Kalman filter that runs in parallel within a single long series.

Filter steps compose associatively (Särkkä and García-Fernández, "Temporal Parallelization
of Bayesian Smoothers", 2021). Each slice of a series is independently reduced to one step, a prefix
scan combines those steps per key, and each row's estimate is then computed from its slice's prior.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lit, max_by, when

from roadlake.functions.clock import SECOND, elapsed_micros
from roadlake.operators.sequences import SLICE_COLUMN, Ordering
from roadlake.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A step holds a state transition and the likelihood of its measurements given the previous state.
_STEP_COLUMNS = ("_carry", "_mean", "_variance", "_evidence", "_precision")

Number = TypeVar("Number", np.ndarray, Column)


def kalman_filter(
    df: DataFrame,
    key_col: str,
    value_col: str,
    measurement_variance: float,
    process_variance_per_second: float,
    max_gap: int,
) -> DataFrame:
    """Add `estimate` and its `variance` to a series with one measurement per `key_col` and `timestamp`.

    The state is modeled as a random walk with `process_variance_per_second`, observed in `value_col`
    with `measurement_variance`. The filter resets after a gap of more than `max_gap` microseconds.
    """
    step_terms = [col(name) for name in _STEP_COLUMNS]

    def compute_process_noise(start: Column, end: str) -> Column:
        return elapsed_micros(start, end) / SECOND * process_variance_per_second

    # A slice is too short to contain a reset. Process noise for its first row is applied later, at the slice boundary.
    ordering = Ordering((key_col,), ("timestamp",), max_gap)
    prev_timestamp = lag("timestamp").over(ordering.within_slice)
    process_noise = coalesce(
        compute_process_noise(prev_timestamp, "timestamp"), lit(0.0)
    )
    sliced = ordering.sliced(df).withColumns(
        {"_opens": prev_timestamp.isNull(), "_drift": process_noise}
    )
    update_step = (
        lit(1.0),
        lit(0.0),
        lit(0.0),
        col(value_col) / measurement_variance,
        lit(1 / measurement_variance),
    )
    steps = sliced.withColumns(
        dict(
            zip(
                _STEP_COLUMNS, _compose_steps(_predict_step(col("_drift")), update_step)
            )
        )
    )
    local_scan = materialize(
        _prefix_scan(steps.drop("_drift"), [key_col, SLICE_COLUMN, "timestamp"])
    )

    slice_totals = local_scan.groupBy(key_col, SLICE_COLUMN).agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        *(max_by(name, "timestamp").alias(name) for name in _STEP_COLUMNS),
    )
    key_window = Window.partitionBy(key_col).orderBy(SLICE_COLUMN)
    prev_end = lag("end").over(key_window)
    is_reset = coalesce(elapsed_micros(prev_end, "start") > max_gap, lit(True))
    boundaries = slice_totals.withColumns(
        {
            "_opens": is_reset,
            "_drift": when(~is_reset, compute_process_noise(prev_end, "start")),
        }
    )
    continuation_step = _compose_steps(_predict_step(col("_drift")), step_terms)
    slice_steps = boundaries.withColumns(
        dict(
            zip(
                _STEP_COLUMNS,
                _choose_step(
                    col("_opens"), _apply_diffuse_prior(step_terms), continuation_step
                ),
            )
        )
    )
    global_scan = _prefix_scan(slice_steps, [key_col, SLICE_COLUMN])

    prior_variance = lag("_variance").over(key_window) + col("_drift")
    priors = global_scan.select(
        key_col,
        SLICE_COLUMN,
        lag("_mean").over(key_window).alias("_x"),
        prior_variance.alias("_p"),
    )
    posterior = _choose_step(
        isnull("_p"),
        _apply_diffuse_prior(step_terms),
        _compose_steps(_constant_step(col("_x"), col("_p")), step_terms),
    )
    with_priors = local_scan.join(priors, [key_col, SLICE_COLUMN])
    return with_priors.select(
        *df.columns, posterior[1].alias("estimate"), posterior[2].alias("variance")
    )


def _compose_steps(
    first: Sequence[Number], second: Sequence[Number]
) -> tuple[Number, ...]:
    """Return the single step equivalent to applying `first` and then `second`."""
    transition_1, mean_1, variance_1, information_1, precision_1 = first
    transition_2, mean_2, variance_2, information_2, precision_2 = second
    scale = 1 / (1 + variance_1 * precision_2)
    return (
        transition_2 * scale * transition_1,
        transition_2 * scale * (mean_1 + variance_1 * information_2) + mean_2,
        transition_2 * scale * transition_2 * variance_1 + variance_2,
        transition_1 * scale * (information_2 - precision_2 * mean_1) + information_1,
        transition_1 * scale * transition_1 * precision_2 + precision_1,
    )


def _predict_step(process_noise: Column) -> tuple[Column, ...]:
    """Return a prediction step, which adds process noise without a measurement update."""
    return lit(1.0), lit(0.0), process_noise, lit(0.0), lit(0.0)


def _constant_step(mean: Column, variance: Column) -> tuple[Column, ...]:
    """Return a step that yields the given state regardless of the previous state."""
    return lit(0.0), mean, variance, lit(0.0), lit(0.0)


def _apply_diffuse_prior(step: Sequence[Column]) -> tuple[Column, ...]:
    """Apply `step` to a diffuse (uninformative) prior and return the posterior as a constant step."""
    transition, mean, variance, information, precision = step
    return _constant_step(
        transition * information / precision + mean,
        transition * transition / precision + variance,
    )


def _choose_step(
    condition: Column, if_true: Sequence[Column], if_false: Sequence[Column]
) -> list[Column]:
    return [when(condition, a).otherwise(b) for a, b in zip(if_true, if_false)]


def _prefix_scan(steps: DataFrame, order: Sequence[str]) -> DataFrame:
    """Compose steps with a segmented prefix scan, starting a new segment wherever `_opens` is true.

    The input must come directly from a window operation that placed each segment in a single partition.
    """
    return (
        steps.sortWithinPartitions(*order)
        .mapInArrow(_prefix_scan_batches, steps.schema.toNullable())
        .drop("_opens")
    )


def _prefix_scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a Hillis-Steele prefix scan on each Arrow batch, carrying only its last step into the next batch."""
    last_step = None
    for batch in batches:
        steps = np.array([batch[name].to_numpy() for name in _STEP_COLUMNS])
        is_segment_start = batch["_opens"].to_numpy(zero_copy_only=False)
        if not is_segment_start[0]:
            steps[:, 0] = _compose_steps(last_step, steps[:, 0])
        indices = np.arange(len(is_segment_start))
        segment_offsets = indices - np.maximum.accumulate(
            np.where(is_segment_start, indices, 0)
        )
        stride = 1
        while (active_indices := indices[segment_offsets >= stride]).size:
            steps[:, active_indices] = _compose_steps(
                steps[:, active_indices - stride], steps[:, active_indices]
            )
            stride *= 2
        last_step = steps[:, -1]
        scanned = dict(zip(_STEP_COLUMNS, steps))
        yield pa.record_batch(
            {name: scanned.get(name, batch[name]) for name in batch.schema.names}
        )
