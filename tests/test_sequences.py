"""Test the sliced sequence operators against pure-Python reference implementations on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds

from roadlake.analytics.trips import with_trips
from roadlake.functions.clock import MINUTE, SECOND
from roadlake.operators.asof import join_latest, join_nearest
from roadlake.operators.frames import salted_lookup
from roadlake.operators.kalman import kalman_filter
from roadlake.operators.percentiles import compute_percentiles
from roadlake.operators.sequences import (
    SLICE_COLUMN,
    SLICE_ROWS_CONF,
    Ordering,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    aggregate_runs,
    total,
    with_following,
    with_previous,
)
from tests.builders import at, collect_row_counts, make_df, collect_tuples

SERIES_SCHEMA = "key string, timestamp timestamp, value long"
ORDERING = Ordering(("key",), ("timestamp",))


def make_series(seed):
    """Generate time-ordered (seconds, value) pairs per key, with bursts and gaps of exactly ten minutes or longer."""
    rng, series = random.Random(seed), {}
    for key, length in {"hot": 600, "usual": 40, "pair": 2, "single": 1}.items():
        seconds, value, series[key] = 0, 0, []
        for _ in range(length):
            seconds += rng.choices([1, 45, 600, 601, 5000], [30, 60, 4, 3, 3])[0]
            value = rng.choice([value, value, value, rng.randrange(-3, 4)])
            series[key].append((seconds, value))
    return series


SERIES = make_series(1)


def make_series_df(spark, series):
    rows = [
        (key, at(seconds), value)
        for key, items in series.items()
        for seconds, value in items
    ]
    return make_df(spark, SERIES_SCHEMA, random.Random(0).sample(rows, len(rows)))


@pytest.fixture(params=["whole periods", "overfull periods"])
def session(spark, request):
    """Return a session in which either no periods or nearly all periods exceed the slice row limit."""
    new_session = spark.newSession()
    if request.param == "overfull periods":
        new_session.conf.set(SLICE_ROWS_CONF, "2")
        new_session.conf.set("spark.sql.shuffle.partitions", "9")
        new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return new_session


def test_lag_and_lead_cross_slice_boundaries(session):
    result_df = with_following(
        with_previous(make_series_df(session, SERIES), ORDERING, ["value"], depth=3),
        ORDERING,
        ["value"],
    )
    expected = Counter(
        (
            key,
            at(seconds),
            *(
                dict(enumerate(items)).get(index + offset, (0, None))[1]
                for offset in (-1, -3, 1)
            ),
        )
        for key, items in SERIES.items()
        for index, (seconds, _) in enumerate(items)
    )
    flattened_df = result_df.selectExpr(
        "key",
        "timestamp",
        "previous.value a",
        "previous_3.value b",
        "following.value c",
    )
    assert collect_row_counts(flattened_df) == expected


def test_running_aggregates_carry_across_slices(session):
    lookup_df = make_df(
        session, "key string, note string", [("hot", "known"), ("absent", "unused")]
    )
    prefix_aggs = {"sum": total("value"), "max": max_aggregate("value")}
    suffix_aggs = {"min": min_aggregate("value")}
    result_df = with_running_aggregates(
        make_series_df(session, SERIES), ORDERING, prefix_aggs, suffix_aggs, lookup_df
    )
    expected = Counter()
    for key, items in SERIES.items():
        values = [value for _, value in items]
        for index, (seconds, _) in enumerate(items):
            agg_values = (
                sum(values[: index + 1]),
                max(values[: index + 1]),
                min(values[index:]),
            )
            expected[
                (key, at(seconds), *agg_values, "known" if key == "hot" else None)
            ] += 1
    assert (
        collect_row_counts(result_df, "key", "timestamp", "sum", "max", "min", "note")
        == expected
    )


def test_runs_are_merged_across_slices(session):
    def gap_seconds(previous, current):
        return unix_seconds(current["timestamp"]) - unix_seconds(previous["timestamp"])

    df = make_series_df(session, SERIES)
    aggs = {"sum": total("value")}
    runs_df = aggregate_runs(
        df,
        ORDERING,
        lambda a, b: a["value"] == b["value"],
        ["value"],
        aggs,
        along={"s": gap_seconds},
    )
    expected = Counter()
    for key, items in SERIES.items():
        for value, run in groupby(items, key=lambda item: item[1]):
            times = [seconds for seconds, _ in run]
            expected[
                key,
                at(times[0]),
                at(times[-1]),
                len(times),
                value * len(times),
                times[-1] - times[0],
            ] += 1
    assert (
        collect_row_counts(
            runs_df.selectExpr(
                "key", "first.timestamp a", "last.timestamp b", "length", "sum", "s"
            )
        )
        == expected
    )


def test_points_are_numbered_within_their_trips(session):
    track_df = make_series_df(session, SERIES).selectExpr(
        "key AS device_id", "timestamp", "0D AS latitude", "0D AS longitude"
    )
    expected = Counter()
    for key, items in SERIES.items():
        trip_no, point_index = 0, 0
        for (prev_seconds, _), (seconds, _) in pairwise([(-math.inf, 0), *items]):
            trip_no, point_index = (
                (trip_no + 1, 0)
                if seconds - prev_seconds > 600
                else (trip_no, point_index + 1)
            )
            expected[key, at(seconds), trip_no, point_index] += 1
    assert (
        collect_row_counts(
            with_trips(track_df), "device_id", "timestamp", "trip_no", "place"
        )
        == expected
    )


def test_parallel_kalman_filter_matches_sequential_reference(session):
    filtered_df = kalman_filter(
        make_series_df(session, SERIES), "key", "value", 4.0, 0.1, 10 * MINUTE
    )
    actual = {
        (key, ts): state
        for key, ts, *state in collect_tuples(
            filtered_df, "key", "timestamp", "estimate", "variance"
        )
    }
    for key, items in SERIES.items():
        for (prev_seconds, _), (seconds, value) in pairwise([(-math.inf, 0), *items]):
            if seconds - prev_seconds > 600:
                estimate, variance = value, 4.0
            else:
                prior_variance = variance + 0.1 * (seconds - prev_seconds)
                gain = prior_variance / (prior_variance + 4.0)
                estimate = estimate + gain * (value - estimate)
                variance = (1 - gain) * prior_variance
            assert actual.pop((key, at(seconds))) == pytest.approx(
                [estimate, variance], abs=1e-10
            )
    assert not actual


def test_oversized_period_is_split_even_when_rows_share_key_and_timestamp(spark):
    df = spark.range(400_000).selectExpr("id", "if(id % 2 = 0, -1, id % 1000) AS key")
    df = df.withColumn("timestamp", lit(at(0)))
    slices = (
        Ordering(("key",), ("timestamp", "id")).sliced(df).groupBy("key", SLICE_COLUMN)
    )
    slice_stats = collect_tuples(
        slices.agg(F.min("id"), F.max("id"), count("*")).orderBy("key", SLICE_COLUMN)
    )
    hot_key_slices = [stats[2:] for stats in slice_stats if stats[0] == -1]
    # Sampling may occasionally misclassify a small period as oversized, which is harmless.
    assert len(slice_stats) - len(hot_key_slices) == pytest.approx(500, rel=0.01)
    assert (
        len(hot_key_slices) > 10
        and max(size for *_, size in hot_key_slices) < 200_000 / 3
    )
    assert all(
        previous[1] < current[0] for previous, current in pairwise(hot_key_slices)
    )


def test_as_of_joins_match_latest_and_nearest_observation(session):
    observations = {
        key: items for key, items in make_series(2).items() if key != "pair"
    }
    events_df = make_series_df(session, SERIES).drop("value")
    observations_df = make_series_df(session, observations)

    def compute_expected_matches(min_offset_s, max_offset_s):
        matches = Counter()
        for key, items in SERIES.items():
            candidates = observations.get(key, ())
            for event_s, _ in items:
                in_window = [
                    (abs(obs_s - event_s), obs_s)
                    for obs_s, _ in candidates
                    if min_offset_s <= obs_s - event_s <= max_offset_s
                ]
                matches[
                    key, at(event_s), at(min(in_window)[1]) if in_window else None
                ] += 1
        return matches

    for join_fn, lookahead_s in ((join_latest, 0), (join_nearest, 900)):
        joined_df = join_fn(events_df, observations_df, ["key"], 900 * SECOND)
        assert collect_row_counts(
            joined_df.selectExpr("key", "timestamp", "match.timestamp AS seen")
        ) == compute_expected_matches(-900, lookahead_s)


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "wide": [round(rng.gauss(0, 1) * 10 ** rng.randrange(14)) for _ in range(1000)],
        "ties": [rng.randrange(3) for _ in range(20)],
        "one": [7],
    }
    df = make_df(
        spark,
        "key string, value long",
        [(key, v) for key, values in groups.items() for v in (*values, None)],
    )
    percentiles = (1, 50, 85, 100)
    expected = {
        (
            key,
            *(
                sorted(values)[-(-percentile * len(values) // 100) - 1]
                for percentile in percentiles
            ),
        ): 1
        for key, values in groups.items()
    }
    assert (
        collect_row_counts(
            compute_percentiles(
                df,
                ["key"],
                "value",
                {f"p{percentile}": percentile for percentile in percentiles},
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, how):
    facts_df = make_df(
        spark,
        "key string, n long",
        [("hot", n % 20) for n in range(50)] + [("lost", 1), (None, None)],
    )
    lookup_df = make_df(
        spark, "key string, note string", [("hot", "a"), ("unused", "b")]
    )
    assert collect_row_counts(
        salted_lookup(facts_df, lookup_df, ["key"], col("n") % 7, how)
    ) == collect_row_counts(facts_df.join(lookup_df, "key", how))
