"""Test the models against naive baselines on held-out data, and on edge-case training sets."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadlake.functions.measures import VALID_RANGES
from roadlake.models.arrival_time import predict_remaining_time
from roadlake.models.driving_styles import STYLE_FEATURES, cluster_driving_styles
from roadlake.models.missing_labels import (
    CONDITIONS,
    predict_weather_conditions,
    predict_severity,
)
from roadlake.models.speed_forecast import forecast_speeds
from roadlake.plans.learning import queries
from tests.builders import at, make_df, collect_tuples
from tests.odd_tables import write_edge_case_tables

READING_SCHEMA = "device_id string, timestamp timestamp, speed float"
HEADER_SCHEMA = "id string, device_id string, timestamp timestamp"
REPORT_SCHEMA = f"{HEADER_SCHEMA}, type string, severity int, description string"


@pytest.fixture(scope="module")
def data_dir(samples, tmp_path_factory):
    return str(
        write_edge_case_tables(samples / "sf0.1", tmp_path_factory.mktemp("odd"))
    )


def test_speed_forecast_beats_mean_and_persistence_baselines(spark, data_dir):
    predictions = (
        queries.speed_forecast_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("timestamp")
    )
    assert predictions.predicted_speed.between(0, 250).all()
    squared_error = (predictions.speed - predictions.predicted_speed) ** 2
    assert math.sqrt(squared_error.mean()) < 0.8 * predictions.speed.std()
    deltas = predictions.groupby("device_id")[["timestamp", "speed"]].diff()
    is_consecutive = deltas.timestamp <= np.timedelta64(2, "m")
    assert (
        squared_error[is_consecutive].mean()
        < (deltas.speed[is_consecutive] ** 2).mean()
    )


def test_speed_forecast_does_not_leak_current_or_future_speeds(spark):
    readings_df = make_df(
        spark,
        READING_SCHEMA,
        [("unit", at(45 * n), 40 + 20 * math.sin(n / 5)) for n in range(200)],
    )
    altered_df = readings_df.withColumn(
        "speed", when(col("timestamp") < at(45 * 170), col("speed")).otherwise(99)
    )
    forecasts = [forecast_speeds(df, at(45 * 150)) for df in (readings_df, altered_df)]
    original, altered = (
        dict(collect_tuples(forecast_df, "timestamp", "predicted_speed"))
        for forecast_df in forecasts
    )
    assert [
        ts for ts in sorted(original) if original[ts] == pytest.approx(altered[ts])
    ] == sorted(original)[:21]


def test_eta_model_beats_median_baseline(spark, data_dir):
    y_true, y_pred = np.array(
        collect_tuples(
            queries.journey_eta_model(spark, data_dir), "remaining_s", "predicted_s"
        )
    ).T
    assert np.isfinite(y_pred).all() and (y_pred >= 0).all() and (y_true > 0).all()
    assert (
        np.abs(y_true - y_pred).mean() < 0.7 * np.abs(y_true - np.median(y_true)).mean()
    )


@pytest.mark.parametrize(
    ("query", "target", "classes", "least_accuracy"),
    [
        (queries.incident_severity_model, "severity", {1, 2, 3}, 0.7),
        (queries.weather_condition_model, "label", set(CONDITIONS), 0.6),
    ],
)
def test_classifier_beats_majority_class_baseline(
    spark, data_dir, query, target, classes, least_accuracy
):
    predictions = collect_tuples(query(spark, data_dir), target, f"predicted_{target}")
    assert {predicted for _, predicted in predictions} <= classes
    labelled = [row for row in predictions if row[0] in classes]
    num_correct = sum(label == predicted for label, predicted in labelled)
    assert num_correct >= least_accuracy * len(labelled)
    assert num_correct > max(Counter(label for label, _ in labelled).values())


def test_saved_single_class_model_predicts_without_training_data(spark, tmp_path):
    reports_df = make_df(
        spark,
        REPORT_SCHEMA,
        [("old", "u", at(0), "fire", 3, "smoke"), ("new", "u", at(9), None, None, "")],
    )
    for df in (reports_df, reports_df.where("id = 'new'")):
        assert collect_tuples(
            predict_severity(df, at(5), str(tmp_path / "model")),
            "id",
            "predicted_severity",
        ) == [("new", 3)]


def test_four_driving_styles_explain_most_of_the_variance(spark, data_dir):
    devices = np.array(
        collect_tuples(
            queries.driving_style_clusters(spark, data_dir), *STYLE_FEATURES, "style"
        )
    )
    features = devices[:, :3] / devices[:, :3].std(axis=0)
    styles = devices[:, 3]
    assert set(styles) == {0, 1, 2, 3}
    within_cluster_var = sum(
        features[styles == style].var(axis=0).sum() * (styles == style).mean()
        for style in range(4)
    )
    assert within_cluster_var < 0.4 * features.var(axis=0).sum()


def test_devices_with_identical_readings_share_a_cluster(spark):
    rows = [
        (device, at(n), n)
        for device, count in {"a": 20, "b": 20, "too few": 19}.items()
        for n in range(count)
    ]
    assert sorted(
        collect_tuples(
            cluster_driving_styles(make_df(spark, READING_SCHEMA, rows)),
            "device_id",
            "style",
        )
    ) == [("a", 0), ("b", 0)]


def test_clustering_separates_synthetic_driving_styles(spark):
    rng = random.Random(1)
    styles = {
        "slow": [20, 22],
        "fast": [100, 102],
        "erratic": [20, 100],
        "stopping": [0, 0, 30],
    }
    rows = [
        (f"{name}-{n}", at(tick), speed and speed + rng.random())
        for name, speeds in styles.items()
        for n in range(10)
        for tick, speed in enumerate([*speeds * 12, None, math.nan, 655.35])
    ]
    actual = collect_tuples(
        cluster_driving_styles(
            make_df(spark, READING_SCHEMA, [*rows, *rows[::7], (None, None, 5)])
        ),
        "device_id",
        "style",
    )
    assert sorted(
        style
        for _, style in {(device.split("-")[0], style) for device, style in actual}
    ) == [0, 1, 2, 3]


def test_speed_forecast_requires_recent_previous_reading(spark):
    speeds = [
        (0, 10),
        (120, 20),
        (120, 30),
        (120, 999),
        (150, math.nan),
        (240.5, 40),
        (270, None),
        (300, 50),
    ]
    rows = [
        *(("unit", at(seconds), speed) for seconds, speed in speeds),
        ("other", at(1), 5),
        (None, at(2), 5),
    ]
    forecast_df = forecast_speeds(
        make_df(spark, READING_SCHEMA, rows * 2), at(0)
    ).orderBy("timestamp")
    assert collect_tuples(forecast_df) == [
        ("unit", at(120), 30, 10),
        ("unit", at(300), 50, 40),
    ]


def test_predicts_remaining_time_for_constant_speed_journeys(spark):
    plans, ticks, expected = [], [], {}
    for journey_id in range(12):
        start, step = 10_000 * journey_id, 50 + 10 * (journey_id % 5)
        plans.append((journey_id, at(start), 0, 0, 0.2, 0))
        # Ticks start before departure and continue past the destination, which is reached at step 20.
        ticks += [
            (
                100 * journey_id + n,
                journey_id,
                at(start + step * n),
                n / 100,
                0,
                4003 / step,
            )
            for n in range(-2, 25)
        ]
        ticks += [
            (100 * journey_id + 50, journey_id, at(start), 999, 0, 1),
            (100 * journey_id + 51, journey_id, None, 1, 0, None),
        ]
        expected |= {
            100 * journey_id + n: step * (20 - n) for n in range(20) if journey_id >= 8
        }
    route_schema = (
        "origin_lat double, origin_lon double, dest_lat double, dest_lon double"
    )
    gps_schema = "timestamp timestamp, latitude double, longitude double, speed double"
    ticks_df = make_df(
        spark, f"tick_id long, journey_id long, {gps_schema}", ticks + ticks[::5]
    )
    plans_df = make_df(
        spark, f"journey_id long, start_time timestamp, {route_schema}", plans
    )
    predictions_df = predict_remaining_time(ticks_df, plans_df, at(80_000))
    assert sorted(collect_tuples(predictions_df, "tick_id", "remaining_s")) == sorted(
        expected.items()
    )
    assert dict(
        collect_tuples(predictions_df, "tick_id", "predicted_s")
    ) == pytest.approx(expected, abs=5)


def test_severity_model_learns_from_tokens_at_end_of_long_description(spark):
    suffixes = {1: "nobody hurt", 2: "ONE LANE shut", 3: "人 trapped"}
    reports = [
        (
            f"{n}-{severity}",
            None,
            at(n),
            "Accident",
            severity,
            f"{'as reported, ' * (n % 3 * 900)}\n{suffix}",
        )
        for n in range(30)
        for severity, suffix in suffixes.items()
    ]
    invalid_reports = [
        ("untold", "u", at(25), "", 1, None),
        ("untimed", "u", None, "", 1, "x"),
        ("nine", "u", at(0), "", 9, "x"),
    ]
    predictions_df = predict_severity(
        make_df(spark, REPORT_SCHEMA, reports * 2 + invalid_reports), at(20)
    )
    assert sorted(collect_tuples(predictions_df, "id", "predicted_severity")) == [
        (row[0], row[4]) for row in reports[60:]
    ]


def test_severity_model_learns_rare_predictive_token(spark):
    common_rows = [
        (
            f"{n}",
            "u",
            at(0),
            "Accident",
            1 + n % 2,
            f"car {['scraped', 'towed'][n % 2]}",
        )
        for n in range(29_970)
    ]
    rare_rows = [
        (f"rare-{n}", "u", at(0), "Accident", 3, "car scraped, tanker")
        for n in range(30)
    ]
    unlabelled_rows = [
        (text, "u", at(9), "Accident", None, text)
        for text in ("car scraped", "tanker scraped car")
    ]
    predictions_df = predict_severity(
        make_df(spark, REPORT_SCHEMA, common_rows + rare_rows + unlabelled_rows), at(5)
    )
    assert dict(collect_tuples(predictions_df, "id", "predicted_severity")) == {
        "car scraped": 1,
        "tanker scraped car": 3,
    }


def test_weather_model_handles_missing_and_out_of_range_features(spark):
    rng = random.Random(2)
    features_by_condition = {
        " Sunny": (40, 0),
        "CLOUDY": (80, 0),
        "Rainy ": (80, 5),
        "Thunderstorm": (80, 30),
    }
    rows = [
        (
            f"{n}",
            "u",
            at(n),
            condition,
            rng.choice([25, -127, None]),
            humidity,
            rain + rng.random(),
            None,
            math.nan,
        )
        for n in range(60)
        for condition, (humidity, rain) in features_by_condition.items()
    ]
    feature_schema = ", ".join(
        f"{name} float" for name in VALID_RANGES if name != "speed"
    )
    weather_df = make_df(
        spark,
        f"{HEADER_SCHEMA}, condition string, {feature_schema}",
        [*rows, ("blank", None, at(99), "hail")],
    )
    confusion_counts = Counter(
        collect_tuples(
            predict_weather_conditions(weather_df, at(50)), "label", "predicted_label"
        )
    )
    assert [
        confusion_counts.pop((condition, condition)) for condition in CONDITIONS
    ] == [10] * 4
    assert [
        (label, predicted in CONDITIONS) for label, predicted in confusion_counts
    ] == [(None, True)]
