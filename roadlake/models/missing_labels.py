"""Classifiers that impute labels missing from device data."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from roadlake.feeds import MEASURE_TYPE, SEVERITY, TICK_KEY, WEATHER
from roadlake.functions.columns import label
from roadlake.functions.measures import VALID_RANGES, valid_reading_or_null
from roadlake.models.training import fit_predict_classifier, vector
from roadlake.operators.frames import drop_null_rows
from roadlake.sources.scratch import materialize

CONDITIONS = ("sunny", "cloudy", "rainy", "thunderstorm")
# Ridge penalty on the summed loss. It is independent of dataset size, so a word's shrinkage depends on its own count.
_WORD_PENALTY = 4.0


def predict_severity(
    emergency: DataFrame,
    cutoff: datetime,
    model_path: str | None = None,
    num_features: int = 1 << 15,
) -> DataFrame:
    """Train on labelled reports before `cutoff` and return a `predicted_severity` (1 to 3) per distinct later report.

    The model is a logistic regression on the incident type and the words of the full description.
    Reports contain boilerplate phrases, whose words naive Bayes would treat as independent evidence.
    There is no minimum word frequency: all words are hashed into `num_features` buckets.
    """
    words = regexp_extract_all(lower("description"), lit(r"[\p{L}\p{N}]+"), 0)
    terms = array_prepend(
        array_distinct(words), concat_ws(":", lit("type"), label("type"))
    )
    reports = drop_null_rows(emergency, "timestamp", "description").distinct()
    samples = materialize(
        reports.select("id", *TICK_KEY, "severity", terms.alias("terms"))
    )
    is_training = col("timestamp") < cutoff
    levels = [str(level) for level, _ in enumerate(SEVERITY.levels, start=1)]
    train_df = samples.filter(is_training & col("severity").between(1, len(levels)))
    reg_param = _WORD_PENALTY / max(train_df.count(), 1)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-5,
        ),
    ]
    predictions = fit_predict_classifier(
        train_df, samples.filter(~is_training), stages, "severity", levels, model_path
    )
    return predictions.select(
        "id",
        *TICK_KEY,
        "severity",
        col("prediction").cast("int").alias("predicted_severity"),
    )


def predict_weather_conditions(
    weather: DataFrame, cutoff: datetime, model_path: str | None = None
) -> DataFrame:
    """Train on labelled weather records before `cutoff` and return a `predicted_label` per distinct later record.

    The model is a decision tree on the five measures. Missing or invalid values are replaced with a
    sentinel below the measure's valid range, so the tree can split them into their own branch.
    """
    measures = [field.name for field in WEATHER.fields if field.stored == MEASURE_TYPE]
    imputed_columns = [
        coalesce(valid_reading_or_null(name), lit(VALID_RANGES[name][0] - 1.0)).alias(
            name
        )
        for name in measures
    ]
    valid_label = when(label("condition").isin(*CONDITIONS), label("condition"))
    samples = materialize(
        drop_null_rows(weather, "timestamp")
        .distinct()
        .select("id", *TICK_KEY, valid_label.alias("label"), *imputed_columns)
    )
    samples = samples.withColumn("features", vector([col(name) for name in measures]))
    is_training = col("timestamp") < cutoff
    tree = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=10, seed=1)
    train_df = drop_null_rows(samples.filter(is_training), "label")
    predictions = fit_predict_classifier(
        train_df, samples.filter(~is_training), [tree], "label", CONDITIONS, model_path
    )
    return predictions.select(
        "id", *TICK_KEY, "label", col("prediction").alias("predicted_label")
    )
