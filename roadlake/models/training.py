"""Shared training and inference helpers for the supervised models.

If `model_path` is set, the model is trained once and saved there. Later runs load it for inference
only, so they need no training data. To retrain, pass a new path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from roadlake.sources import files

# A small ridge penalty keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-3


def vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into a Spark ML vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def fit_predict_regressor(
    train_df: DataFrame,
    inference_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    fallback: Column,
    model_path: str | None = None,
) -> DataFrame:
    """Add a linear regression `prediction` of `label_col`, or `fallback` if there is no saved model or training data.

    The model is fitted with the normal equations in a single pass over the training data.
    """
    estimator = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = _fit_or_load(
        [estimator],
        train_df.select(label_col, vector(features).alias("features")),
        model_path,
    )
    if model is None:
        return inference_df.withColumn("prediction", fallback)
    return model.transform(inference_df.withColumn("features", vector(features))).drop(
        "features"
    )


def fit_predict_classifier(
    train_df: DataFrame,
    inference_df: DataFrame,
    stages: Sequence[Estimator | Transformer],
    label_col: str,
    classes: Sequence[str],
    model_path: str | None = None,
) -> DataFrame:
    """Add a `prediction` from `classes`, defaulting to the first class if there is no saved model or training data.

    The last stage must be the classifier. Every `label_col` value in `train_df` must be one of `classes`.
    """
    *feature_stages, classifier = stages
    indexed = StringIndexerModel.from_labels(
        list(classes), label_col, "_class"
    ).transform(train_df)
    model = _fit_or_load(
        [*feature_stages, classifier.setLabelCol("_class")], indexed, model_path
    )
    if model is None:
        return inference_df.withColumn("prediction", lit(classes[0]))
    predicted_class = lit(list(classes))[col("prediction").cast("int")]
    return model.transform(inference_df).select(
        *inference_df.columns, predicted_class.alias("prediction")
    )


def _fit_or_load(
    stages: list[Estimator | Transformer], train_df: DataFrame, path: str | None
) -> PipelineModel | None:
    if path and files.exists(train_df.sparkSession, path):
        return PipelineModel.load(path)
    if train_df.isEmpty():
        return None
    model = Pipeline(stages=stages).fit(train_df)
    if path:
        model.save(path)
    return model
