"""Classify documents as bags of passages, using attention trained on document-level labels.

Implements the gated attention of Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018):

    h = tanh(x E + e)                                  encoding of passage x
    a = softmax((tanh(h V) * sigmoid(h U)) w)          attention weights within a document
    score = sigmoid(sum(a * h) c + b)                  classification of the pooled encoding
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, lit, xxhash64
from pyspark.sql.types import StructType

from roadlake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    raw,
    slice_batches,
    segment_sums,
)
from roadlake.llm.documents import text_hash, texts_for_python
from roadlake.llm.passage_features import (
    NUM_FEATURES,
    PASSAGE_BYTES,
    extract_passage_features,
)

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _DOCS_PER_STEP = 1200, 48
# Very long documents make each training step more expensive, so this budget reduces the step count.
_TRAINING_PASSAGE_BUDGET = 1_000_000
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


class QualityModel(NamedTuple):
    """Model weights, corresponding to E, e, V, U, w, c and b in the module docstring."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table with one row per weight array."""
        rows = [
            (name, weights.shape, weights.ravel().tolist())
            for name, weights in self._asdict().items()
        ]
        df = spark.createDataFrame(
            rows, "name string, shape array<int>, weights array<double>"
        )
        df.coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        return cls(
            **{
                row.name: np.reshape(row.weights, row.shape)
                for row in spark.read.parquet(path).collect()
            }
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `n_passages` for each document, without a shuffle.

    All passages are encoded, with no truncation. Null or empty text is treated as one empty passage.
    Duplicate rows and null ids are preserved, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            totals = np.zeros((3, len(batch)))
            for text_idx, features in extract_passage_features(batch["text"]):
                encoded, _, _, raw_attention = _encode(model, features)
                # The classifier is linear, so it can be applied per passage before attention pooling.
                for total, values in zip(
                    totals,
                    (raw_attention * (encoded @ model.classifier), raw_attention, None),
                ):
                    total += np.bincount(text_idx, values, len(batch))
            scores = _sigmoid(totals[0] / totals[1] + model.classifier_bias)
            passage_counts = totals[2].astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "n_passages": passage_counts,
                }
            )

    texts = texts_for_python(docs, "doc_id")
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL("score double, n_passages long")]
    )
    return texts.mapInArrow(score_batches, schema)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 6000,
    max_passages: int = 60_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to a sample of at most `max_docs` whole documents and `max_passages` total passages.

    `labels` has columns `doc_id` and `label` (0 or 1). Nulls and other values are ignored, and multiple
    labels for a document are averaged. Sampling is hash-based, so training is deterministic. If there
    are no labelled documents, the model scores everything 0.5.
    """
    mean_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_docs)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample_key = xxhash64("draw", text_hash()).alias("draw")
    sample = texts_for_python(sample, sample_key, "label").distinct()

    sizes = sample.select(
        "draw", (length("text") / PASSAGE_BYTES + 1).cast("long").alias("passages")
    )
    sizes = (
        sizes.filter(col("passages") <= max_passages).orderBy("draw").limit(max_docs)
    )
    running_total = F.sum("passages").over(Window.orderBy("draw"))
    within_budget = sizes.withColumn("so_far", running_total).filter(
        col("so_far") <= max_passages
    )
    bags = sample.join(broadcast(within_budget), "draw", "left_semi")
    bags = (
        bags.mapInArrow(_featurize_bags, "draw long, label double, features binary")
        .toArrow()
        .sort_by("draw")
    )
    data, offsets = raw(bags["features"])
    features = data.view("<f2").reshape(-1, NUM_FEATURES)
    return fit(
        features,
        offsets // (NUM_FEATURES * features.itemsize),
        bags["label"].to_numpy(),
        seed,
    )


def _featurize_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_idx, features = (
            np.concatenate(parts)
            for parts in zip(*extract_passage_features(batch["text"]))
        )
        feature_bytes = features.astype("<f2").view(np.uint8)
        serialized = to_binary_array(
            feature_bytes.ravel(),
            sizes_to_offsets(np.bincount(text_idx)) * feature_bytes.shape[1],
        )
        yield batch.drop_columns("text").append_column("features", serialized)


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> QualityModel:
    """Minimise the log loss with Adam. The passages of document i are `features[offsets[i]:offsets[i + 1]]`."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    attention_params = (
        init_weights(_HIDDEN, _ATTENTION),
        init_weights(_HIDDEN, _ATTENTION),
        init_weights(_ATTENTION),
    )
    model = QualityModel(
        init_weights(NUM_FEATURES, _HIDDEN),
        np.zeros(_HIDDEN),
        *attention_params,
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    sizes = np.diff(offsets)
    batch_size = min(len(labels), _DOCS_PER_STEP)
    num_steps = (
        min(int(_TRAINING_PASSAGE_BUDGET / (batch_size * sizes.mean())) + 1, _STEPS)
        if batch_size
        else 0
    )
    for step in range(1, num_steps + 1):
        bag_idx = rng.choice(len(labels), batch_size, replace=False)
        rows = np.repeat(offsets[bag_idx], sizes[bag_idx]) + local_indices(
            sizes[bag_idx]
        )
        grads = compute_gradient(
            model,
            features[rows].astype(np.float64),
            sizes_to_offsets(sizes[bag_idx]),
            labels[bag_idx],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def compute_gradient(
    model: QualityModel, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute the gradient of the mean log loss over documents with respect to each weight."""
    bag_idx = parent_indices(np.diff(offsets))
    encoded, content, gate, raw_attention = _encode(model, features)
    attention = raw_attention / segment_sums(raw_attention, offsets)[bag_idx]
    pooled = segment_sums(attention[:, None] * encoded, offsets)
    d_logit = (
        _sigmoid(pooled @ model.classifier + model.classifier_bias) - labels
    ) / len(labels)

    d_passage_logit = d_logit[bag_idx] * attention
    d_attention_logit = d_passage_logit * (
        (encoded - pooled[bag_idx]) @ model.classifier
    )
    d_gated = np.outer(d_attention_logit, model.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        np.outer(d_passage_logit, model.classifier)
        + d_content @ model.content.T
        + d_gate @ model.gate.T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return QualityModel(
        features.T @ d_preactivation,
        d_preactivation.sum(axis=0),
        encoded.T @ d_content,
        encoded.T @ d_gate,
        d_attention_logit @ (content * gate),
        d_logit @ pooled,
        d_logit.sum(keepdims=True),
    )


def _encode(
    model: QualityModel, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return h, tanh(h V), sigmoid(h U) and the unnormalized attention weight for each passage."""
    encoded = np.tanh(features @ model.encoder + model.encoder_bias)
    content = np.tanh(encoded @ model.content)
    gate = _sigmoid(encoded @ model.gate)
    return encoded, content, gate, np.exp((content * gate) @ model.attention)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
