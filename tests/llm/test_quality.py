"""Test the quality model's gradient, learned attention weights and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from roadlake.llm.passage_features import NUM_FEATURES, extract_passage_features
from roadlake.llm.quality import (
    QualityModel,
    fit,
    compute_gradient,
    learn_quality,
    score_quality,
)
from roadlake.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, table

# Synthetic spam, about two passages long.
SPAM_TEXT = "BUY NOW!!! $$$ 1234 " * 50


def generate_text_with_spam(seed: int, words_before: int, words_after: int) -> str:
    return f"{generate_text(seed, words_before)} {SPAM_TEXT} {generate_text(seed + 1, words_after)}"


def extract_features(text: str | None) -> np.ndarray:
    return np.concatenate(
        [
            rows
            for _, rows in extract_passage_features(pa.array([(text or "").encode()]))
        ]
    )


def run_forward_pass(
    model: QualityModel, features: np.ndarray
) -> tuple[float, np.ndarray]:
    encoded = np.tanh(features @ model.encoder + model.encoder_bias)
    attention = np.exp(
        np.tanh(encoded @ model.content)
        / (1 + np.exp(-encoded @ model.gate))
        @ model.attention
    )
    attention /= attention.sum()
    return (
        1
        / (
            1
            + np.exp(
                -(attention @ encoded @ model.classifier + model.classifier_bias[0])
            )
        ),
        attention,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 100 + 5 * n)
                if n % 2
                else generate_text_with_spam(n, 4 * n, 300)
            ),
        )
        for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
        (9001, 0),
        (123456, 1),
    ]
    return learn_quality(
        table(spark, [*rows, *EDGE_CASE_DOCS]), make_labels_df(spark, labels)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((7, NUM_FEATURES))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])
    model = QualityModel(
        *(
            rng.normal(0, 0.2, param.shape)
            for param in fit(features, offsets[:1], labels[:0])
        )
    )

    def compute_loss(weights: QualityModel) -> float:
        scores = np.array(
            [
                run_forward_pass(weights, features[start:stop])[0]
                for start, stop in pairwise(offsets)
            ]
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        compute_gradient(model, features, offsets, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(model._replace(**{name: getattr(model, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )


def test_attention_focuses_on_spam_at_end_of_long_text(spark, model):
    clean_text = generate_text(900, 6000)
    spam_text = generate_text_with_spam(900, 6000, 0)
    scores = dict(
        score_quality(table(spark, [(1, clean_text), (2, spam_text)]), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > 0.9 and scores[2] < 0.3
    attention = run_forward_pass(model, extract_features(spam_text))[1]
    assert len(attention) > 70 and attention[-3:].sum() > 0.5


def test_batch_scores_match_per_document_scores_on_edge_cases(spark, model):
    rows = [*EDGE_CASE_DOCS, (1, generate_text(5, 250_000))]
    actual = score_quality(table(spark, rows), model).collect()
    per_doc_results = [
        (doc_id, *run_forward_pass(model, extract_features(text)))
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, round(score, 9), len(attention))
        for doc_id, score, attention in per_doc_results
    )
    assert (
        Counter((row.doc_id, round(row.score, 9), row.n_passages) for row in actual)
        == expected
    )
    assert score_quality(table(spark, []), model).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    for docs_df in (table(spark, EDGE_CASE_DOCS), table(spark, [])):
        untrained_model = learn_quality(docs_df, make_labels_df(spark, []))
        assert {
            row.score
            for row in score_quality(
                table(spark, EDGE_CASE_DOCS[:5]), untrained_model
            ).collect()
        } == {0.5}


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 150)) for n in range(60)]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(60)])
    model_a, model_b = (
        learn_quality(
            table(spark, rows, parts=n), labels_df, max_docs=20, max_passages=30
        )
        for n in (1, 4)
    )
    assert all(map(np.array_equal, model_a, model_b))


def test_query_accuracy_on_held_out_documents(spark, samples):
    labels = dict(
        spark.read.parquet(str(samples / "sf0.1/labels.parquet"))
        .select("doc_id", "quality")
        .collect()
    )
    actual = quality_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] >= 4 * confusion_matrix[0, 1]
