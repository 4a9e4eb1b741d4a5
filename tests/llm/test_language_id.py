"""Test language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from roadlake.llm.language_id import identify_languages, learn_languages
from roadlake.llm.queries import document_languages
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    HARD_SYLLABLES,
    EDGE_CASE_DOCS,
    SOFT_SYLLABLES,
    collect_row_counts,
    generate_text,
    table,
)

LABELLED_DOCS = [
    (
        n,
        generate_text(n, 80, HARD_SYLLABLES if n % 3 else SOFT_SYLLABLES),
        "hard" if n % 3 else "soft",
    )
    for n in range(90)
]
IDS_WITHOUT_LETTERS = Counter([9001, 9002, 9003, 9008, None])


@pytest.fixture(scope="module")
def model(spark):
    return learn_languages(
        table(
            spark,
            [
                *LABELLED_DOCS,
                *((*row, None) for row in EDGE_CASE_DOCS),
                (1, "42", "digits"),
            ],
            ["lang"],
        )
    )


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, model):
    rows = [
        (1, generate_text(500, 30, SOFT_SYLLABLES)),
        (2, generate_text(501, 30, HARD_SYLLABLES).upper().replace(" ", "!! ")),
        (
            3,
            f"{generate_text(502, 2000, HARD_SYLLABLES)} {generate_text(503, 30_000, SOFT_SYLLABLES)}",
        ),
        (4, "слова на совсем другом языке"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(table(spark, rows), model).collect()
    }
    assert [predictions[n].lang_pred for n in (1, 2, 3)] == ["soft", "hard", "soft"]
    assert [predictions[n].rejected for n in (1, 2, 3, 4)] == [
        False,
        False,
        False,
        True,
    ]
    # Ties resolve to the more frequent language.
    assert (predictions[4].lang_pred, predictions[4].score) == ("hard", 0)


def test_handles_edge_cases(spark, model):
    actual = identify_languages(table(spark, EDGE_CASE_DOCS), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert (
        Counter(row.doc_id for row in actual if row[1:] == ("und", 0, True))
        == IDS_WITHOUT_LETTERS
    )
    assert (
        sum(row.lang_pred in ("hard", "soft") and 0 <= row.score <= 1 for row in actual)
        == len(EDGE_CASE_DOCS) - 5
    )
    assert identify_languages(table(spark, []), model).collect() == []


def test_single_language_and_empty_models(spark):
    docs_df = table(
        spark, [(1, generate_text(7, 50, SOFT_SYLLABLES)), (2, "qqq"), (3, None)]
    )
    monolingual_model = learn_languages(table(spark, LABELLED_DOCS[::3], ["lang"]))
    assert set(
        collect_row_counts(
            identify_languages(docs_df, monolingual_model),
            "doc_id",
            "lang_pred",
            "rejected",
        )
    ) == {
        (1, "soft", False),
        (2, "soft", True),
        (3, "und", True),
    }
    empty_model = learn_languages(table(spark, [], ["lang"]))
    actual = set(collect_row_counts(identify_languages(docs_df, empty_model)))
    assert actual == {(1, "und", 0, False), (2, "und", 0, False), (3, "und", 0, True)}


def test_training_is_deterministic_and_respects_size_limits(spark):
    def train(num_partitions: int, **limits):
        return learn_languages(
            table(spark, LABELLED_DOCS, ["lang"], num_partitions), 5, 300, **limits
        )

    small_model = train(2)
    assert small_model == train(5) and all(
        200 < len(content) <= 300 for content in small_model.dictionaries.values()
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train(2, max_languages=1)


def test_texts_without_letters_do_not_shrink_training_sample(spark):
    numeric_rows = [
        (1000 + n, str(n), "soft" if n % 9 else "digits") for n in range(9000)
    ]
    clean_model, noisy_model = (
        learn_languages(table(spark, rows, ["lang"]), 10)
        for rows in (LABELLED_DOCS, [*LABELLED_DOCS, *numeric_rows])
    )
    assert noisy_model == clean_model


def test_query_accuracy_on_held_out_documents(spark, samples):
    labels = dict(
        spark.read.parquet(str(samples / "sf0.01/documents.parquet"))
        .select("doc_id", "lang")
        .collect()
    )
    predictions_df = document_languages(spark, str(samples / "sf0.01"))
    predictions = predictions_df.collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert len(predictions) == len(labels) and sum(
        row.rejected for row in predictions
    ) <= 0.01 * len(predictions)
    assert "Exchange" not in get_physical_plan(predictions_df)
