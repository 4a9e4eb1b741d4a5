"""Test each pipeline stage on synthetic, edge-case and empty input, and the full pipeline end to end."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from tests.llm.corpora import (
    HARD_SYLLABLES,
    EDGE_CASE_DOCS,
    SOFT_SYLLABLES,
    generate_text,
    table,
)
from tests.parallel import submit_for_selected_tests

CLEAN_DOCS = [
    (
        n,
        generate_text(
            n, 1500 if n < 3 else 200, HARD_SYLLABLES if n % 2 else SOFT_SYLLABLES
        ),
        "hs"[n % 2],
        f"s{n % 4}",
    )
    for n in range(60)
]
EXACT_DUPLICATE = (100, CLEAN_DOCS[0][1].replace(" ", " \n"), "h", "s1")
NEAR_DUPLICATE = (101, CLEAN_DOCS[2][1].title().replace("Ó", "ó") + " la", None, None)
FOREIGN_LANGUAGE_DOC = (102, "слова на совсем другом языке", None, "s0")
DOCS = [
    *CLEAN_DOCS,
    EXACT_DUPLICATE,
    NEAR_DUPLICATE,
    FOREIGN_LANGUAGE_DOC,
    *((*row, None, None) for row in EDGE_CASE_DOCS),
]
ALL_IDS = Counter(row[0] for row in DOCS)


def apply(spark, stage_name: str, rows) -> list:
    docs_df = table(spark, rows, ["lang", "source"])
    result_df = dict(PIPELINE_STAGES)[stage_name](spark, docs_df, "")
    assert stage_name == PIPELINE_STAGES[-1][0] or result_df.dtypes == docs_df.dtypes
    return result_df.collect()


def get_dropped_ids(spark, stage_name: str) -> Counter:
    output_rows = apply(spark, stage_name, DOCS)
    assert Counter(row[:4] for row in output_rows) <= Counter(DOCS)
    return ALL_IDS - Counter(row.doc_id for row in output_rows)


@pytest.fixture(scope="module")
def empty_results(request, spark):
    yield from submit_for_selected_tests(
        request, lambda name: apply(spark.newSession(), name, [])
    )


@pytest.mark.parametrize("name", dict(PIPELINE_STAGES))
def test_empty_input_returns_no_rows(name, empty_results):
    assert empty_results[name].result() == []


def test_drops_documents_with_undetermined_language(spark):
    dropped_ids = get_dropped_ids(spark, "language_id")
    assert {
        102,
        9001,
        9002,
        9003,
        9008,
    } <= dropped_ids.keys() and not dropped_ids.keys() & {*range(102), 9010}


def test_drops_exact_duplicates_and_repeated_rows(spark):
    assert get_dropped_ids(spark, "exact_dedup") == {100: 1, 9002: 1, 9011: 1, None: 2}


def test_drops_near_duplicates(spark):
    assert get_dropped_ids(spark, "simhash_near_dedup") == {
        100: 1,
        101: 1,
        9002: 1,
        9003: 1,
        9006: 1,
        9011: 1,
        None: 2,
    }


def test_mixing_upsamples_rows_unchanged(spark):
    row_counts = Counter(row[:4] for row in apply(spark, "source_mixing", DOCS))
    assert row_counts <= Counter(DOCS * 2) and all(
        row_counts[row] == 2 for row in CLEAN_DOCS[::4]
    )
    assert not any(row[0] in (9001, 9002, 9003) for row in row_counts)


def test_packing_includes_every_row(spark):
    assert (
        Counter(
            row.doc_id
            for row in apply(spark, "best_fit_packing", DOCS)
            if row.piece == 0
        )
        == ALL_IDS
    )


def test_pipeline_end_to_end(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        EXACT_DUPLICATE,
        NEAR_DUPLICATE,
        FOREIGN_LANGUAGE_DOC,
        (103, None, None, None),
    ]
    table(spark, rows, ["lang", "source"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = run(spark, str(tmp_path)).collect()
    copies = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert copies.keys() <= set(range(60)) and all(
        copies[n] == 2 for n in range(0, 60, 4)
    )
    assert all(
        row.offset + row.length <= 2048 and len(row.ids) == 4 * row.length
        for row in pieces
    )
