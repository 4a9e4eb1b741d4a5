"""Test the sharded backoff automaton against the smoothing formula applied to raw n-gram counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from roadlake.llm.batches import sizes_to_offsets
from roadlake.llm.lm_scoring import BackoffAutomaton, Smoothing, score_texts
from roadlake.llm.ngram_counts import NgramTrie, encode_varints, decode_varints
from roadlake.llm.queries import language_model_scores
from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, table, split_words


def compute_reference_scores(rows, is_train, order: int) -> list[tuple]:
    def extract_ngrams(text):
        tokens = ["", *split_words(text, lower=True), ""]
        return [
            tuple(tokens[max(i + 1 - order, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram[i:]
        for doc_id, text in rows
        if is_train(doc_id)
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total_tokens = sum(unigram_counts)

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                total_tokens + 0.5 * (len(unigram_counts) + 1)
            )
        prior_mass = 10 * max(counts[ngram[:-1]], 1) ** 0.75
        return (counts[ngram] + prior_mass * compute_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior_mass
        )

    def score_document(doc_id, ngrams):
        scores = (
            sum(math.log10(compute_probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1:] in counts for ngram in ngrams),
            total_tokens,
            *scores,
        )

    return [score_document(doc_id, extract_ngrams(text)) for doc_id, text in rows]


def assert_same_scores(actual, expected) -> None:
    sorted_results = (
        sorted(rows, key=lambda row: (repr(row[:3]), row[4]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-10
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), min_size=1),
        min_size=1,
    )
)
def test_varint_encoding_round_trips(lists):
    numbers = np.array(sum(lists, []))
    offsets = sizes_to_offsets(np.array(list(map(len, lists))))
    assert [
        part.tolist() for part in decode_varints(encode_varints(numbers, offsets))
    ] == [numbers.tolist(), offsets.tolist()]


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 30_000), (4, 60_000)])
def test_edge_cases_match_reference_across_block_sizes(spark, order, block_bytes):
    rows = [*EDGE_CASE_DOCS, *((n, generate_text(n % 150, n % 70)) for n in range(400))]
    actual = score_texts(
        table(spark, rows), col("doc_id") % 4 != 1, order, block_bytes=block_bytes
    ).collect()
    assert_same_scores(
        actual,
        compute_reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 != 1, order
        ),
    )


def test_next_word_probabilities_sum_to_one():
    docs = pa.record_batch(
        {
            "text": [b"a b a c", b"a b b", b"c", b"", b"unknown"],
            "trains": [True] * 4 + [False],
        }
    )
    trie = NgramTrie(docs, order=3)
    automaton = BackoffAutomaton(trie, trie.own_counts, Smoothing(), tokens=12, types=4)
    for context in ([], [1], [1, 2], [3, 3], [4], [2, 0]):
        log_probs = [
            automaton.traverse(np.array([*context, word]))[-1] for word in range(5)
        ]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    assert score_texts(table(spark, [(1, "a b")]), lit(False)).collect() == [
        (1, 3, 0, 0, 0, 0)
    ]
    assert score_texts(table(spark, []), lit(True)).collect() == []


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, samples
):
    rows = (
        spark.read.parquet(str(samples / "sf0.01/documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    actual = language_model_scores(spark, str(samples / "sf0.01")).collect()
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1, order=2
    )
    assert_same_scores([(row[0], *row[2:]) for row in actual], expected)
    held_out = [row for row in actual if row.held_out]
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 100
    )
