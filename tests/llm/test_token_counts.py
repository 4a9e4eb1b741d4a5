"""Test WordPiece token counts against greedy prefix matching and the Hugging Face tokenizer."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from roadlake.llm.queries import word_piece_counts
from roadlake.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SOFT_SYLLABLES,
    collect_row_counts,
    table,
    get_tokenizer_path,
    split_words,
)

WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_tokens_greedy(word: str, vocabulary: set[str]) -> int:
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        start = max(
            (
                stop
                for stop in range(start + 1, start + 9)
                if prefix + word[start:stop] in vocabulary
            ),
            default=0,
        )
        if not start:
            return 0
        count += 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(WORDPIECE_STRATEGY, min_size=4, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=10),
)
def test_automaton_counts_equal_greedy_longest_match(vocabulary, words):
    automaton = PieceAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]


def test_failure_transition_emits_multiple_tokens():
    automaton = PieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word) for word in ("abcdz", "abcdx", "abcdy", "abcd", "##b")
    ] == [4, 1, 3, 0, 0]


def test_counts_edge_case_docs_with_vocabulary_file(spark, tmp_path):
    vocabulary = {
        *SOFT_SYLLABLES,
        *(f"##{piece}" for piece in SOFT_SYLLABLES),
        "x",
        "##xx",
        "##x",
        "one",
        "a",
    }
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    doc_counts = [
        (doc_id, [count_tokens_greedy(word, vocabulary) for word in split_words(text)])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    expected = Counter(
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    )
    assert (
        collect_row_counts(
            count_tokens(
                table(spark, EDGE_CASE_DOCS),
                read_vocabulary(str(tmp_path / "vocab.txt")),
            )
        )
        == expected
    )
    assert count_tokens(table(spark, []), vocabulary).collect() == []


def test_query_matches_wordpiece_tokenizer(spark, samples):
    vocabulary = ["[UNK]", *read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))]
    token_ids = {piece: n for n, piece in enumerate(vocabulary)}
    model = WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    rows = spark.read.parquet(str(samples / "sf0.001/documents.parquet")).collect()
    expected = {
        (
            row.doc_id,
            sum(len(model.tokenize(word)) for word in split_words(row.text)),
        ): 1
        for row in rows
    }
    assert (
        collect_row_counts(
            word_piece_counts(spark, str(samples / "sf0.001")), "doc_id", "n_tokens"
        )
        == expected
    )
