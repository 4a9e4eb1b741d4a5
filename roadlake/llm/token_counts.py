"""Count greedy WordPiece tokens in linear time, without materializing them.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021), storing
only the number of failure pops for each node instead of the full list.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadlake.llm.batches import (
    as_list,
    slice_batches,
    to_string_array,
    segment_sums,
    words,
)
from roadlake.llm.documents import texts_for_python

CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "▁"
_FIRST, _LATER, _NOWHERE = 0, 1, -1
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each document's full text, without a shuffle.

    Text is split on ASCII whitespace, and each word is tokenized by greedy longest-prefix match against
    `vocabulary`, where continuation pieces start with `##`. A word that cannot be tokenized is unknown
    and counts as one token. There is no word length limit. Null or empty text has counts of 0,
    duplicate rows and null ids are preserved, and empty input returns no rows.
    """
    texts = texts_for_python(docs, "doc_id")
    schema = StructType(
        [
            texts.schema["doc_id"],
            *StructType.fromDDL("n_words long, n_tokens long, n_unknown long"),
        ]
    )
    return texts.mapInArrow(
        partial(_count_tokens_in_batches, automaton=PieceAutomaton(vocabulary)), schema
    )


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece `.model`.

    For SentencePiece models, pieces with the word-start marker become word-initial pieces and the rest
    become continuation pieces. Unmarked single characters are added as both.
    """
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    continuations = {piece for piece in pieces if _WORD_START_MARKER not in piece}
    word_initial = {
        piece[1:] for piece in pieces if piece.rfind(_WORD_START_MARKER) == 0
    } | {p for p in continuations if len(p) == 1}
    return sorted(
        {p for p in word_initial if p and not p.startswith(CONTINUATION_PREFIX)}
        | {CONTINUATION_PREFIX + p for p in continuations}
    )


def _count_tokens_in_batches(
    batches: Iterator[pa.RecordBatch], automaton: PieceAutomaton
) -> Iterator[pa.RecordBatch]:
    count = automaton.count
    cached_count = lru_cache(_MAX_CACHED_WORDS)(automaton.count)
    for batch in slice_batches(batches):
        all_words, offsets = words(batch["text"])
        encoded = all_words.dictionary_encode()
        distinct_words = as_list(to_string_array(encoded.dictionary))
        counts = [
            cached_count(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else count(word)
            for word in distinct_words
        ]
        tokens_per_word = np.array(counts, np.int64)[encoded.indices.to_numpy()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_tokens": segment_sums(np.maximum(tokens_per_word, 1), offsets),
                "n_unknown": segment_sums(tokens_per_word == 0, offsets),
            }
        )


class PieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces.

    When a node has no edge for the next character, its failure link points to the suffix that remains
    after popping the longest matching pieces from its string. `pops` stores the number of pieces popped.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(piece) for piece in vocabulary}
        self.failure = [_NOWHERE] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                self.failure[node], self.pops[node] = (
                    (_LATER, 1) if node in terminals else self._link(parent, character)
                )
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _LATER if piece.startswith(CONTINUATION_PREFIX) else _FIRST
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _link(self, parent: int, character: str) -> tuple[int, int]:
        node = self.failure[parent]
        pops = self.pops[parent]
        while node != _NOWHERE and character not in self.edges[node]:
            node, pops = self.failure[node], pops + self.pops[node]
        return (
            (_NOWHERE, 0) if node == _NOWHERE else (self.edges[node][character], pops)
        )

    def count(self, word: str) -> int:
        """Return the number of tokens in `word`, or 0 if it is unknown. Runs in one pass with no backtracking."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        node, total = _FIRST, 0
        for character in word:
            while character not in edges[node]:
                node, total = failure[node], total + pops[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node not in (_LATER, _NOWHERE):
            node, total = failure[node], total + pops[node]
        return total if node == _LATER else 0
