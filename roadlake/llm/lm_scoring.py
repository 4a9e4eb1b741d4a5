"""Score texts with an n-gram model of the corpus, represented as a weighted automaton with failure arcs.

The representation follows Allauzen et al., "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Smoothing uses a Dirichlet prior based on the next shorter context, as in MacKay and
Peto, "A Hierarchical Dirichlet Language Model" (1995):

    P(word | context) = (count(context word) + m * P(word | shorter context)) / (count(context) + m)

The prior mass m grows with the context's count, as does the number of distinct words that follow it. No
n-grams are pruned. Each document block gets only the part of the automaton reachable from its texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from roadlake.llm.batches import segment_sums
from roadlake.llm.documents import texts_for_python
from roadlake.llm.ngram_counts import (
    END_TOKEN,
    NgramTrie,
    count_ngrams,
    deserialize_block,
)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for estimating probabilities from n-gram counts.

    Attributes:
        pseudo_count: Added to every unigram count, including one extra entry for all out-of-vocabulary words.
        prior_mass, prior_growth: A context seen c times has mass m = prior_mass * c ** prior_growth.
    """

    pseudo_count: float = 0.5
    prior_mass: float = 10.0
    prior_growth: float = 0.75


def score_texts(
    docs: DataFrame,
    trains: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each full text with an n-gram model of the given `order`, trained on rows where `trains` is true.

    Tokens are ASCII-lowercased words followed by one end token. The result has `doc_id`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, and the text's log10 probability under the
    unigram model (`base_score`) and the full model (`score`).

    A null or empty text has only the end token. Duplicate rows and rows with null ids are each counted
    and scored. Without training text every score is 0, and empty input returns no rows. A task holds about
    `block_bytes` of text, or one larger document; this does not affect the result. N-grams are keyed by
    62-bit hashes, so among n n-grams a given one collides and shares its count with probability n / 2**62.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = texts_for_python(
        docs, "doc_id", coalesce(trains, lit(False)).alias("trains")
    )
    ngram_counts = count_ngrams(texts, order, block_bytes)
    score_fn = partial(
        _score_block, order, smoothing, ngram_counts.tokens, ngram_counts.types
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)])
    return ngram_counts.blocks.applyInArrow(score_fn, schema)


def _score_block(
    order: int,
    smoothing: Smoothing,
    tokens: int,
    types: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    docs = deserialize_block(block["docs"][0])
    ngrams = NgramTrie(docs, order)
    counts = ngrams.total_counts(answers)
    automaton = BackoffAutomaton(ngrams, counts, smoothing, tokens, types)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": segment_sums(counts[ngrams.tokens + 1] > 0, ngrams.offsets),
            "train_tokens": np.full(len(docs), tokens),
            "base_score": segment_sums(
                automaton.arc_weight[ngrams.tokens], ngrams.offsets
            ),
            "score": segment_sums(automaton.traverse(ngrams.tokens), ngrams.offsets),
        }
    )


class BackoffAutomaton:
    """Weighted automaton with a state per training context and an arc per word observed after that context.

    Every state except the empty context 0 has a failure arc to its next shorter context, weighted by
    the probability mass reserved for unseen words. State 0 has an arc for every word, and those arcs are
    stored first. Weights are log10 probabilities.
    """

    def __init__(
        self,
        ngrams: NgramTrie,
        counts: np.ndarray,
        smoothing: Smoothing,
        tokens: int,
        types: int,
    ) -> None:
        self.order = len(ngrams.level_offsets) - 1
        self.vocabulary = ngrams.vocabulary
        context_counts = counts[: ngrams.level_offsets[-2]]
        mass = (
            smoothing.prior_mass
            * np.maximum(context_counts, 1) ** smoothing.prior_growth
        )
        self.failure = ngrams.suffix
        self.failure_weight = np.log10(mass / (context_counts + mass))

        probs = (counts + smoothing.pseudo_count) / (
            tokens + smoothing.pseudo_count * (types + 1)
        )
        target = np.zeros(len(counts), np.int64)
        for length, (start, end) in enumerate(pairwise(ngrams.level_offsets), start=1):
            parent = ngrams.parent[start:end]
            suffix = ngrams.suffix[start:end]
            if length > 1:
                probs[start:end] = (
                    counts[start:end] + mass[parent] * probs[suffix]
                ) / (counts[parent] + mass[parent])
            is_state = (
                (length < self.order)
                & (counts[start:end] > 0)
                & ((length == 1) | (ngrams.word[start:end] != END_TOKEN))
            )
            target[start:end] = np.where(
                is_state, np.arange(start, end), target[suffix]
            )

        arcs = 1 + np.flatnonzero((counts[1:] > 0) | (ngrams.parent[1:] == 0))
        self.arc_code = (
            ngrams.parent[arcs].astype(np.int64) * self.vocabulary + ngrams.word[arcs]
        )
        self.arc_weight = np.log10(probs[arcs])
        self.arc_target = target[arcs]

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's weight in a left-to-right traversal. An end token resets to the start-of-text state.

        The traversal is vectorized over lanes of consecutive tokens. A state depends on at most `order - 1`
        tokens, so each lane starts that many tokens early to reach its own segment in the correct state.
        """
        overlap = self.order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (overlap, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=END_TOKEN,
        )
        state = np.zeros(num_lanes, np.int64)
        weights = np.zeros((overlap + _LANE_TOKENS, num_lanes))
        for step, weight in enumerate(weights):
            state = self._advance(state, padded[step::_LANE_TOKENS][:num_lanes], weight)
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(
        self, state: np.ndarray, word: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Back off until an arc matches `word` and return its target state. Adds arc weights to `weight` in place."""
        arc = word.astype(np.int64)
        pending = np.flatnonzero(state)
        while len(pending):
            code = state[pending] * self.vocabulary + word[pending]
            arc_idx = np.minimum(
                np.searchsorted(self.arc_code, code), len(self.arc_code) - 1
            )
            is_match = self.arc_code[arc_idx] == code
            arc[pending[is_match]] = arc_idx[is_match]
            unmatched = pending[~is_match]
            weight[unmatched] += self.failure_weight[state[unmatched]]
            state[unmatched] = self.failure[state[unmatched]]
            pending = unmatched[state[unmatched] > 0]
        weight += self.arc_weight[arc]
        return self.arc_target[arc]
