"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

All training n-grams are counted, with no pruning. The automaton for a large corpus does not fit
on a single machine, so each block of documents receives the counts of its own n-grams, builds
only the part of the automaton that its texts can reach, and traverses it from left to right.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.llm.arrays import factorize_hashes, concat_ranges, mix64
from routelake.llm.blocks import Blocks
from routelake.llm.words import HASH_MULTIPLIERS, WordBatch
from routelake.llm.workspace import TempWorkspace, store

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)

# End-of-sequence (EOS) token appended to every text. It is also the context of the first word.
_EOS_HASH = np.uint64(0x5851F42D4C957F2D)
_ROOT_STATE = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    Unigrams use additive smoothing, ``(c + added) / (N + added * (V + 1))``, with all
    out-of-vocabulary words mapped to one extra token. Given a context ``h``, the probability is
    ``(c(h w) + a * P(w | shorter h)) / (c(h) + a)``, where ``a = strength * c(h) ** growth`` models
    the expected number of distinct words after a context with that count. Both distributions sum
    to one.
    """

    added: float = 0.5
    strength: float = 16.0
    growth: float = 0.7


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train a model on the rows matching ``learn_from``, and score all rows with it.

    Tokens are the words of ``text``, with A-Z lower-cased, followed by an EOS token. They are
    identified by 64-bit hashes. Returns one row per input row with:

    - ``doc_id``, and ``held_out``: true if ``learn_from`` is false or null for the row;
    - ``n_tokens``, and ``n_known``: how many of those tokens are in the training vocabulary;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score`` and ``score``: the text's log10 probability under the unigram model and under
      the n-gram model of the given ``order``, respectively;
    - ``perplexity``: the per-token perplexity under the n-gram model.

    A null text is treated as empty and has only the EOS token. Duplicate rows are each counted and
    scored. With no training rows, every token is out of vocabulary and both scores are 0. Other
    columns are ignored, and empty input returns no rows. Each text is scored in full by a single
    task, regardless of length.
    """
    if order < 2:
        raise ValueError("a backoff automaton needs an order of 2 or more")
    held_out = ~F.coalesce(learn_from, F.lit(False))
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").alias("text"),
        held_out.alias("held_out"),
    )
    with TempWorkspace(documents.sparkSession) as workspace:
        blocks = Blocks.of(texts, workspace)
        ngram_counts = [
            blocks.count(partial(_extract_weighted_ngrams, n))
            for n in range(1, order + 1)
        ]
        train_tokens, vocab_size = ngram_counts[0].summary()
        mass = train_tokens + smoothing.added * (vocab_size + 1)
        scores = store(
            blocks.map(
                partial(_score_block, smoothing, mass), _SCORE_SCHEMA, *ngram_counts
            )
        )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


class _TokenStream:
    """A block's texts concatenated into one stream of hashed tokens."""

    def __init__(self, texts: pa.Array):
        words = WordBatch(texts, fold_case=True)
        self.hashes = np.insert(words.hashes, words.first[1:], _EOS_HASH)
        self.counts = words.counts + 1
        self.first = words.first[:-1] + np.arange(len(self.counts))
        self.positions = concat_ranges(0, self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash key of each n-gram in the stream."""
        keys = self.hashes
        for _ in range(n - 1):
            keys = mix64(
                np.roll(keys, 1) * np.uint64(HASH_MULTIPLIERS[0]) + self.hashes
            )
        ends = np.flatnonzero(self.positions >= n - 2)
        return ends, keys[ends]


class _NgramAutomaton:
    """The part of the backoff automaton that is reachable from one block's tokens.

    The root is the empty context, and each known n-gram shorter than the model order is a state.
    Each n-gram is also an arc leaving the state of its context. A state's failure arc drops the
    first word of the context and carries the state's backoff weight.
    """

    def __init__(
        self, tokens: _TokenStream, totals: tuple, smoothing: Smoothing, mass: float
    ):
        self.order = len(totals)
        count = np.concatenate([[0], *totals])
        prior = smoothing.strength * np.maximum(count, 1) ** smoothing.growth
        context, self.failure, label = np.zeros((3, len(count)), np.int32)
        probability = (count + smoothing.added) / mass

        # Nodes are numbered by n-gram length and then by key, matching the order of ``totals``.
        lower_order_nodes = np.full(len(tokens.hashes), _ROOT_STATE, np.int32)
        offset = 1
        for n, ngram_counts in enumerate(totals, 1):
            ends, keys = tokens.ngrams(n)
            nodes = offset + factorize_hashes(keys)[1].astype(np.int32)
            if n == 1:
                self.labels = nodes
            context[nodes], self.failure[nodes] = (
                lower_order_nodes[ends - 1],
                lower_order_nodes[ends],
            )
            label[nodes] = self.labels[ends]
            if n > 1:
                order_slice = slice(offset, offset + len(ngram_counts))
                backoff_mass = (
                    prior[context[order_slice]] * probability[self.failure[order_slice]]
                )
                probability[order_slice] = (ngram_counts + backoff_mass) / (
                    count + prior
                )[context[order_slice]]
            lower_order_nodes[ends] = nodes
            max_order_offset = offset
            offset = offset + len(ngram_counts)

        self.is_known = count > 0
        self.log_probability = np.log10(probability)
        self.failure_weight = np.log10(prior / (count + prior))
        self.nodes = np.flatnonzero(self.is_known).astype(np.int32)
        self.targets = np.where(
            self.nodes < max_order_offset, self.nodes, self.failure[self.nodes]
        )
        eos_node = self.labels[-1]
        self.targets[label[self.nodes] == eos_node] = eos_node
        self.arcs = pd.Index(_hash_arcs(context[self.nodes], label[self.nodes]))

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token in the stream.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so reading those as a warm-up gives each lane the correct start state.
        """
        n_tokens = len(self.labels)
        warmup_tokens = self.order - 1
        lane_starts = np.arange(0, n_tokens, _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE, np.int32)
        weights = [
            self._step(states, self.labels[(lane_starts + step) % n_tokens])
            for step in range(-warmup_tokens, _LANE_TOKENS)
        ]
        return np.stack(weights[warmup_tokens:], axis=1).ravel()[:n_tokens]

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each lane's state by one label, in place, and return the summed arc weights."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            arcs = self.arcs.get_indexer(
                _hash_arcs(states[active_lanes], labels[active_lanes])
            )
            matched = active_lanes[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = active_lanes[arcs < 0]
            weights[matched] += self.log_probability[self.nodes[matched_arcs]]
            states[matched] = self.targets[matched_arcs]
            at_root = states[unmatched] == _ROOT_STATE
            weights[unmatched[at_root]] += self.log_probability[_ROOT_STATE]
            active_lanes = unmatched[~at_root]
            weights[active_lanes] += self.failure_weight[states[active_lanes]]
            states[active_lanes] = self.failure[states[active_lanes]]
        return weights


def _hash_arcs(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return mix64(states.astype(np.uint64) << 32 | labels.astype(np.uint64))


def _extract_weighted_ngrams(
    n: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and their training weights.

    Held-out texts are included with zero weight because their n-gram counts must still be looked up.
    """
    tokens = _TokenStream(rows["text"])
    ends, keys = tokens.ngrams(n)
    is_training = ~rows["held_out"].to_numpy(zero_copy_only=False)
    return keys, np.repeat(is_training, tokens.counts)[ends]


def _score_block(
    smoothing: Smoothing, mass: float, rows: pa.RecordBatch, *totals: np.ndarray
) -> list:
    tokens = _TokenStream(rows["text"])
    automaton = _NgramAutomaton(tokens, totals, smoothing, mass)
    per_token = (
        automaton.is_known[automaton.labels].astype(np.int64),
        automaton.log_probability[automaton.labels],
        automaton.traverse(),
    )
    per_text = [np.add.reduceat(values, tokens.first) for values in per_token]
    return [rows["doc_id"], rows["held_out"], tokens.counts, *per_text]
