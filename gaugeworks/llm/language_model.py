"""Document scoring with an n-gram model trained on the corpus and evaluated as a weighted backoff automaton.

The model keeps every n-gram of the training documents, so it is as large as the corpus and is
never collected on one machine. Each block of text looks up the corpus counts of its own n-grams and builds
the part of the automaton that its documents can reach, which gives the same scores as the full model.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995). With ``h'`` the history ``h`` without
its oldest word, ``N`` the number of training tokens and ``V`` the vocabulary size::

    P(w | h) = (c(h w) + strength * P(w | h')) / (c(h) + strength)
    P(w)     = (c(w) + 1) / (N + V + 1)
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.support.arrays import (
    factorize,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64_hash,
)
from gaugeworks.llm.support.blocks import pack_blocks
from gaugeworks.llm.support.counting import (
    KeyCounts,
    compute_corpus_totals,
    map_with_totals,
    count_keys,
)
from gaugeworks.llm.support.rows import text_or_empty
from gaugeworks.plans.workspace import store

BLOCK_BYTES = 6 << 20

_END = 0
_ROOT = 0
_TOKENS_PER_LANE = 128
# Unigrams use 64-bit hashes. Higher-order n-grams, which make up the bulk of the shuffle, use 56 bits.
_LONG_GRAM_BITS = np.uint64(0xFFFF_FFFF_FFFF_FF00)
_SCORES = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton whose states are n-gram histories.

    An arc consumes a word, and a failure arc drops the oldest word and applies a backoff weight.
    ``arcs`` holds the sorted keys ``state << 32 | word``. Weights are log10 probabilities. An
    out-of-vocabulary word gets ``unknown_weight`` and leaves the automaton at the root.
    """

    arcs: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    unknown_weight: float
    history: int

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word each and return the weights of the paths taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] << 32 | words[pending]
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            pending = pending[sort_order]
            arc_idx = np.searchsorted(self.arcs, keys)
            has_arc = self.arcs[arc_idx] == keys
            matched = pending[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arc_idx[has_arc]]
            states[matched] = self.arc_targets[arc_idx[has_arc]]
            at_root = states[pending] == _ROOT
            weights[pending[at_root]] += self.unknown_weight
            pending = pending[~at_root]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the weight of each word in a left-to-right traversal.

        The stream is split into lanes that advance in lockstep. A state depends on at most ``history``
        words, so each lane starts that many words early to reach the correct state before scoring.
        """
        n_lanes = math.ceil(len(words) / _TOKENS_PER_LANE)
        padded = np.pad(
            words, (self.history, n_lanes * _TOKENS_PER_LANE - len(words)), mode="edge"
        )
        states = np.full(n_lanes, _ROOT)
        lane_starts = np.arange(n_lanes) * _TOKENS_PER_LANE
        step_weights = [
            self.step(states, padded[lane_starts + n])
            for n in range(self.history + _TOKENS_PER_LANE)
        ]
        return np.column_stack(step_weights[self.history :]).ravel()[: len(words)]


class _Stream:
    """A block's documents as one token sequence. Each end token is also the next document's initial history.

    Document ``n`` occupies positions ``ends[n] + 1`` through ``ends[n + 1]``.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = np.diff(flatten_bytes(split.flatten())[1]) > 0
        words = split.flatten().cast(pa.binary()).filter(is_word).dictionary_encode()
        doc_offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        self.ends = doc_offsets + np.arange(len(doc_offsets))
        self.tokens = np.insert(words.indices.to_numpy() + 1, doc_offsets, _END)
        self.word_keys = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *words.dictionary.to_pylist()]),
            np.uint64,
        )

    def long_grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hash keys of the n-grams of each order from 2 to ``order``."""
        positions = np.arange(1, len(self.tokens), dtype=np.int32)
        keys = self.word_keys[self.tokens[:-1]]
        for _ in range(1, order):
            keys = splitmix64_hash(keys) + self.word_keys[self.tokens[positions]]
            yield positions, keys & _LONG_GRAM_BITS
            can_extend = self.tokens[positions] != _END
            positions = positions[can_extend] + 1
            keys = keys[can_extend]


def _count_ngrams(rows: pa.RecordBatch, order: int) -> Iterator[KeyCounts]:
    """Yield a block's n-gram counts by order. Held-out documents contribute lookup keys but no counts."""
    stream = _Stream(rows["text"])
    is_train = np.append(
        False,
        np.repeat(
            ~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(stream.ends)
        ),
    )
    yield count_keys(stream.word_keys, np.bincount(stream.tokens, is_train))
    for positions, keys in stream.long_grams(order):
        yield count_keys(keys, is_train[positions])


class _AutomatonBuilder:
    """Builds a block's automaton from its n-grams, lowest order first.

    Word ids start at 1, and word ``n`` leads from the root to state ``n``. Counts, probabilities, states
    and the mapping from end position to n-gram are kept only for the most recently added order.
    """

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        order: int,
        strength: float,
        normalizer: int,
    ):
        self._words = words
        self._order = order
        self._strength = strength
        self._mass = normalizer
        self._arcs = []
        self._failures = [(np.array([_ROOT], np.int32), np.zeros(1))]
        self._counts = counts
        self._chances = (counts + 1) / normalizer
        self._gram_at = words - 1
        root = np.full(len(counts), _ROOT, np.int32)
        self._connect(root, np.arange(1, len(counts) + 1, dtype=np.int32), root)

    def _connect(
        self, sources: np.ndarray, words: np.ndarray, backoff_states: np.ndarray
    ) -> None:
        """Add arcs for the n-grams seen in training. Highest-order n-grams reuse their backoff state."""
        self._states = backoff_states
        if len(self._failures) < self._order:
            self._states = sum(
                len(targets) for targets, _ in self._failures
            ) + np.arange(len(words), dtype=np.int32)
            self._failures.append(
                (
                    backoff_states,
                    np.log10(self._strength / (self._counts + self._strength)),
                )
            )
        seen = np.flatnonzero(self._counts)
        keys = sources[seen].astype(np.int64) << 32 | words[seen]
        seen = seen[np.argsort(keys)]
        keys.sort()
        resets_history = (words[seen] == self._words[0]) & (self._order > 1)
        targets = np.where(resets_history, words[seen], self._states[seen])
        self._arcs.append((keys, targets, np.log10(self._chances[seen])))

    def extend(
        self, positions: np.ndarray, ngram_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the n-grams of the next order, where ``ngram_ids[i]`` ends at ``positions[i]``."""
        ngram_ends = np.empty(len(counts), np.int32)
        ngram_ends[ngram_ids] = positions
        prefix = self._gram_at[ngram_ends - 1]
        suffix = self._gram_at[ngram_ends]
        self._gram_at[positions] = ngram_ids
        self._chances = self._chances[suffix] * self._strength
        self._chances += np.minimum(counts, self._counts[prefix])
        self._chances /= self._counts[prefix] + self._strength
        self._counts = counts
        self._connect(
            self._states[prefix], self._words[ngram_ends], self._states[suffix]
        )

    def finish(self) -> BackoffAutomaton:
        del self._counts, self._chances, self._gram_at, self._states
        self._arcs.append(
            ([np.iinfo(np.int64).max], np.array([_ROOT], np.int32), [0.0])
        )
        columns = map(np.concatenate, [*zip(*self._arcs), *zip(*self._failures)])
        return BackoffAutomaton(*columns, -math.log10(self._mass), self._order - 1)


def _build_automaton(
    stream: _Stream,
    words: np.ndarray,
    totals: Callable[[int], np.ndarray],
    order: int,
    strength: float,
    normalizer: int,
) -> BackoffAutomaton:
    # Arrow's allocator would otherwise retain the memory used for tokenization, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    builder = _AutomatonBuilder(words, totals(0), order, strength, normalizer)
    for kind, (positions, keys) in enumerate(stream.long_grams(order), 1):
        builder.extend(positions, factorize(keys)[1], totals(kind))
    return builder.finish()


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    strength: float = 500.0,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, ASCII-lowercased and followed by one end token. Returns each
    row's id, ``held_out``, ``n_tokens``, ``n_known`` (its tokens seen in training), ``train_tokens``
    and two log10 probabilities: ``base_score`` from the unigram model and ``score`` from the
    automaton. ``strength`` is the number of occurrences at which a history's own counts carry the
    same weight as the lower-order estimate.

    Null or empty text consists of the end token alone, and texts are never truncated. A null
    ``held_out`` is treated as true. Duplicate rows are counted and scored once per occurrence, regardless
    of id. Without training data, every score is 0. Other columns are ignored.
    """
    if order < 1 or strength <= 0:
        raise ValueError("order and strength must be positive")
    columns = [F.col(id_column), F.coalesce(held_out, F.lit(True)), text_or_empty(text)]
    df = docs.select(columns).toDF("id", "held_out", "text")
    # Sort so that a block that is lost or does not fit in memory is recomputed from the same rows.
    blocks = pack_blocks(df.sortWithinPartitions(df.columns), block_bytes).persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        corpus_totals = store(
            compute_corpus_totals(blocks, lambda block: _count_ngrams(block, order)),
            "n-gram-totals",
        )
        unigram_stats = (
            corpus_totals.filter("kind = 0")
            .agg(F.sum("n_occurrences"), F.sum("n_keys"))
            .first()
        )
        train_tokens, vocab_size = (value or 0 for value in unigram_stats)
        normalizer = train_tokens + vocab_size + 1

        def score_block(
            _: int, block: pa.RecordBatch, totals: Callable[[int], np.ndarray]
        ) -> pa.Table:
            stream = _Stream(block["text"])
            words = factorize(stream.word_keys)[1][stream.tokens] + 1
            weights = _build_automaton(
                stream, words, totals, order, strength, normalizer
            ).traverse(words)
            counts = totals(0)[words - 1]
            doc_starts = stream.ends[:-1] + 1
            scores = {
                "n_tokens": np.diff(stream.ends),
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / normalizer), doc_starts
                ),
                "score": np.add.reduceat(weights, doc_starts),
            }
            return pa.table(
                {"id": block["id"], "held_out": block["held_out"], **scores}
            )

        scored = map_with_totals(
            blocks, corpus_totals, score_block, f"id {df.dtypes[0][1]}, {_SCORES}"
        )
        return store(scored, "scores").withColumnRenamed("id", id_column)
    finally:
        blocks.unpersist()
