"""Pack documents, in order, into fixed-capacity training sequences.

The token ids of all documents form one stream, and dynamic programming chooses the split points.
Each padding token costs one, a split between documents is free, and a split inside a document
incurs a penalty: a small one at a sentence boundary, a large one inside a sentence that is too
long to keep intact.
"""

import bisect
import itertools
import os
import re
from collections import deque
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from gaugeworks.llm.support.arrays import (
    to_binary_array,
    factorize,
    to_list_array,
    lengths_to_offsets,
    owner,
    concat_ranges,
)
from gaugeworks.llm.support.blocks import Batches, limit_arrow_batches, rebatch_by_size
from gaugeworks.llm.support.rows import text_or_empty
from gaugeworks.llm.support.shards import shard_by_range
from gaugeworks.llm.support.word_cache import WordCache

SHARD_BYTES = 128 << 20
CHUNK_BYTES = 2 << 20

_SENTENCE_END_PATTERN = "[.!?…。！？][\"')\\]»”’]*"
_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and split penalties, with penalties measured in padding tokens.

    Only sentences longer than ``long_sentence`` tokens may be split internally, at every ``stride``-th token.
    """

    capacity: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    long_sentence: int = 128
    stride: int = 8

    def __post_init__(self):
        if not 1 <= self.stride <= self.long_sentence <= self.capacity:
            raise ValueError("the rules need 1 <= stride <= long_sentence <= capacity")


def find_optimal_splits(
    positions: list[int], penalties: list[int], capacity: int, goes_on: bool = False
) -> list[int]:
    """Return the minimum-cost subset of ascending ``positions``, with both endpoints and gaps of at most ``capacity``.

    Padding is total capacity minus the token count, and the token count is fixed, so each sequence
    simply costs its capacity. The best predecessor of a split is then a sliding-window minimum,
    which a monotonic queue yields in constant time. Set ``goes_on`` if more input follows: the
    space left in the last sequence will be filled later and is not counted as padding.
    """
    predecessors, costs, queue = [0], [0], deque([0])
    for index in range(1, len(positions)):
        while positions[index] - positions[queue[0]] > capacity:
            queue.popleft()
        predecessors.append(queue[0])
        costs.append(cost := costs[queue[0]] + capacity + penalties[index])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    split_indices = [len(positions) - 1]
    if goes_on:
        candidates = range(
            bisect.bisect_left(positions, positions[-1] - capacity), split_indices[0]
        )
        split_indices.append(
            min(candidates, key=lambda index: costs[index] - positions[index])
        )
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


@dataclass(frozen=True)
class _Stream:
    """Token ids of consecutive documents. ``bounds[0]`` is negative if the first one starts before this stream."""

    ids: np.ndarray
    documents: pa.Array
    bounds: np.ndarray
    sentence_ends: np.ndarray

    def __add__(self, other: "_Stream") -> "_Stream":
        return _Stream(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.documents, other.documents]),
            np.concatenate([self.bounds[:-1], other.bounds + len(self.ids)]),
            np.concatenate([self.sentence_ends, other.sentence_ends + len(self.ids)]),
        )

    def rest(self, start: int) -> "_Stream":
        first_doc = int(owner(self.bounds, start))
        ends = self.sentence_ends[self.sentence_ends > start]
        return _Stream(
            self.ids[start:].copy(),
            self.documents[first_doc:],
            self.bounds[first_doc:] - start,
            ends - start,
        )

    def cuts(self, config: PackingConfig, goes_on: bool) -> np.ndarray:
        doc_boundaries = self.bounds.clip(0)
        boundaries, _ = factorize(np.concatenate([doc_boundaries, self.sentence_ends]))
        lengths = np.diff(boundaries)
        n_mid_sentence = np.where(
            lengths > config.long_sentence, (lengths - 1) // config.stride, 0
        )
        mid_sentence = np.repeat(
            boundaries[:-1], n_mid_sentence
        ) + config.stride * concat_ranges(1, n_mid_sentence)
        positions = np.sort(np.concatenate([boundaries, mid_sentence]))
        penalties = np.full(len(positions), config.mid_sentence_penalty)
        penalties[np.searchsorted(positions, boundaries)] = config.sentence_penalty
        penalties[np.searchsorted(positions, doc_boundaries)] = 0
        return np.array(
            find_optimal_splits(
                positions.tolist(), penalties.tolist(), config.capacity, goes_on
            )
        )

    def pieces(self, splits: np.ndarray, first_sequence_id: int) -> pa.RecordBatch:
        piece_bounds = np.union1d(splits, self.bounds.clip(0, splits[-1]))
        starts = piece_bounds[:-1]
        doc_indices = owner(self.bounds, starts)
        sequence_indices = owner(splits, starts)
        columns = {
            "id": self.documents.take(doc_indices),
            "start": starts - self.bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(self.bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
        return pa.record_batch(
            {**columns, "ids": to_binary_array(self.ids, piece_bounds)}
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, batching words to reduce calls. The tokenizer must have a newline token."""
    word_bytes = words.to_numpy(zero_copy_only=False)
    batches = (
        b"\n".join([*word_bytes[start : start + 256], b""]).decode()
        for start in range(0, len(word_bytes), 256)
    )
    ids = np.concatenate(
        [np.array(_ids(tokenizer, text), np.uint32) for text in batches]
    )
    newline_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
    return to_list_array(
        np.delete(ids, newline_indices),
        lengths_to_offsets(np.diff(newline_indices, prepend=-1) - 1),
    )


class _DocumentEncoder:
    """Encodes documents as a token stream. If the tokenizer drops whitespace, each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each task has one core, and every extra tokenizer thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's one,\ttwo  2.\n\nThree "
        per_word_ids = [
            token for word in probe.split() for token in _ids(self._tokenizer, word)
        ]
        self._by_word = _ids(self._tokenizer, probe) == per_word_ids
        if self._by_word:
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            self._cache = WordCache(partial(_encode_words, self._tokenizer))

    def _word_by_word(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = self._cache.encode(words)
        ends_sentence = pc.match_substring_regex(
            words.dictionary, f"{_SENTENCE_END_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        return (
            ids,
            offsets[word_lists.offsets.to_numpy()],
            offsets[1:][ends_sentence[words.indices.to_numpy()]],
        )

    def _text_by_text(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sentence_ends, bounds = [], [], [0]
        for text in texts.to_pylist():
            encoded = self._tokenizer.encode(text, add_special_tokens=False)
            end_offsets = [
                match.end()
                for match in re.finditer(rf"{_SENTENCE_END_PATTERN}(?=\s)", text)
            ]
            sentence_ends.append(
                bounds[-1]
                + np.searchsorted([start for start, _ in encoded.offsets], end_offsets)
            )
            ids.append(np.array(encoded.ids, np.uint32))
            bounds.append(bounds[-1] + len(encoded))
        return np.concatenate(ids), np.array(bounds), np.concatenate(sentence_ends)

    def read(self, batch: pa.RecordBatch) -> _Stream:
        ids, bounds, sentence_ends = (
            self._word_by_word if self._by_word else self._text_by_text
        )(batch["text"])
        doc_indices = owner(bounds, sentence_ends)
        # Exclude the split point between a document's last sentence and its end token to keep them together.
        inner_ends = (sentence_ends + doc_indices)[sentence_ends != bounds[doc_indices]]
        terminated_ids = np.insert(ids, bounds[1:], self._end_id)
        return _Stream(
            terminated_ids, batch["id"], bounds + np.arange(len(bounds)), inner_ends
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``. A piece holds ``length`` of the
    document's ``doc_tokens`` tokens, beginning at ``start``, as little-endian uint32 ``ids``. It is
    placed at ``offset`` in sequence ``sequence_id``. Sorting by sequence and offset yields the
    documents in id order. Sequence ids are increasing, not consecutive, and the same on any cluster.

    Shards are packed independently. Within a shard, splits are optimal for each chunk of text, and
    a chunk's last sequence is carried over to the next chunk, which keeps task memory bounded.

    Null or empty text is encoded as just ``end_id``, and long text spans multiple sequences. Every
    row is packed, including duplicates; null ids sort first, and ties are broken by a hash of the
    text. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    limit_arrow_batches(docs.sparkSession)

    def pack_partition(batches: Batches) -> Batches:
        encoder = _DocumentEncoder(tokenizer_json, end_id)
        carryover = None
        sequence_id = TaskContext.get().partitionId() << 32
        for batch, next_batch in itertools.pairwise(
            itertools.chain(rebatch_by_size(batches, portion_bytes), [None])
        ):
            stream = (
                encoder.read(batch)
                if carryover is None
                else carryover + encoder.read(batch)
            )
            # Arrow's allocator would otherwise retain the memory used to split the text, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            splits = stream.cuts(config, goes_on=next_batch is not None)
            if next_batch is not None:
                splits, carryover = splits[:-1], stream.rest(splits[-2])
            yield stream.pieces(splits, sequence_id)
            sequence_id += len(splits) - 1

    input_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    sharded_df = shard_by_range(
        input_df, [F.col("id"), F.xxhash64("text")], F.octet_length("text"), shard_bytes
    )
    utf8_df = sharded_df.withColumn("text", F.make_valid_utf8("text"))
    return utf8_df.mapInArrow(
        pack_partition, f"id {input_df.dtypes[0][1]}, {_PIECE_SCHEMA}"
    ).withColumnRenamed("id", id_column)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and pad to ``capacity``, unless ``n_tokens`` is a power of two."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = F.rpad("ids", 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
