"""Per-task word cache that encodes each distinct word once instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeworks.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from gaugeworks.llm.support.blocks import rebatch_by_size

CACHE_BYTES = 48 << 20

_BYTES_PER_CALL = 1 << 19


class _VariableLengthBuffer:
    """Append-only storage for variable-length items. Never reallocates; unused capacity takes no physical memory."""

    def __init__(self, capacity: int, dtype: type):
        self._values = np.empty(capacity, dtype)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self.n_items = 0

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._values[: self._offsets[self.n_items]],
            self._offsets[: self.n_items + 1],
        )

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        start = self._offsets[self.n_items]
        self._values[start : start + len(values)] = values
        self._offsets[self.n_items : self.n_items + len(offsets)] = start + offsets
        self.n_items += len(offsets) - 1


class WordCache:
    """Memoizes ``encode``, a function that maps words to lists of 32-bit token ids.

    Words are looked up by hash and then compared to rule out collisions. There is no eviction: a full
    cache already holds the frequent words, and the rest are re-encoded in every batch they appear in.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = CACHE_BYTES
    ):
        self._encode, self._room = encode, capacity
        self._words = _VariableLengthBuffer(capacity, np.uint8)
        self._ids = _VariableLengthBuffer(capacity, np.uint32)
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def _find(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the cache hits in ``words`` and their rows in the cache buffers."""
        hash_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[hash_order])
        candidates = hash_order[positions < len(self._rows)]
        rows = self._rows[positions[positions < len(self._rows)]]
        cached_words = to_binary_array(
            *flatten_lists(to_list_array(*self._words.items()).take(rows))
        )
        is_match = pc.equal(cached_words, words.take(candidates)).to_numpy(
            zero_copy_only=False
        )
        return candidates[is_match], rows[is_match]

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.ListArray) -> None:
        if not len(words) or words.nbytes + ids.nbytes > self._room:
            return
        self._room -= words.nbytes + ids.nbytes
        hash_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[hash_order])
        self._hashes = np.insert(self._hashes, positions, hashes[hash_order])
        self._rows = np.insert(self._rows, positions, self._words.n_items + hash_order)
        self._words.extend(*flatten_bytes(words))
        self._ids.extend(*flatten_lists(ids))

    def encode(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offset of each word."""
        unique_words = words.dictionary.cast(pa.binary())
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        hits, rows = self._find(unique_words, hashes)
        misses = np.flatnonzero(np.bincount(hits, minlength=len(unique_words)) == 0)
        new_words = unique_words.take(misses)
        batches = rebatch_by_size(
            [pa.record_batch({"text": new_words})], _BYTES_PER_CALL
        )
        cached_ids = to_list_array(*self._ids.items()).take(rows)
        token_ids = pa.concat_arrays(
            [cached_ids, *[self._encode(batch["text"]) for batch in batches]]
        )
        self._remember(new_words, hashes[misses], token_ids[len(hits) :])
        word_to_row = np.argsort(np.concatenate([hits, misses])).astype(np.int32)
        return flatten_lists(token_ids.take(word_to_row[words.indices.to_numpy()]))
