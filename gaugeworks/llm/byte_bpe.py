"""Byte-level BPE encoding and decoding by a file of ranks in the tiktoken format.

A text is cut into pieces by a pattern. A piece starts as single bytes, and the adjacent pair that
forms the token of lowest rank is merged, leftmost first, until no pair forms a token. A segment
tree over the byte positions keeps that pair at its root; a merge changes only its own two leaves
and that of the live neighbour before it, so a piece of n bytes takes O(n log n) steps.

Ids are kept as little-endian unsigned 32-bit integers in a binary column, the form that training
loaders map into memory.
"""

import base64
import itertools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from gaugeworks.llm.support.blocks import Batches, rebatch_by_size
from gaugeworks.llm.support.word_cache import WordCache

# Contractions, words, numbers, other signs and white space: the pattern that the public rank files were made with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 4 << 20

Ranks = dict[bytes, int]

# A tree node is ``rank << 32 | position``, so the minimum is the lowest rank and, among equals, the leftmost.
_POSITION_MASK = (1 << 32) - 1
_NO_RANK = (1 << 31) - 1
_MIN_VECTORIZED_PIECES = 24


def read_ranks(path: str) -> Ranks:
    """The tokens of a file with lines ``<base64 bytes> <rank>``. Every single byte must be a token."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """The ids that are left of one piece when nothing more can be merged."""
    size = len(piece)
    width = 1 << (len(piece) - 1).bit_length()
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    tree = [_NO_RANK << 32] * (2 * width)

    def refresh(position: int, live: bool = True) -> None:
        paired = live and after[position] < size
        rank = (
            ranks.get(piece[position : after[after[position]]], _NO_RANK)
            if paired
            else _NO_RANK
        )
        node = width + position
        tree[node] = rank << 32 | position
        while node := node >> 1:
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    for position in range(size):
        refresh(position)
    while tree[1] >> 32 != _NO_RANK:
        left = tree[1] & _POSITION_MASK
        right = after[left]
        after[left], before[after[right]] = after[right], left
        refresh(right, live=False)
        refresh(left)
        if left:
            refresh(before[left])
    starts = [0]
    while starts[-1] < size:
        starts.append(after[starts[-1]])
    return [ranks[piece[start:end]] for start, end in itertools.pairwise(starts)]


class _Vocabulary:
    """The ranks as arrays: the id of each byte, the token of each pair of ids, and the bytes of each id."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_RANK])
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary())

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        found = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._merged[found].reshape(left.shape) << 32 | positions

    def merge_side_by_side(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Like :func:`merge_piece` for many pieces of up to ``width`` bytes: one tree each, stepping together."""
        data, offsets = flatten_bytes(pieces)
        count, stride = len(pieces), width + 1
        grid = np.full((count, stride), _NO_RANK)
        ids = grid.ravel()
        ids[concat_ranges(np.arange(count) * stride, np.diff(offsets))] = self.byte_ids[
            data
        ]
        after = np.tile(np.arange(1, stride + 1), count)
        before = np.tile(np.arange(-1, width), count)
        trees = np.empty((count, 2 * width), np.int64)
        trees[:, width:] = self._leaves(grid[:, :-1], grid[:, 1:], np.arange(width))
        levels = [width >> depth for depth in range(1, width.bit_length())]
        for level in levels:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.ravel()

        def update(
            roots: np.ndarray, positions: np.ndarray, value: np.ndarray | int
        ) -> None:
            node = positions + width
            nodes[roots + node] = value
            for _ in levels:
                value = np.minimum(value, nodes[roots + (node ^ 1)])
                node = node >> 1
                nodes[roots + node] = value

        busy = np.arange(count)
        while len(busy := busy[trees[busy, 1] >> 32 != _NO_RANK]):
            best, row, roots = trees[busy, 1], busy * stride, busy * 2 * width
            left = best & _POSITION_MASK
            right = after[row + left]
            following = after[row + right]
            ids[row + left], ids[row + right] = best >> 32, _NO_RANK
            after[row + left], before[row + following] = following, left
            update(roots, right, _NO_RANK << 32)
            for live in (left, before[row + left].clip(0)):
                update(
                    roots,
                    live,
                    self._leaves(ids[row + live], ids[row + after[row + live]], live),
                )
        left_over = grid != _NO_RANK
        return to_list_array(
            grid[left_over].astype(np.uint32), lengths_to_offsets(left_over.sum(axis=1))
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece. A piece that is a token is that token, whatever merging would give."""
        whole = np.array(
            [self.ranks.get(piece, -1) for piece in pieces.to_pylist()], np.int64
        )
        widths = np.where(
            whole < 0, 2 ** np.ceil(np.log2(np.diff(flatten_bytes(pieces)[1]))), 0
        ).astype(np.int64)
        tokens = whole[whole >= 0].astype(np.uint32)
        encoded = [to_list_array(tokens, np.arange(len(tokens) + 1))]
        for width in np.unique(widths[whole < 0]).tolist():
            alike = pieces.filter(widths == width)
            if len(alike) >= _MIN_VECTORIZED_PIECES:
                encoded.append(self.merge_side_by_side(alike, width))
            else:
                merged = [merge_piece(piece, self.ranks) for piece in alike.to_pylist()]
                encoded.append(pa.array(merged, pa.list_(pa.uint32())))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )


class _Codec:
    """Encodes and decodes the portions of one task."""

    def __init__(self, vocabulary: _Vocabulary, pattern: str):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(pattern)
        self._cache = WordCache(self._encode_stretches)

    def _encode_stretches(self, stretches: pa.Array) -> pa.ListArray:
        matches = pa.array(
            map(self._pattern.findall, stretches.cast(pa.string()).to_pylist()),
            pa.list_(pa.string()),
        )
        pieces = matches.flatten().cast(pa.binary()).dictionary_encode()
        ids, offsets = flatten_lists(
            self._vocabulary.encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(ids, offsets[matches.offsets.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            # Under this pattern, a space beside a printable ASCII character always starts a piece.
            printable = (data > 0x20) & (data < 0x7F)
            is_cut[1:-2] = (data[1:-1] == 0x20) & (printable[:-2] | printable[2:])
            is_cut[bounds[bounds > 0] - 1] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        ids, offsets = self._cache.encode(
            to_binary_array(data, cuts).dictionary_encode()
        )
        return to_binary_array(ids, offsets[np.searchsorted(cuts, bounds)])

    def decode(self, packed: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(packed)
        if (bounds % 4).any():
            raise ValueError("ids take four bytes each")
        tokens = self._vocabulary.tokens.take(data.view("<u4"))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        decoded, offsets = flatten_bytes(tokens)
        return to_binary_array(decoded, offsets[bounds // 4])


def _apply_codec_steps(
    rows: DataFrame,
    ranks: Ranks,
    pattern: str,
    **steps: Callable[[_Codec, pa.Array], pa.Array],
) -> DataFrame:
    """Feed the second of two columns through the steps in turn, and keep the first and every step's output."""
    vocabulary, (id_name, id_type) = _Vocabulary(ranks), rows.dtypes[0]

    def convert(batches: Batches) -> Batches:
        codec = _Codec(vocabulary, pattern)
        for portion in rebatch_by_size(batches, CHUNK_BYTES):
            columns = {"id": portion["id"]}
            value = portion["text"]
            for name, step in steps.items():
                columns[name] = value = step(codec, value)
            yield pa.record_batch(columns)

    schema = ", ".join([f"id {id_type}", *[f"{name} binary" for name in steps]])
    return (
        rows.toDF("id", "text")
        .mapInArrow(convert, schema)
        .withColumnRenamed("id", id_name)
    )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each row's id and the token ``ids`` of its whole text, without special tokens and without a shuffle.

    The ``pattern`` must have no capturing group and no empty match. A null or empty text has no
    ids, and bytes that are not UTF-8 are read as U+FFFD. Every row gives one row, also with a null
    or repeated id; other columns are ignored.
    """
    return _apply_codec_steps(
        docs.select(id_column, F.make_valid_utf8(text)),
        ranks,
        pattern,
        ids=_Codec.encode,
    )


def decode(
    encoded: DataFrame, ranks: Ranks, id_column: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Each row's id and the ``decoded`` bytes of its ids; null ids give none, and an unknown id fails the job."""
    return _apply_codec_steps(
        encoded.select(id_column, ids), ranks, SPLIT_PATTERN, decoded=_Codec.decode
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The ``ids`` of :func:`encode` and the ``decoded`` bytes of :func:`decode` in one pass, to audit a vocabulary."""
    rows = docs.select(id_column, F.make_valid_utf8(text))
    return _apply_codec_steps(
        rows, ranks, pattern, ids=_Codec.encode, decoded=_Codec.decode
    )
