"""Word embeddings stored in a DataFrame, so that the vocabulary can be of any size.

Skip-gram implicitly factorises the pointwise mutual information (PMI) of words and their contexts
(Levy and Goldberg, 2014). This module computes and factorises that matrix directly. Each word's row of
positive PMI values is hashed, with random signs, into a fixed-width sketch that preserves angles, and
the sketches are projected onto their leading singular vectors. Only the sketches' Gram matrix and
the distinct word frequencies are collected to the driver, and the result is deterministic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import safe_divide
from gaugeworks.functions.text import terms
from gaugeworks.functions.vectors import dot, dot_product
from gaugeworks.learning.batches import (
    iter_group_indices,
    rebatch_by_item_count,
    pack_int_columns,
    find_run_starts,
    unpack_int_columns,
)
from gaugeworks.learning.cooccurrence import (
    SKETCH_WIDTH,
    TERMS_PER_BLOCK,
    compute_word_sketches,
)
from gaugeworks.learning.fitting import NoTrainingData
from gaugeworks.operators.aggregates import count_by
from gaugeworks.operators.matrix import gram
from gaugeworks.operators.ordering import top_k
from gaugeworks.plans.shaping import shuffle_partitions
from gaugeworks.plans.workspace import store

SHARD_BYTES = 96 << 20


def _to_term_keys(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    keys = F.transform(terms("text"), lambda word: F.xxhash64(word))
    return texts.select(*passthrough_cols, F.coalesce(keys, F.array()).alias("keys"))


def _build_postings(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index per block and ``shard``: distinct term ``keys``, document ``ids`` and term counts."""
    for block in rebatch_by_item_count(batches, "keys", TERMS_PER_BLOCK):
        # Pad empty documents with an out-of-vocabulary key so that they still appear in the output.
        offsets = block["keys"].offsets.to_numpy()
        lengths = np.diff(offsets)
        padded_keys = np.insert(
            block["keys"].flatten().to_numpy(),
            offsets[1:][lengths == 0] - offsets[0],
            0,
        )
        encoded = pa.array(padded_keys).dictionary_encode()
        doc_indices = np.repeat(np.arange(len(block)), lengths.clip(1))
        pair_codes, counts = np.unique(
            encoded.indices.to_numpy() * np.int64(len(block)) + doc_indices,
            return_counts=True,
        )
        (term_indices, doc_indices), keys = (
            np.divmod(pair_codes, len(block)),
            encoded.dictionary.to_numpy(),
        )
        for shard, pair_indices in iter_group_indices((keys % n_shards)[term_indices]):
            shard_docs, local_doc_indices = np.unique(
                doc_indices[pair_indices], return_inverse=True
            )
            ids = pa.ListArray.from_arrays(
                [0, len(shard_docs)], block["id"].take(shard_docs)
            )
            packed = pack_int_columns(
                np.diff(
                    term_indices[pair_indices], prepend=term_indices[pair_indices[0]]
                )
                > 0,
                local_doc_indices,
                counts[pair_indices],
            )
            distinct_keys = keys[
                term_indices[pair_indices][find_run_starts(term_indices[pair_indices])]
            ]
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "keys": [distinct_keys],
                    "ids": ids,
                    "postings": [packed],
                }
            )


def _sum_shard_vectors(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document ``id`` with its token count ``n`` and vector sum ``total`` within a shard.

    The word vector rows must be sorted by key and precede the postings.
    """
    shard_keys, shard_vectors = [np.empty(0, np.int64)], [np.zeros((1, size))]
    for batch in batches:
        n_words = batch["postings"].null_count
        if n_words:
            shard_keys.append(batch["key"][:n_words].to_numpy())
            shard_vectors.append(
                batch["vector"][:n_words].flatten().to_numpy().reshape(-1, size)
            )
        if n_words < len(batch) and len(shard_keys) > 1:
            shard_keys, shard_vectors = [np.concatenate(shard_keys)], [
                np.concatenate(shard_vectors)
            ]
        for keys, ids, packed in zip(
            *(batch[name][n_words:] for name in ("keys", "ids", "postings"))
        ):
            left, right = (
                shard_keys[0].searchsorted(keys.values.to_numpy(), side)
                for side in ("left", "right")
            )
            components = shard_vectors[0][np.where(left < right, right, 0)].T.copy()
            term_deltas, doc_indices, counts = unpack_int_columns(packed.as_py(), 3)
            term_indices, counts = np.cumsum(term_deltas), counts.astype(float)
            totals = np.column_stack(
                [
                    np.bincount(doc_indices, component[term_indices] * counts)
                    for component in components
                ]
            )
            arrow_totals = pa.ListArray.from_arrays(
                np.arange(len(totals) + 1, dtype=np.int32) * size, totals.ravel()
            )
            yield pa.record_batch(
                {
                    "id": ids.values,
                    "n": np.bincount(doc_indices, counts),
                    "total": arrow_totals,
                }
            )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with ``word`` and ``vector`` columns."""

    words: DataFrame

    def save(self, path: str) -> None:
        """Write the table as Parquet."""
        self.words.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "WordVectors":
        """Load a table written by :meth:`save`."""
        return cls(
            SparkSession.active()
            .read.schema("word string, vector array<double>")
            .parquet(path)
        )

    def nearest(self, word: str, k: int) -> DataFrame:
        """Return the ``k`` other words with the highest cosine ``similarity`` to ``word``, ranked in ``position``."""
        query_row = self.words.filter(F.col("word") == word).first()
        if query_row is None:
            raise ValueError(f"{word!r} has no vector")
        norm_product = F.sqrt(
            dot_product("vector", "vector", len(query_row.vector))
        ) * float(np.linalg.norm(query_row.vector))
        candidates_df = self.words.filter(F.col("word") != word)
        scored_df = candidates_df.select(
            "word",
            safe_divide(dot("vector", query_row.vector), norm_product).alias(
                "similarity"
            ),
        )
        return top_k(scored_df, [F.desc(F.round("similarity", 9)), "word"], k)

    def text_means(self, texts: DataFrame) -> DataFrame:
        """Return each ``id`` with the mean word ``vector`` of its ``text``, counting unknown terms as zero vectors.

        Vectors are sharded by the 64-bit hash of their word. Term counts are shuffled to the shards, which
        emit one partial sum per document. This avoids replicating a vector for each occurrence of its word.
        """
        spark = texts.sparkSession
        size = self.words.select(F.size("vector")).first()[0]
        n_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.words.count() * size * 8 / SHARD_BYTES),
        )
        id_type = texts.schema["id"].dataType.simpleString()
        schema = (
            f"shard bigint, keys array<bigint>, ids array<{id_type}>, postings binary"
        )
        postings_df = _to_term_keys(texts, "id").mapInArrow(
            partial(_build_postings, n_shards), schema
        )
        vectors_df = self.words.selectExpr(
            "xxhash64(word) AS key",
            f"pmod(xxhash64(word), {n_shards}) AS shard",
            "vector",
        )
        combined_df = vectors_df.unionByName(postings_df, allowMissingColumns=True)
        sharded_df = combined_df.repartitionById(n_shards, F.col("shard").cast("int"))
        sums_df = sharded_df.sortWithinPartitions(F.asc_nulls_last("key")).mapInArrow(
            partial(_sum_shard_vectors, size),
            f"id {id_type}, n double, total array<double>",
        )
        means = [F.sum(F.col("total")[dim]) / F.sum("n") for dim in range(size)]
        return (
            sums_df.repartition(shuffle_partitions(spark), "id")
            .groupBy("id")
            .agg(F.array(*means).alias("vector"))
        )


def count_words(texts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return each lower-cased ``word`` that occurs at least ``min_count`` times, with its count ``n``."""
    counts_df = count_by(texts.select(F.explode(terms("text")).alias("word")), "word")
    vocabulary = store(counts_df.filter(F.col("n") >= min_count), "vocabulary")
    if vocabulary.isEmpty():
        raise NoTrainingData(f"no term occurs {min_count} times")
    return vocabulary


def _make_projector(basis: np.ndarray) -> Callable[[str, str], Column]:
    """Build a UDF that L2-normalises sparse sketches (indices and values) and projects them onto ``basis``."""

    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        dense = np.zeros((len(indices), SKETCH_WIDTH))
        row_indices = np.repeat(np.arange(len(indices)), np.diff(indices.offsets))
        dense[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
        projected = (
            dense / np.linalg.norm(dense, axis=1, keepdims=True).clip(1e-9) @ basis
        )
        return pa.ListArray.from_arrays(
            np.arange(len(dense) + 1, dtype=np.int32) * basis.shape[1],
            projected.ravel(),
        )

    return F.arrow_udf(project, "array<double>")


def learn_word_vectors(
    texts: DataFrame, vocabulary: DataFrame, size: int = 32, window: int = 2
) -> WordVectors:
    """Learn a vector for each word from :func:`count_words`, using up to ``window`` context words on each side.

    A word that has no positive PMI with any context word gets a zero vector.
    """
    if not 1 <= size <= SKETCH_WIDTH:
        raise ValueError(f"size must lie between 1 and {SKETCH_WIDTH}, not {size}")
    sketches_df = compute_word_sketches(_to_term_keys(texts), vocabulary, window)
    gram_matrix = gram(
        sketches_df,
        _make_projector(np.eye(SKETCH_WIDTH))("slots", "values"),
        SKETCH_WIDTH,
    )
    basis = np.linalg.eigh(gram_matrix)[1][:, ::-1][:, :size]
    basis *= np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(size)])
    return WordVectors(
        sketches_df.select(
            "word", _make_projector(basis)("slots", "values").alias("vector")
        )
    )
