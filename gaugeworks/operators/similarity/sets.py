"""Jaccard similarity search over sets, represented as arrays whose order and duplicates are ignored."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.ordering import top_k
from gaugeworks.operators.similarity.buckets import (
    Sides,
    bundle_copies,
    expand_group_pairs,
    meet_in_any_table,
    required_trials,
)
from gaugeworks.operators.similarity.overlaps import verify_candidate_pairs
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import store
from gaugeworks.sources.files import from_rows

_SKETCH_WORDS = 3
_SKETCH_BITS = 64 * _SKETCH_WORDS
_DETAIL_WORDS = 9
# Sets are hashed in blocks of about this many elements, so that each block fits in the CPU cache.
_MEMBERS_PER_BLOCK = 1 << 15


def jaccard_neighbors(sets: DataFrame, query: Sequence[str], k: int = 2) -> DataFrame:
    """Return the ``k`` non-empty string sets nearest to ``query`` by Jaccard distance, using an exact scan."""
    query_rows = [(element, True) for element in set(query)]
    query_df = broadcast_if_small(
        from_rows(sets.sparkSession, query_rows, "member string, shared boolean")
    )
    intersection_size = F.count("shared")
    distances = (
        sets.select("id", F.explode(F.array_distinct("value")).alias("member"))
        .join(query_df, "member", "left")
        .groupBy("id")
        .agg(
            (
                1
                - intersection_size
                / (F.count("*") + len(query_rows) - intersection_size)
            ).alias("distance")
        )
    )
    return top_k(distances, ["distance", "id"], k)


def _min_hashes(sets: pa.ListArray, multipliers: np.ndarray) -> np.ndarray:
    """Compute MinHash values: the minimum product modulo ``2**32`` per non-empty set of hashes and odd multiplier."""
    elements = sets.flatten().to_numpy().astype(np.uint32) | np.uint32(1)
    offsets = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    min_hashes = np.empty((len(sets), len(multipliers)), np.uint32)
    block_bounds = np.unique(
        [
            *np.searchsorted(offsets, range(0, offsets[-1], _MEMBERS_PER_BLOCK)),
            len(sets),
        ]
    )
    for start, end in zip(block_bounds, block_bounds[1:]):
        block = elements[offsets[start] : offsets[end]]
        local_offsets = offsets[start:end] - offsets[start]
        for index, multiplier in enumerate(multipliers):
            min_hashes[start:end, index] = np.minimum.reduceat(
                block * multiplier, local_offsets
            )
    return min_hashes


def _make_signature_udf(
    n_bands: int, length: int, seed: int
) -> Callable[[str], Column]:
    """Build a UDF that maps each set to its signature: the sketch's 64-bit words, followed by one key per LSH band."""
    rng = np.random.default_rng(seed)
    n_hashes = max(n_bands * length, _SKETCH_BITS)
    multipliers = rng.integers(0, 2**32, n_hashes, np.uint32) | np.uint32(1)
    mixers = rng.integers(0, 2**64, n_hashes, np.uint64) | np.uint64(1)

    def compute_signatures(sets: pa.Array) -> pa.Array:
        mixed_hashes = (_min_hashes(sets, multipliers) * mixers).view(np.int64)
        sketches = np.packbits(mixed_hashes[:, :_SKETCH_BITS] < 0, axis=1).view(
            np.int64
        )
        band_keys = (
            mixed_hashes[:, : n_bands * length]
            .reshape(len(sets), n_bands, length)
            .sum(axis=2)
        )
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * (_SKETCH_WORDS + n_bands)
        return pa.ListArray.from_arrays(
            offsets, np.hstack([sketches, band_keys]).ravel()
        )

    return F.arrow_udf(compute_signatures, "array<bigint>")


def _make_extended_sketch_udf(seed: int) -> Callable[[str], Column]:
    """Build a UDF that computes additional sketch words for each set, using hashes independent of the signature."""
    rng = np.random.default_rng([seed, 1])
    multipliers = rng.integers(0, 2**32, 64 * _DETAIL_WORDS, np.uint32) | np.uint32(1)
    mixers = rng.integers(0, 2**64, 64 * _DETAIL_WORDS, np.uint64) | np.uint64(1)

    def compute_extended_sketches(sets: pa.Array) -> pa.Array:
        words = np.packbits(
            (_min_hashes(sets, multipliers) * mixers).view(np.int64) < 0, axis=1
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * _DETAIL_WORDS, words.ravel()
        )

    return F.arrow_udf(compute_extended_sketches, "array<bigint>")


def _band_keys_and_sketches(bundles: DataFrame) -> DataFrame:
    """Return each group's band ``keys``, plus the set size and sketch needed to filter out false positives."""
    words = [F.col("signature")[n] for n in range(_SKETCH_WORDS)] + [
        F.col("detail")[n] for n in range(_DETAIL_WORDS)
    ]
    sketch_cols = [word.alias(f"sketch{n}") for n, word in enumerate(words)]
    band_keys = F.slice("signature", _SKETCH_WORDS + 1, F.size("signature"))
    return store(
        bundles.select(
            "id", F.size("value").alias("size"), *sketch_cols, band_keys.alias("keys")
        ),
        "outlines",
    )


def _sketch_threshold(similarity: float) -> tuple[int, float]:
    """Return the maximum Hamming distance allowed between sketches, and the pass probability at ``similarity``.

    A sketch holds one bit of each MinHash value (Li and König, 2010), and two such bits differ with
    probability ``(1 - similarity) / 2``. The threshold is 3.5 standard deviations above the mean.
    """
    mismatch_prob = (1 - similarity) / 2
    max_distance = math.floor(
        _SKETCH_BITS * mismatch_prob
        + 3.5 * math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
    )
    binomial_probs = (
        math.comb(_SKETCH_BITS, n)
        * mismatch_prob**n
        * (1 - mismatch_prob) ** (_SKETCH_BITS - n)
        for n in range(max_distance + 1)
    )
    return max_distance, sum(binomial_probs)


def _hamming_distance(n_words: int) -> Column:
    return F.expr(
        " + ".join(
            f"bit_count(sketch{word}_a ^ sketch{word}_b)" for word in range(n_words)
        )
    )


def _similarity_prefilter(similarity: float) -> Column:
    """Build a predicate that checks whether two sets could reach ``similarity``, given their sizes and sketches.

    The short sketch has a fixed false positive rate on unrelated pairs. The full sketch rejects those
    pairs, and allows six standard deviations so that the loss of recall is negligible.
    """
    max_short_distance, _ = _sketch_threshold(similarity)
    n_words = _SKETCH_WORDS + _DETAIL_WORDS
    mismatch_prob = (1 - similarity) / 2
    max_full_distance = math.ceil(
        64 * n_words * mismatch_prob
        + 6 * math.sqrt(64 * n_words * mismatch_prob * (1 - mismatch_prob))
    )
    sizes_compatible = F.least("size_a", "size_b") >= similarity * F.greatest(
        "size_a", "size_b"
    )
    return (
        sizes_compatible
        & (_hamming_distance(_SKETCH_WORDS) <= max_short_distance)
        & (_hamming_distance(n_words) <= max_full_distance)
    )


def _group_identical_sets(df: DataFrame) -> DataFrame:
    """Hash the elements and group identical non-empty sets. Sets are large, so only likely duplicates are shuffled."""
    element_hashes = F.sort_array(
        F.array_distinct(F.transform("value", lambda element: F.xxhash64(element)))
    )
    set_hash = F.when(F.size("value") > 0, F.xxhash64("value"))
    hashed_df = store(
        df.select("id", element_hashes.alias("value")).withColumn("digest", set_hash),
        "sets",
    ).dropna(subset="digest")
    duplicate_hashes = broadcast_if_small(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique_sets = hashed_df.join(duplicate_hashes, "digest", "left_anti").select(
        "id", F.array("id").alias("ids"), "value"
    )
    return unique_sets.union(
        store(
            bundle_copies(hashed_df.join(duplicate_hashes, "digest", "left_semi")),
            "copies",
        )
    )


@dataclass(frozen=True)
class MinHashing:
    """MinHash LSH for finding pairs of non-empty sets with a Jaccard distance below ``threshold``.

    A pair at the threshold is found with probability ``recall``, accounting for the sketch prefilter.
    Closer pairs have higher recall, and identical sets always match. Whether a pair is found depends
    only on its two sets and these settings. Elements are compared by their 64-bit hashes.

    Sets with similarity ``s`` collide in a band with probability ``s ** band_length``. Large datasets
    need longer bands to limit false positives, and therefore more bands to reach the same recall.
    """

    threshold: float = 0.6
    recall: float = 0.85
    band_length: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"threshold must lie strictly between 0 and 1, not {self.threshold}"
            )
        if (
            not 0
            < self.recall
            < (max_recall := _sketch_threshold(1 - self.threshold)[1])
        ):
            raise ValueError(
                f"recall must lie strictly between 0 and {max_recall:.4f}, not {self.recall}"
            )

    def sign(self, sets: DataFrame) -> DataFrame:
        """Group identical sets and compute each group's ``signature`` and extended sketch."""
        similarity = 1 - self.threshold
        n_bands = required_trials(
            similarity**self.band_length, self.recall / _sketch_threshold(similarity)[1]
        )
        signature = _make_signature_udf(n_bands, self.band_length, self.seed)("value")
        return _group_identical_sets(sets).withColumns(
            {
                "signature": signature,
                "detail": _make_extended_sketch_udf(self.seed)("value"),
            }
        )

    def close_pairs(self, bundles: Sides) -> DataFrame:
        """Find similar pairs among the groups from :meth:`sign`, with their exact ``distance``.

        Only ids, sizes and sketches are shuffled to the buckets; the full sets are fetched for candidate pairs.
        """
        candidate_pairs = meet_in_any_table(
            bundles.map(_band_keys_and_sketches),
            bundles.each_pair_once() & _similarity_prefilter(1 - self.threshold),
        )
        return verify_candidate_pairs(candidate_pairs, bundles, self.threshold)


def minhash_join(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float = 0.6,
    recall: float = 0.85,
    band_length: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run an approximate Jaccard similarity join using :class:`MinHashing`."""
    hashing = MinHashing(threshold, recall, band_length, seed)
    bundles = Sides(left, right).map(hashing.sign)
    return expand_group_pairs(hashing.close_pairs(bundles), bundles)
