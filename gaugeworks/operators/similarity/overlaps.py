"""Exact Jaccard distances for candidate pairs, without replicating a set once per pair.

Similar sets tend to share the same lowest candidate id (the anchor). Pairs are therefore batched by
anchor, and each set is shuffled once to each batch that needs it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.operators.similarity.buckets import Sides
from gaugeworks.plans.shaping import partitions_to_avoid_spill
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import store

PAIRS_PER_BATCH = 10_000
_PAIRS_PER_TASK = 1_000_000
_SETS_PER_TASK = 25_000


def _assign_batches(anchored_pairs: DataFrame, n_batches: int) -> DataFrame:
    """Assign each pair to a ``batch``, splitting the pairs of a skewed ``anchor`` into square tiles."""
    n_splits = F.ceil(F.sqrt(F.count("*") / PAIRS_PER_BATCH)).alias("parts")
    skewed_anchors = broadcast_if_small(
        anchored_pairs.groupBy("anchor").agg(n_splits).filter("parts > 1")
    )
    tile_coords = [
        F.pmod(F.hash(id_col), F.coalesce("parts", F.lit(1)))
        for id_col in ("id_a", "id_b")
    ]
    batch_id = F.pmod(F.xxhash64("anchor", *tile_coords), F.lit(n_batches))
    return anchored_pairs.join(skewed_anchors, "anchor", "left").select(
        batch_id.alias("batch"), "id_a", "id_b"
    )


def _jaccard_distances(
    sets: pa.ListArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute distances between the sorted, non-empty sets at the given indices. ``right_indices`` must be sorted."""
    elements = sets.flatten().to_numpy()
    sizes = np.diff(sets.offsets).astype(np.int64)
    end_offsets = np.cumsum(sizes)
    intersection_sizes = np.empty(len(left_indices))
    for right_index, start, n_pairs in zip(
        *np.unique(right_indices, return_index=True, return_counts=True)
    ):
        right_set = elements[
            end_offsets[right_index] - sizes[right_index] : end_offsets[right_index]
        ]
        left_sets = sets.take(left_indices[start : start + n_pairs])
        left_elements = left_sets.values.to_numpy()
        is_shared = (
            right_set.take(right_set.searchsorted(left_elements), mode="clip")
            == left_elements
        )
        intersection_sizes[start : start + n_pairs] = np.add.reduceat(
            is_shared, left_sets.offsets.to_numpy()[:-1], dtype=int
        )
    return 1 - intersection_sizes / (
        sizes[left_indices] + sizes[right_indices] - intersection_sizes
    )


def verify_candidate_pairs(
    pairs: DataFrame, groups: Sides, threshold: float
) -> DataFrame:
    """Return the group ``pairs`` whose exact ``distance`` is below ``threshold``, with each group's member ids.

    Each group's ``value`` must be a sorted, non-empty array of distinct numbers.
    """
    spark = pairs.sparkSession
    side_by_suffix = {"a": 0, "b": groups.right_number}

    def verify_batch(candidates: pa.Table, sets: pa.Table) -> pa.Table:
        for suffix, side in side_by_suffix.items():
            row_indices = np.flatnonzero(sets["side"].to_numpy() == side)
            index_lookup = pa.table(
                {f"id_{suffix}": sets["id"].take(row_indices), suffix: row_indices}
            )
            candidates = candidates.join(
                index_lookup, f"id_{suffix}", join_type="inner", use_threads=False
            )
        candidates = candidates.sort_by("b")
        distances = _jaccard_distances(
            sets["value"].combine_chunks(),
            candidates["a"].to_numpy(),
            candidates["b"].to_numpy(),
        )
        matches = candidates.append_column("distance", [distances]).filter(
            pc.less(distances, threshold)
        )
        id_arrays = {
            f"{name}_{suffix}": sets[name].take(matches[suffix])
            for suffix in side_by_suffix
            for name in ("id", "ids")
        }
        return pa.table({**id_arrays, "distance": matches["distance"]})

    anchored_pairs = store(
        pairs.withColumn("anchor", F.min("id_a").over(Window.partitionBy("id_b"))),
        "candidates",
    )
    all_sets = groups.numbered().together("side", "id", "ids", "value")
    n_pairs = anchored_pairs.count()
    n_partitions = max(
        partitions_to_avoid_spill(spark, all_sets.count(), _SETS_PER_TASK),
        math.ceil(n_pairs / _PAIRS_PER_TASK),
    )
    batched_pairs = _assign_batches(
        anchored_pairs, max(n_partitions, math.ceil(n_pairs / PAIRS_PER_BATCH))
    )
    batched_pairs = batched_pairs.repartition(n_partitions, "batch")
    set_refs = [
        F.struct(F.lit(side).alias("of"), F.col(f"id_{suffix}").alias("id"))
        for suffix, side in side_by_suffix.items()
    ]
    required_ids = batched_pairs.select(
        F.col("batch").alias("to"), F.inline(F.array(*set_refs))
    ).distinct()
    joined_sets = all_sets.repartition(n_partitions, "id").join(
        required_ids.repartition(n_partitions, "id").hint("merge"), "id"
    )
    # Compare sides by subtraction: a plain equality would become a join key and shuffle the sets again.
    batched_sets = (
        joined_sets.filter(F.col("side") - F.col("of") == 0)
        .drop("of")
        .repartition(n_partitions, "to")
    )
    id_cols = [
        F.col(name).alias(f"{name}_{suffix}")
        for suffix in side_by_suffix
        for name in ("id", "ids")
    ]
    schema = all_sets.select(
        *id_cols, F.lit(0.0).alias("distance")
    ).schema.simpleString()
    return (
        batched_pairs.groupBy("batch")
        .cogroup(batched_sets.groupBy("to"))
        .applyInArrow(verify_batch, schema)
    )
