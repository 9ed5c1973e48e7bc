"""Power iteration on the Gaussian affinities between points, without materializing neighbour pairs.

Nearby points are grouped into blocks, which form a much smaller graph. Each iteration sends a block's
scores to its neighbouring blocks and recomputes the affinities between them, so storage and shuffle
size scale with the number of points rather than the number of pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.graph.links import is_self_loop, laid_out, iterate
from gaugeworks.operators.similarity.vectors import affinity_radius, build_block_graph


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets))[:-1])


def _near_bounding_box(
    points: np.ndarray, others: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask of the points (one per column) within ``radius`` of the bounding box of ``others`` on every axis."""
    low = others.min(axis=1, keepdims=True)
    high = others.max(axis=1, keepdims=True)
    return ((low - points <= radius) & (points - high <= radius)).all(axis=0)


def _compute_affinities(
    targets: np.ndarray, sources: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target indices, source indices and Gaussian affinities of all pairs within ``radius``."""
    squared_distances = np.zeros((targets.shape[1], sources.shape[1]))
    for target_coords, source_coords in zip(targets, sources):
        diffs = np.subtract.outer(target_coords, source_coords)
        squared_distances += np.square(diffs, out=diffs)
    pair_indices = np.flatnonzero(squared_distances <= radius * radius)
    return *np.divmod(pair_indices, sources.shape[1]), np.exp(
        squared_distances.take(pair_indices) / -2
    )


def _make_message_udf(n_dims: int, min_affinity: float) -> Callable[..., Column]:
    """Build a UDF for the message between two blocks: the target points' weighted score sums, then their weight sums."""
    radius = affinity_radius(min_affinity)

    def compute_message(
        sources: np.ndarray,
        counts: np.ndarray,
        scores: np.ndarray,
        targets: np.ndarray,
        same_block: bool,
    ) -> np.ndarray:
        sources, targets = (
            np.array(coords.reshape(-1, n_dims).T, float, order="C")
            for coords in (sources, targets)
        )
        senders = np.flatnonzero(_near_bounding_box(sources, targets, radius))
        receivers = np.flatnonzero(_near_bounding_box(targets, sources, radius))
        rows, columns, affinities = _compute_affinities(
            targets.take(receivers, 1), sources.take(senders, 1), radius
        )
        dst, src = receivers[rows], senders[columns]
        weights = (
            affinities
            * (affinities >= min_affinity)
            * (counts[src] - (same_block & (dst == src)))
        )
        return np.concatenate(
            [
                np.bincount(dst, terms, targets.shape[1])
                for terms in (weights * scores[src], weights)
            ]
        )

    def compute_batch(
        sources: pa.Array,
        counts: pa.Array,
        scores: pa.Array,
        targets: pa.Array,
        same_block: pa.Array,
    ) -> pa.Array:
        with np.errstate(over="ignore"):
            sums = list(
                map(
                    compute_message,
                    *map(_rows, (sources, counts, scores, targets)),
                    same_block.to_pylist(),
                )
            )
        offsets = np.cumsum([0, *map(len, sums)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0), *sums]))

    return F.arrow_udf(compute_batch, "array<double>")


def _sum_arrays(arrays: Column) -> Column:
    """Aggregate arrays by element-wise sum, sorting them first so the result does not depend on row order."""
    return F.aggregate(
        F.sort_array(F.collect_list(arrays)),
        F.lit(None).cast("array<double>"),
        lambda acc, x: F.coalesce(F.zip_with(acc, x, lambda a, b: a + b), x),
    )


def compute_power_iteration_scores(
    points: DataFrame, n_dims: int, iterations: int, min_affinity: float
) -> DataFrame:
    """Compute the ``score`` of each distinct ``value`` that has a neighbour, given its count in ``copies``."""
    blocks, pairs = build_block_graph(points, affinity_radius(min_affinity))
    src_blocks = blocks.selectExpr(
        "id AS src", "flatten(members.value) AS sources", "members.copies AS copies"
    )
    edges = pairs.join(
        blocks.selectExpr("id AS dst", "flatten(members.value) AS targets"), "dst"
    ).join(src_blocks, "src")
    sums = _sum_arrays(
        _make_message_udf(n_dims, min_affinity)(
            "sources", "copies", "score", "targets", is_self_loop()
        )
    )
    n_points = (F.size("sums") / 2).cast("int")
    score_sums = F.slice("sums", 1, n_points)
    weights = F.slice("sums", n_points + 1, n_points)
    means = F.zip_with(
        score_sums,
        weights,
        lambda total, weight: F.coalesce(F.try_divide(total, weight), F.lit(0.0)),
    )
    with laid_out(edges) as partitioned_edges:

        def step(state: DataFrame, score: Column = means) -> DataFrame:
            return partitioned_edges.gather(state, sums=sums).select(
                "id", score.alias("score")
            )

        initial_state = step(
            blocks.select(
                "id", F.array_repeat(F.lit(0.0), F.size("members")).alias("score")
            ),
            weights,
        )
        scored = iterate(initial_state, step, iterations).join(
            blocks.selectExpr("id", "members.value AS value"), "id"
        )
    return scored.select(F.inline(F.arrays_zip("value", "score"))).filter("score > 0")
