"""Power iteration clustering (Lin and Cohen, 2010).

A vertex's ``score`` starts as its total affinity, and each iteration replaces it with the weighted
mean of its neighbors' scores. Scores converge much faster within a well-connected group than across
groups. They are then normalized to sum to 1 and split into clusters, numbered by ascending score.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import is_finite
from gaugeworks.operators.graph.affinities import compute_power_iteration_scores
from gaugeworks.operators.graph.links import (
    with_reverse_edges,
    is_self_loop,
    laid_out,
    iterate,
)
from gaugeworks.plans.skew import allow_skew_split
from gaugeworks.plans.workspace import freeze

_MAX_SPLIT_CANDIDATES = 4096
_MAX_REFINEMENTS = 20


def _run_power_iteration(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute the score of each ``id``. Expects one weighted incoming edge per neighbor."""
    weighted_mean = F.sum(F.col("score") * F.col("weight")) / F.sum("weight")
    with laid_out(edges) as graph:
        initial_scores = graph.edges.groupBy(F.col("dst").alias("id")).agg(
            F.sum("weight").alias("score")
        )
        return iterate(
            initial_scores,
            lambda state: graph.gather(state, score=weighted_mean),
            iterations,
        )


def _find_optimal_splits(counts: np.ndarray, sums: np.ndarray, k: int) -> list[int]:
    """Return the bin indices that split a histogram into ``k`` ranges with the lowest within-range sum of squares."""
    counts, sums = (np.append(0, np.cumsum(values)) for values in (counts, sums))
    objective = np.append(0.0, np.full(len(counts) - 1, -np.inf))
    backpointers = []
    for _ in range(k):
        prev_objective = objective
        objective = np.full(len(counts), -np.inf)
        best_starts = np.zeros(len(counts), int)
        for end in range(1, len(counts)):
            candidates = prev_objective[:end] + (sums[end] - sums[:end]) ** 2 / (
                counts[end] - counts[:end]
            )
            objective[end], best_starts[end] = candidates.max(), candidates.argmax()
        backpointers.append(best_starts)
    splits = [len(counts) - 1]
    for best_starts in reversed(backpointers[1:]):
        splits.append(int(best_starts[splits[-1]]))
    return splits[:0:-1]


def _assign_cluster(boundaries: list[float]) -> Column:
    return sum(
        ((F.col("score") >= boundary).cast("int") for boundary in boundaries),
        F.when(F.isnotnull("score"), 0),
    )


def _find_cluster_boundaries(
    scores: DataFrame, low: float, high: float, k: int
) -> list[float]:
    """Find up to ``k - 1`` boundaries, each midway between the mean scores of adjacent clusters.

    Dynamic programming over a histogram gives approximate boundaries; passes over the exact scores refine them.
    """
    score = F.col("score")
    bin_index = F.floor((score - low) / (high - low) * _MAX_SPLIT_CANDIDATES).alias(
        "slot"
    )
    bins = np.array(
        sorted(
            scores.groupBy(bin_index)
            .agg(F.min(score), F.count("*"), F.sum(score - low))
            .collect()
        )
    )
    boundaries = candidates = bins[
        _find_optimal_splits(bins[:, 2], bins[:, 3], min(k, len(bins))), 1
    ].tolist()
    sizes_seen = set()
    for _ in range(_MAX_REFINEMENTS):
        _, sizes, means = zip(
            *sorted(
                scores.groupBy(_assign_cluster(candidates))
                .agg(F.count("*"), F.avg(score))
                .collect()
            )
        )
        if len(sizes) <= len(candidates):
            break
        boundaries = candidates
        candidates = [(lower + upper) / 2 for lower, upper in zip(means, means[1:])]
        if sizes in sizes_seen:
            break
        sizes_seen.add(sizes)
    return boundaries


def _cluster_scores(scores: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    low, high, total = scores.agg(
        F.min("score"), F.max("score"), F.sum("score")
    ).first()
    normalized = scores.withColumn("score", F.col("score") / F.lit(total))
    has_variance = total is not None and low / total < high / total
    boundaries = (
        _find_cluster_boundaries(normalized.dropna(), low / total, high / total, k)
        if has_variance
        else []
    )
    return normalized.withColumn("cluster", _assign_cluster(boundaries))


def power_iteration_clustering(
    edges: DataFrame, k: int = 2, iterations: int = 15
) -> DataFrame:
    """Return each vertex's ``score`` and ``cluster``, using at most ``k`` clusters and treating edges as undirected.

    Self-loops and edges with a non-positive or non-finite weight are ignored.
    """
    valid_edges = edges.filter(
        ~is_self_loop() & is_finite("weight") & (F.col("weight") > 0)
    )
    affinities = (
        with_reverse_edges(valid_edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    return _cluster_scores(_run_power_iteration(affinities, iterations), k)


def cluster_by_affinity(
    points: DataFrame,
    width: int,
    k: int,
    iterations: int = 15,
    min_affinity: float = 0.001,
) -> DataFrame:
    """Cluster ``(id, value)`` points by Gaussian affinity. Isolated points get a null ``score`` and ``cluster``.

    Identical vectors always have the same score, so they are collapsed into one vertex whose edges
    are weighted by the duplicate count. Even a large group of duplicates therefore adds no edges.
    """
    vector_counts = freeze(points.groupBy("value").agg(F.count("*").alias("copies")))
    vector_scores = allow_skew_split(
        compute_power_iteration_scores(vector_counts, width, iterations, min_affinity)
    )
    return _cluster_scores(
        freeze(points.join(vector_scores, "value", "left").select("id", "score")), k
    )
