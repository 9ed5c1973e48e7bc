"""PageRank. Ranks start at 1 and are never normalized; the rank of dangling vertices is not redistributed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import safe_divide
from gaugeworks.operators.graph.links import (
    is_self_loop,
    laid_out,
    iterate,
    iterate_until_converged,
    with_self_loops,
)
from gaugeworks.plans.skew import allow_skew_split

# The fraction of rank propagated along outgoing edges, and the base rank added to each vertex.
DAMPING_FACTOR = 0.85
RESET_PROBABILITY = 0.15


def _normalize_outgoing_weights(edges: DataFrame) -> DataFrame:
    """Merge parallel edges and compute each edge's ``share`` of its source's total outgoing weight."""
    merged_edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    outgoing_totals = allow_skew_split(
        merged_edges.groupBy("src").agg(F.sum("weight").alias("total"))
    )
    return merged_edges.join(outgoing_totals, "src").select(
        "src", "dst", safe_divide("weight", "total").alias("share")
    )


def _normalize_weights_for_all_vertices(
    edges: DataFrame, vertices: DataFrame | None
) -> DataFrame:
    weighted_edges = with_self_loops(edges.withColumn("weight", F.lit(1.0)))
    if vertices is not None:
        weighted_edges = weighted_edges.union(vertices.select("id", "id", F.lit(0.0)))
    return _normalize_outgoing_weights(weighted_edges)


def _next_rank() -> Column:
    return RESET_PROBABILITY + DAMPING_FACTOR * F.sum(F.col("rank") * F.col("share"))


def pagerank_links(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run basic PageRank over distinct edges, dropping vertices that receive no contributions."""
    distinct_edges = (
        edges.select("src", "dst").distinct().withColumn("weight", F.lit(1.0))
    )
    with laid_out(_normalize_outgoing_weights(distinct_edges)) as graph:
        initial_ranks = (
            graph.edges.select(F.col("src").alias("id"))
            .distinct()
            .withColumn("rank", F.lit(1.0))
        )
        return iterate(
            initial_ranks,
            lambda ranks: graph.gather(ranks, rank=_next_rank()),
            iterations,
        )


def pagerank_static(
    edges: DataFrame, iterations: int = 10, vertices: DataFrame | None = None
) -> DataFrame:
    """Return each vertex's ``rank`` after a fixed number of iterations, counting duplicate edges separately.

    Pass ``vertices`` to include isolated vertices.
    """
    with laid_out(_normalize_weights_for_all_vertices(edges, vertices)) as graph:
        initial_ranks = graph.looped_vertices().withColumn("rank", F.lit(1.0))
        return iterate(
            initial_ranks,
            lambda ranks: graph.gather(ranks, rank=_next_rank()),
            iterations,
        )


def pagerank_converged(
    edges: DataFrame,
    tolerance: float = 0.001,
    max_iterations: int = 400,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`pagerank_static`, but iterate until every rank changes by less than ``tolerance``.

    The relative error of each rank is then at most ``tolerance / RESET_PROBABILITY``: 0.7% by default.
    """
    has_changed = F.abs(F.col("rank") - F.col("previous")) >= tolerance
    with laid_out(_normalize_weights_for_all_vertices(edges, vertices)) as graph:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return graph.gather(
                ranks,
                rank=_next_rank(),
                previous=F.max(F.when(is_self_loop(), F.col("rank"))),
            )

        initial_ranks = graph.looped_vertices().withColumn("rank", F.lit(1.0))
        return iterate_until_converged(
            initial_ranks, update_ranks, has_changed, max_iterations, "PageRank"
        ).drop("previous")
