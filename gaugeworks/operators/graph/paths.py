"""Graph reachability: connected components, shortest paths and transitive closure."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.draws import random_bits
from gaugeworks.functions.numbers import is_finite
from gaugeworks.operators.graph.links import (
    ConvergenceError,
    with_reverse_edges,
    is_self_loop,
    laid_out,
    iterate,
    get_vertices,
    with_self_loops,
)
from gaugeworks.plans.skew import (
    broadcast_within_limit,
    plan_skew_tiles,
    broadcast_if_small,
    estimate_row_bytes,
    allow_skew_split,
    tiled_join,
)
from gaugeworks.plans.workspace import cached, freeze, store
from gaugeworks.sources.files import from_rows

_CONTRACTION_RADIUS = 4


def _elect_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's ``leader`` (the nearby vertex with the lowest random key) and the contracted edges."""
    edges_with_loops = with_self_loops(edges.withColumn("weight", F.lit(0.0))).drop(
        "weight"
    )
    elected_leader = F.min_by("leader", random_bits("leader", seed=seed))
    with laid_out(with_reverse_edges(edges_with_loops).distinct()) as graph:
        initial_leaders = graph.looped_vertices().withColumn("leader", F.col("id"))
        leaders = iterate(
            initial_leaders,
            lambda state: graph.gather(state, leader=elected_leader),
            _CONTRACTION_RADIUS,
        )
        contracted_edges = (
            graph.edges.filter("src < dst")
            .join(leaders.toDF("src", "src_leader"), "src")
            .join(leaders.toDF("dst", "dst_leader"), "dst")
            .select(F.col("src_leader").alias("src"), F.col("dst_leader").alias("dst"))
        )
        return leaders, freeze(contracted_edges.filter(~is_self_loop()).distinct())


def connected_components(edges: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Label each vertex with ``component``, the lowest id in its weakly connected component.

    Each iteration merges the vertices that elect the same leader (local contraction, Łącki et
    al., 2018). The graph shrinks by a constant factor each time, so even a long chain needs few
    iterations, and the later ones are very cheap.
    """
    levels, remaining_edges = [], edges
    while not levels or not remaining_edges.isEmpty():
        if len(levels) == max_iterations:
            raise ConvergenceError("connected components", max_iterations)
        leaders, remaining_edges = _elect_leaders(remaining_edges, seed=len(levels))
        levels.append(leaders)
    assignments = levels.pop()
    for level in reversed(levels):
        merged = level.join(assignments.toDF("leader", "final"), "leader", "left")
        assignments = merged.select("id", F.coalesce("final", "leader").alias("leader"))
    assignments = freeze(assignments)
    component_ids = allow_skew_split(
        assignments.groupBy("leader").agg(F.min("id").alias("component"))
    )
    return assignments.join(component_ids, "leader").select("id", "component")


def shortest_paths(
    edges: DataFrame, source: int, max_iterations: int = 10_000
) -> DataFrame:
    """Return each vertex's ``distance`` (minimum total ``weight``) from the source, or infinity if unreachable.

    Edges with a negative or non-finite weight are not traversed. Each iteration joins the edges only
    to the frontier, the vertices whose distance has just improved. The frontier is broadcast while it
    is small, which avoids shuffling the edges; only the vertices reached so far are shuffled.
    """
    valid_edges = edges.filter(
        is_finite("weight") & (F.col("weight") >= 0) & ~is_self_loop()
    )
    min_distance = F.min("distance")
    is_improved = ~min_distance.eqNullSafe(
        F.min(F.when(F.col("is_known"), F.col("distance")))
    )
    reached = from_rows(
        edges.sparkSession,
        [(source, 0.0, True)],
        "id bigint, distance double, came_closer boolean",
    )
    with cached(freeze(valid_edges.select("src", "dst", "weight"))) as cached_edges:
        for iteration in range(max_iterations + 1):
            frontier = reached.filter("came_closer").select(
                F.col("id").alias("src"), "distance"
            )
            frontier_bytes = frontier.agg(F.sum(estimate_row_bytes(frontier))).first()[
                0
            ]
            if frontier_bytes is None:
                return (
                    get_vertices(edges)
                    .join(reached.drop("came_closer"), "id", "left")
                    .fillna({"distance": math.inf})
                )
            if iteration < max_iterations:
                frontier_edges = cached_edges.join(
                    broadcast_within_limit(frontier, frontier_bytes), "src"
                )
                candidates = frontier_edges.selectExpr(
                    "dst AS id", "distance + weight AS distance", "false AS is_known"
                )
                by_vertex = candidates.union(
                    reached.select("id", "distance", F.lit(True))
                ).groupBy("id")
                reached = store(
                    by_vertex.agg(
                        min_distance.alias("distance"), is_improved.alias("came_closer")
                    ),
                    "distances",
                )
    raise ConvergenceError("shortest paths", max_iterations)


def extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join two tables of ``(src, dst, hops)`` paths end to end, tiling the join to handle skew at hub vertices."""
    incoming = prefixes.toDF("src", "via", "first")
    outgoing = suffixes.toDF("via", "dst", "rest")
    skew_tiles = plan_skew_tiles(incoming, outgoing, "via")
    joined = tiled_join(
        incoming, outgoing, "via", ("src", "dst"), F.lit(True), skew_tiles
    )
    return joined.selectExpr("src", "dst", "first + rest AS hops")


def transitive_closure(edges: DataFrame, max_iterations: int = 40) -> DataFrame:
    """Return every ``(src, dst)`` pair connected by a directed path of one or more edges.

    Each iteration doubles the path length covered. Only the pairs at exactly the longest distance
    so far are extended. The results are deduplicated against just the known pairs with the same
    sources, and only new pairs are written.
    """
    known_paths = new_paths = store(
        edges.select("src", "dst", F.lit(1).cast("bigint").alias("hops")).distinct(),
        "paths",
    )
    for iteration in range(max_iterations + 1):
        frontier = new_paths.filter(F.col("hops") == 2**iteration)
        if frontier.isEmpty():
            return known_paths.drop("hops")
        if iteration < max_iterations:
            extended_paths = (
                extend_paths(frontier, known_paths)
                .groupBy("src", "dst")
                .agg(F.min("hops").alias("hops"))
            )
            same_src_paths = known_paths.join(
                broadcast_if_small(frontier.select("src").distinct()),
                "src",
                "left_semi",
            )
            new_paths = store(
                extended_paths.join(same_src_paths, ["src", "dst"], "left_anti"),
                "paths",
            )
            known_paths = known_paths.union(new_paths)
    raise ConvergenceError("transitive closure", max_iterations)
