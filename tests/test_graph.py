"""Test graph jobs against single-machine reference implementations."""

import heapq
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.jobs import followers
from gaugeworks.operators.graph import paths, ranking, spectral, structure
from gaugeworks.operators.graph.links import ConvergenceError, laid_out
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal, max_partition_rows, physical_plan

EDGE_SCHEMA = "src bigint, dst bigint, weight double"


@pytest.fixture(scope="module")
def edges(records) -> list[tuple]:
    return [tuple(row.values()) for row in records("followers")]


@pytest.fixture(scope="module")
def people(records) -> dict[int, dict]:
    return {row["person_id"]: row for row in records("people")}


def _vertices(edges: list[tuple]) -> list[int]:
    return sorted({vertex for edge in edges for vertex in edge[:2]})


def _reference_pagerank(
    edges: list[tuple], vertices: list[int], iterations: int = 300
) -> dict[int, float]:
    sources, targets = (
        np.searchsorted(vertices, [edge[endpoint] for edge in edges])
        for endpoint in (0, 1)
    )
    ranks = np.ones(len(vertices))
    for _ in range(iterations):
        ranks = 0.15 + 0.85 * np.bincount(
            targets, ranks[sources] / np.bincount(sources)[sources], len(vertices)
        )
    return dict(zip(vertices, ranks.tolist()))


def _reference_shortest_paths(edges: list[tuple], source: int) -> dict[int, float]:
    adjacency = defaultdict(list)
    distances = {}
    queue = [(0.0, source)]
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour, weight in adjacency[vertex]:
                heapq.heappush(queue, (distance + weight, neighbour))
    return distances


def test_converged_pagerank(spark, tables, edges, people):
    actual = {
        row.person_id: row["rank"]
        for row in followers.pagerank_converged(spark, tables).collect()
    }
    expected = {
        key: rank
        for key, rank in _reference_pagerank(edges, _vertices(edges)).items()
        if key in people
    }
    assert actual == pytest.approx(expected, rel=0.007)


def test_top_ranked_people(spark, tables, edges, people):
    valid_ids = {
        key
        for key, person in people.items()
        if None not in (person["username"], person["full_name"])
    }
    subgraph_edges = [edge for edge in edges if valid_ids.issuperset(edge[:2])]
    ranks = _reference_pagerank(
        subgraph_edges, sorted(valid_ids.intersection(_vertices(edges)))
    )
    top_ids = sorted(ranks, key=lambda key: -ranks[key])[:5]
    expected = [
        (key, pos, people[key]["username"], people[key]["full_name"], ranks[key])
        for pos, key in enumerate(top_ids, 1)
    ]
    assert_rows_equal(
        followers.top_ranked_people(spark, tables), expected, tolerance=0.007
    )


def test_connected_components(spark, tables, edges, people, reports):
    undirected = [
        (a, b, 0.0) for src, dst, _ in edges for a, b in ((src, dst), (dst, src))
    ]
    component_ids = {}
    for vertex in _vertices(edges):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(
                _reference_shortest_paths(undirected, vertex), vertex
            )
    expected = [
        (vertex, min_id, people.get(vertex, {}).get("username"))
        for vertex, min_id in component_ids.items()
    ]
    assert_rows_equal(followers.connected_components(spark, tables), expected)
    assert reports["components"] == [{"n_components": len(set(component_ids.values()))}]


def test_shortest_paths(spark, tables, edges):
    distances = _reference_shortest_paths(
        [edge for edge in edges if edge[2] is not None and 0 <= edge[2] < math.inf], 42
    )
    assert_rows_equal(
        followers.shortest_paths(spark, tables),
        [(vertex, distances.get(vertex, math.inf)) for vertex in _vertices(edges)],
    )


def test_power_iteration(spark, tables, edges):
    valid_edges = [
        edge
        for edge in edges
        if edge[0] != edge[1] and edge[2] is not None and 0 < edge[2] < math.inf
    ]
    vertices = _vertices(valid_edges)
    undirected = valid_edges + [(dst, src, weight) for src, dst, weight in valid_edges]
    sources, targets = (
        np.searchsorted(vertices, [edge[endpoint] for edge in undirected])
        for endpoint in (0, 1)
    )
    weights = np.array([edge[2] for edge in undirected])
    scores = degrees = np.bincount(targets, weights)
    for _ in range(15):
        scores = np.bincount(targets, weights * scores[sources]) / degrees
    result = (
        followers.power_iteration_clusters(spark, tables)
        .toPandas()
        .sort_values("vertex_id")
    )
    assert result.vertex_id.tolist() == vertices
    np.testing.assert_allclose(result.score, scores / scores.sum(), rtol=1e-9)
    low_mean, high_mean = result.groupby("cluster").score.mean()
    assert ((result.score > (low_mean + high_mean) / 2) == result.cluster).all()


def test_power_iteration_assigns_equal_scores_to_one_cluster(frame):
    result = spectral.power_iteration_clustering(
        frame(EDGE_SCHEMA, (1, 2, 0.3)), iterations=2
    )
    assert_rows_equal(result, [(1, 0.5, 0), (2, 0.5, 0)])


def test_power_iteration_recovers_three_known_clusters(frame):
    groups = [range(0, 5), range(5, 15), range(15, 35)]
    clique_edges = [
        (a, b, 1.0) for group in groups for a in group for b in group if a < b
    ]
    result = spectral.power_iteration_clustering(
        frame(EDGE_SCHEMA, *clique_edges, (0, 5, 0.05), (6, 15, 0.05)), k=3
    )
    assert_rows_equal(
        result.drop("score"),
        [(vertex, n) for n, group in enumerate(groups) for vertex in group],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_extend_paths_spreads_hub_join_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 10)
    star_df = frame(
        "src int, dst int, hops int",
        *[edge for n in range(1, 61) for edge in ((n, 0, 1), (0, -n, 1))]
    )
    assert max_partition_rows(paths.extend_paths(star_df, star_df)) < 3600 / 4
    assert paths.transitive_closure(star_df).count() == 3600 + 120


def test_incoming_paths_are_not_replicated_for_hub_with_one_outgoing_edge(
    frame, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 10)
    incoming_df = frame(
        "src int, dst int, hops int", *[(n, 0, 1) for n in range(1, 601)]
    )
    shuffled_dfs = []
    repartition = type(incoming_df).repartition
    monkeypatch.setattr(
        type(incoming_df),
        "repartition",
        lambda df, *args: shuffled_dfs.append(df) or repartition(df, *args),
    )
    extended_df = paths.extend_paths(
        incoming_df, frame("src int, dst int, hops int", (0, -1, 1))
    )
    assert_rows_equal(extended_df, [(n, -1, 2) for n in range(1, 601)])
    assert [df.count() for df in shuffled_dfs] == [600, 60]


def test_shortest_paths_joins_only_frontier_to_edges(frame, monkeypatch):
    frontier_sizes = []
    monkeypatch.setattr(
        paths,
        "broadcast_within_limit",
        lambda df, _: frontier_sizes.append(df.count()) or df,
    )
    edges = [
        (0, 1, 5.0),
        (0, 2, 1.0),
        (2, 1, 1.0),
        (1, 3, 1.0),
        *[(n, n + 1, 1.0) for n in range(10, 60)],
    ]
    assert (
        paths.shortest_paths(frame(EDGE_SCHEMA, *edges), 0)
        .where("id = 3")
        .first()
        .distance
        == 3
    )
    assert frontier_sizes == [1, 2, 2, 1]


def test_long_chains_converge_in_few_iterations(frame):
    chain_df = frame(EDGE_SCHEMA, *[(n, n + 1, 1.0) for n in range(300)])
    assert_rows_equal(
        paths.connected_components(chain_df, max_iterations=6),
        [(n, 0) for n in range(301)],
    )
    assert (
        paths.transitive_closure(chain_df, max_iterations=9).count() == 300 * 301 // 2
    )


def test_shortest_paths_from_missing_source_are_infinite(frame):
    result = paths.shortest_paths(
        frame(EDGE_SCHEMA, (1, 2, 1.0)), source=42, max_iterations=1
    )
    assert_rows_equal(result, [(1, math.inf), (2, math.inf)])


@pytest.mark.parametrize(
    "loop",
    [
        paths.connected_components,
        paths.transitive_closure,
        ranking.pagerank_converged,
        lambda df, **kwargs: paths.shortest_paths(df, 0, **kwargs),
    ],
)
def test_raises_convergence_error_at_max_iterations(frame, loop):
    with pytest.raises(ConvergenceError, match="within 1 iterations"):
        loop(
            frame(EDGE_SCHEMA, *[(n, n + 1, 1.0) for n in range(30)]), max_iterations=1
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_hot_keys_are_split_across_partitions_without_changing_results(
    frame, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    wheel_edges = (
        [(0, n, 1.0) for n in range(1, 61)]
        + [(n, n % 60 + 1, 1.0) for n in range(1, 61)]
        + [(1, 0, 1.0)]
    )
    edges_df = frame(EDGE_SCHEMA, *wheel_edges)
    with laid_out(edges_df) as graph:
        assert graph.lanes.hot == [0] and max_partition_rows(graph.edges) < 30
    assert_rows_equal(
        ranking.pagerank_static(edges_df, iterations=3),
        _reference_pagerank(wheel_edges, _vertices(wheel_edges), 3).items(),
    )
    assert_rows_equal(
        paths.shortest_paths(edges_df, 59),
        _reference_shortest_paths(wheel_edges, 59).items(),
    )
    assert_rows_equal(paths.connected_components(edges_df), [(n, 0) for n in range(61)])
    assert_rows_equal(
        structure.triangle_count(edges_df), [(0, 60), *[(n, 2) for n in range(1, 61)]]
    )


def test_superstep_shuffles_only_messages(frame):
    with laid_out(frame(EDGE_SCHEMA, (1, 1, 0.0), (1, 2, 1.0))) as graph:
        state = graph.looped_vertices()
        for _ in range(3):
            state = graph.gather(state, n=F.count("*"))
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS",
            physical_plan(state),
        )
        assert shuffle_keys == ["dst"] * 3
    assert not graph.edges.is_cached
