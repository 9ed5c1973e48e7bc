"""Test clustering algorithms against their mathematical definitions."""

import math

import numpy as np
import pytest

from gaugeworks.jobs.points import clusters
from gaugeworks.jobs.points.inputs import feature_rows
from gaugeworks.learning.clustering import bisecting_kmeans, kmeans, kmeans_lloyd
from gaugeworks.operators.graph import links
from gaugeworks.operators.graph.spectral import cluster_by_affinity
from gaugeworks.plans import skew
from gaugeworks.plans.workspace import freeze
from tests.comparison import assert_rows_equal
from tests.points import usable


@pytest.fixture(scope="module")
def points(records):
    return usable(records)


@pytest.mark.parametrize(
    ("job", "k", "slack", "share"),
    [
        (clusters.kmeans_clusters, 2, 0.001, 0.9),
        (clusters.bisecting_kmeans, 6, 0.02, 0.3),
    ],
)
def test_clustering_cost(spark, tables, points, reports, job, k, slack, share):
    result = points.aligned(job(spark, tables))
    np.testing.assert_allclose(
        result.squared_distance,
        np.square(points.x - np.stack(result.centre)).sum(axis=1),
    )
    cost = result.squared_distance.sum()
    centroid_cost = sum(
        points.x[group.index].var(axis=0).sum() * len(group)
        for _, group in result.groupby("cluster")
    )
    assert set(result.cluster) == set(range(k)) and cost <= (1 + slack) * centroid_cost
    assert cost <= share * points.x.var(axis=0).sum() * len(result)
    assert list(reports.values()) == [[{"cost": pytest.approx(cost, rel=1e-6)}]]


def test_kmeans_reports_iterations_to_convergence(spark, tables):
    rows = (
        clusters.kmeans_clusters(spark, tables, k=5)
        .select("centre", "rounds")
        .distinct()
        .collect()
    )
    (n_iter,) = {row.rounds for row in rows}
    points_df = feature_rows(spark, tables)
    centres = sorted(row.centre for row in rows)
    converged, unconverged = (
        sorted(map(list, kmeans(points_df, 5, n).clusterCenters()))
        for n in (n_iter, n_iter - 2)
    )
    assert (
        n_iter < 20
        and np.allclose(converged, centres)
        and not np.allclose(unconverged, centres)
    )


SPLIT_CASES = {
    "a heap of copies": (
        [[1.0, 1.0]] * 1000 + np.random.default_rng(0).normal(50, 1, (60, 2)).tolist(),
        6,
    ),
    "symmetric about zero": (
        [
            [sign * n, sign * n * n]
            for n in np.arange(1.0, 11).tolist()
            for sign in (1, -1)
        ],
        6,
    ),
    "three values": ([[0.1, 0.0], [0.1, 1e-300], [math.nextafter(0.1, 1), 0.0]] * 7, 3),
}


@pytest.mark.parametrize("case", SPLIT_CASES)
def test_bisecting_kmeans_stops_at_k_or_when_no_cluster_is_divisible(frame, case):
    vectors, expected_k = SPLIT_CASES[case]
    df = frame("id bigint, features array<double>", *enumerate(vectors))
    rows = bisecting_kmeans(df, 6).sort("id").collect()
    assert {row.cluster for row in rows} == set(range(expected_k))
    assert len({(*vector, row.cluster) for vector, row in zip(vectors, rows)}) == len(
        set(map(tuple, vectors))
    )
    assert_rows_equal(bisecting_kmeans(df.repartition(3), 6), rows)


def test_affinity_clustering_of_rings_matches_reference(
    spark, tables, records, reports
):
    rows = [
        row
        for row in records("ring_points")
        if np.isfinite(np.array([row["x"], row["y"]], float)).all()
    ]
    coords = np.array([complex(row["x"], row["y"]) for row in rows])
    affinity = np.exp(-np.abs(coords[:, None] - coords) ** 2 / 2) - np.eye(len(rows))
    affinity[affinity < 0.001] = 0
    scores = degrees = affinity.sum(axis=1)
    for _ in range(15):
        scores = affinity @ scores / degrees.clip(1e-9)
    result = (
        clusters.affinity_graph_clusters(spark, tables).toPandas().set_index("point_id")
    )
    result = result.loc[[row["point_id"] for row in rows]]
    np.testing.assert_allclose(
        result.score, np.where(degrees > 0, scores / scores.sum(), np.nan), rtol=1e-9
    )
    scored = result.dropna()
    means = scored.groupby("cluster").score.mean().to_numpy()
    assert len(scored) == (degrees > 0).sum() == result.cluster.count()
    assert (
        np.abs(scored.score.to_numpy()[:, None] - means).argmin(axis=1)
        == scored.cluster
    ).all()
    sums = np.cumsum([0, *np.sort(scored.score)])
    n = len(scored)
    a, b = (cut + 1 for cut in np.triu_indices(n - 1, 1))
    explained = (
        sums[a] ** 2 / a
        + (sums[b] - sums[a]) ** 2 / (b - a)
        + (sums[n] - sums[b]) ** 2 / (n - b)
    )
    min_cost = np.square(scored.score).sum() - explained.max()
    assert (
        np.square(scored.score - means[scored.cluster.astype(int)]).sum()
        <= 1.001 * min_cost
    )
    assert reports["affinity_graph_clusters"] == [
        {"sizes": scored.cluster.value_counts().to_dict()}
    ]


@pytest.mark.parametrize("width", [2, 3])
def test_dense_points_are_scored_without_materialising_pairs(frame, monkeypatch, width):
    materialised_dfs = []
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 100)
    monkeypatch.setattr(
        links,
        "freeze",
        lambda df: materialised_dfs.append(freeze(df)) or materialised_dfs[-1],
    )
    samples = np.random.default_rng(0).normal(13.5, 1.5, (600, width))
    coords = np.vstack([samples, samples[:5], np.full((2, width), 500.0)])
    affinity = np.exp(-np.square(coords[:, None] - coords).sum(axis=2) / 2) - np.eye(
        len(coords)
    )
    affinity[affinity < 0.001] = 0
    degrees = affinity.sum(axis=1)
    scores = affinity @ (affinity @ degrees / degrees) / degrees
    points_df = frame(
        "id bigint, value array<double>",
        *enumerate(coords.tolist()),
        (-1, [-500.0] * width)
    )
    result = cluster_by_affinity(points_df, width, k=1, iterations=2).select(
        "id", "score"
    )
    assert_rows_equal(
        result,
        [*enumerate((scores / scores.sum()).tolist()), (-1, None)],
        tolerance=1e-12,
    )
    assert max(df.count() for df in materialised_dfs) < len(coords)


def test_lloyd_matches_reference(spark, tables, points):
    centres = points.x[:6]
    for iterations in range(1, 31):
        nearest = np.square(points.x[:, None] - centres).sum(axis=2).argmin(axis=1)
        previous_centres = centres
        centres = np.array(
            [
                points.x[nearest == n].mean(axis=0) if n in nearest else centres[n]
                for n in range(6)
            ]
        )
        if np.square(centres - previous_centres).sum() <= 0.1:
            break
    expected = [
        (n, dim, value, int((nearest == n).sum()), iterations)
        for (n, dim), value in np.ndenumerate(centres)
    ]
    assert_rows_equal(clusters.kmeans_lloyd(spark, tables), expected)


def test_lloyd_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centres(frame):
    result = kmeans_lloyd(
        frame("features array<double>", [1.0], [3.0]), [[2.0], [2.0], [50.0]], 0.0, 5
    )
    assert (result.centres.tolist(), result.sizes.tolist(), result.iterations) == (
        [[2.0], [2.0], [50.0]],
        [2, 0, 0],
        1,
    )


def test_gaussian_mixture(spark, tables, points):
    x = points.x[:, :8]
    components = clusters.gaussian_mixture(spark, tables).collect()

    def gaussian_pdf(mean, covariance) -> np.ndarray:
        covariance = np.reshape(covariance, (8, 8))
        squared_mahalanobis = ((x - mean) @ np.linalg.inv(covariance) * (x - mean)).sum(
            axis=1
        )
        return np.exp(-squared_mahalanobis / 2) / math.sqrt(
            np.linalg.det(math.tau * covariance)
        )

    log_likelihood = np.log(
        sum(row.weight * gaussian_pdf(row.mean, row.covariance) for row in components)
    ).mean()
    assert [row.log_likelihood for row in components] == pytest.approx(
        [log_likelihood] * 2
    )
    assert (
        log_likelihood
        >= np.log(gaussian_pdf(x.mean(axis=0), np.cov(x.T, ddof=0))).mean() + 0.1
    )
    np.testing.assert_allclose(
        sum(row.weight * np.array(row.mean) for row in components),
        x.mean(axis=0),
        atol=1e-6,
    )
