"""Test jobs on degenerate input tables, such as those with constant features and targets."""

import numpy as np
import pytest
from gaugeworks.jobs.points import clusters, regressors

FEATURES = [0.1, -93.7, 41.3] * 4


@pytest.fixture(params=[1, 300])
def equal_points(request, make_tables) -> str:
    points = [
        {"point_id": n, "features": FEATURES, "target": 2.5}
        for n in range(request.param)
    ]
    return make_tables(labeled_points=points)


def test_kmeans_assigns_identical_points_to_one_cluster(spark, equal_points):
    result = clusters.kmeans_clusters(spark, equal_points).toPandas()
    assert result.cluster.nunique() == 1 and result.squared_distance.max() < 1e-12


def test_gaussian_mixture_on_identical_points_has_positive_definite_covariances(
    spark, equal_points
):
    components = clusters.gaussian_mixture(spark, equal_points).collect()
    assert [
        np.linalg.eigvalsh(np.reshape(row.covariance, (8, 8)))[0] > 0
        for row in components
    ] == [True, True]


def test_grid_search_on_constant_target_returns_all_param_combinations(
    spark, equal_points
):
    result = regressors.regression_grid_search(spark, equal_points).toPandas()
    assert len(result) == 12 and result.is_best.sum() == 1
    assert (result.validation_rmse[result.has_intercept].dropna() == 0).all()
