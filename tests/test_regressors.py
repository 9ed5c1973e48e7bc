"""Tests for regression models using closed-form solutions, exact minima or held-out error."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from gaugeworks.jobs.points import regressors
from gaugeworks.learning import fitting
from tests.comparison import assert_rows_equal
from tests.points import student_t_p_value, usable, add_intercept_column


@pytest.fixture(scope="module")
def points(records):
    return usable(records, "target")


def test_elastic_net(spark, tables, points):
    feature_std = points.x.std(axis=0, ddof=1)
    n = len(points.y)
    x = (points.x - points.x.mean(axis=0)) / feature_std
    y = points.y - points.y.mean()
    l2_penalty = 0.06 / points.y.std(ddof=1)
    weights = np.zeros(12)
    for j in list(range(12)) * 200:
        rho = x[:, j] @ (y - x @ weights + x[:, j] * weights[j]) / n
        weights[j] = np.sign(rho) * max(abs(rho) - 0.24, 0) / ((n - 1) / n + l2_penalty)
    result = regressors.linear_elastic_net(spark, tables).toPandas().sort_values("slot")
    np.testing.assert_allclose(result.coefficient[1:] * feature_std, weights, atol=1e-4)
    mse = np.mean((add_intercept_column(points.x) @ result.coefficient - points.y) ** 2)
    np.testing.assert_allclose(
        result[["rmse", "r2"]], [[math.sqrt(mse), 1 - mse / points.y.var()]] * 13
    )


def test_generalised_linear_model(spark, tables, points, reports):
    x = add_intercept_column(points.x)
    n = len(points.y)
    inverse = np.linalg.inv(x.T @ x + np.diag(0.3 * n * x.var(axis=0) / points.y.std()))
    coefficients = inverse @ x.T @ points.y
    deviance = float(np.square(x @ coefficients - points.y).sum())
    std_errors = np.sqrt(np.diag(inverse) * deviance / (n - 13))
    fit_stats = (
        deviance,
        deviance / (n - 13),
        n * (math.log(math.tau * deviance / n) + 1) + 28,
    )
    expected = [
        (
            index,
            coef,
            std_error,
            coef / std_error,
            round(student_t_p_value(coef / std_error, n - 13), 6),
            *fit_stats,
        )
        for index, coef, std_error in zip(
            range(-1, 12), coefficients.tolist(), std_errors.tolist()
        )
    ]
    assert_rows_equal(regressors.glm_summary(spark, tables), expected)
    assert reports["glm"] == [
        {
            "null_deviance": pytest.approx(n * points.y.var()),
            "residual_dof": n - 13,
            "null_dof": n - 1,
        }
    ]


def test_glm_summary_is_empty_with_constant_feature(spark, make_tables):
    rows = np.random.default_rng(0).normal(size=(30, 12)).tolist()
    input_dir = make_tables(
        labeled_points=[
            {"point_id": n, "target": row[0], "features": [1.0, *row[1:]]}
            for n, row in enumerate(rows)
        ]
    )
    assert regressors.glm_summary(spark, input_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "share_of_variance"),
    [
        (regressors.tree_regressor, 0.32),
        (regressors.forest_regressor, 0.3),
        (regressors.boosted_regressor, 0.22),
    ],
)
def test_tree_based_regressors(spark, tables, points, reports, job, share_of_variance):
    result = points.aligned(job(spark, tables), 0.3).assign(target=points.y)
    held_out = result[result.held_out]
    mse = np.mean((held_out.prediction - held_out.target) ** 2)
    assert mse <= share_of_variance * held_out.target.var()
    assert reports[job.__name__] == [{"held_out_rmse": pytest.approx(math.sqrt(mse))}]
    if job is regressors.tree_regressor:
        leaf_means = result[~result.held_out].groupby("prediction").target.mean()
        assert len(leaf_means) <= 32 and np.allclose(leaf_means.index, leaf_means)


def test_grid_search(spark, tables, points, tmp_path):
    result = regressors.regression_grid_search(
        spark, tables, str(tmp_path / "tested")
    ).toPandas()
    (best,) = result[result.is_best].itertuples()
    assert (
        len(result) == 12
        and best.validation_rmse == result.validation_rmse.min()
        and result.test_rmse.count() == 1
    )
    assert 0.15 <= best.test_rmse / points.y.std() <= 0.3
    assert best.test_rmse == pytest.approx(
        math.sqrt(np.mean(pd.read_parquet(tmp_path / "tested").residual ** 2))
    )


def test_regression_on_principal_components(spark, tables, points):
    result = points.aligned(regressors.pca_regression_comparison(spark, tables), 0.4)
    train_mask = ~result.held_out
    components = np.linalg.eigh(np.cov(points.x[train_mask].T))[1][:, 6:]
    for name, x in {"full": points.x, "reduced": points.x @ components}.items():
        predicted = x @ np.linalg.lstsq(x[train_mask], points.y[train_mask])[0]
        np.testing.assert_allclose(result[f"prediction_{name}"], predicted, atol=1e-8)
        np.testing.assert_allclose(
            result[f"mse_{name}"], np.mean((predicted - points.y)[~train_mask] ** 2)
        )


def test_seeded_random_forest_is_deterministic_across_core_counts(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(fitting, "_FEWEST_ROWS_PER_TASK", 400)
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(regressors.forest_regressor(spark, tables).collect())
    assert_rows_equal(*predictions)
