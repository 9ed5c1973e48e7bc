"""Tests that saved models give the same predictions on new points as the original fitted models."""

import math

import numpy as np
import pytest

from gaugeworks.jobs.points import classifiers, clusters, regressors, scoring
from tests.comparison import assert_rows_equal
from tests.points import usable, add_intercept_column


def _log_densities(x: np.ndarray, mean, covariance) -> np.ndarray:
    covariance = np.reshape(covariance, (8, 8))
    squared_mahalanobis = ((x - mean) @ np.linalg.inv(covariance) * (x - mean)).sum(
        axis=1
    )
    return -(squared_mahalanobis + np.linalg.slogdet(math.tau * covariance)[1]) / 2


def test_models_fit_training_data_and_are_reused_without_retraining(
    spark, tables, records, tmp_path, monkeypatch
):
    points = usable(records)
    result = scoring.saved_model_scoring(spark, tables, str(tmp_path))
    scores = points.aligned(result, 0.4).set_index("point_id")
    for label, column in (("label", "probability"), ("target", "predicted_target")):
        labeled = usable(records, label)
        train_mask = ~scores.held_out[labeled.ids].to_numpy()
        residuals = (scores[column][labeled.ids] - labeled.y)[
            train_mask
        ] / labeled.y.std()
        assert (
            np.abs(
                add_intercept_column(labeled.x / labeled.x.std(axis=0))[train_mask].T
                @ residuals
            ).max()
            < 1e-3 * train_mask.sum()
        )
    x = points.x[~scores.held_out, :8]
    assert (
        scores.log_density[~scores.held_out].mean()
        > _log_densities(x, x.mean(axis=0), np.cov(x.T)).mean() + 0.1
    )
    monkeypatch.delattr(scoring, "_publish")
    assert_rows_equal(
        scoring.saved_model_scoring(spark, tables, str(tmp_path), train=False), result
    )


def test_models_saved_by_descriptive_jobs_score_unseen_points(
    spark, tables, frame, tmp_path
):
    logistic = classifiers.logistic_elastic_net(
        spark, tables, model_folder=f"{tmp_path}/logistic"
    )
    linear = regressors.linear_elastic_net(
        spark, tables, model_folder=f"{tmp_path}/linear"
    )
    components = clusters.gaussian_mixture(
        spark, tables, output=f"{tmp_path}/mixture"
    ).collect()
    x = np.random.default_rng(0).normal(0, 30, (20, 12))
    scores = scoring.score_with_saved_models(
        frame("features array<double>", *x.tolist()), str(tmp_path)
    ).toPandas()
    margins = [
        add_intercept_column(x) @ summary.sort("slot").toPandas().coefficient
        for summary in (logistic, linear)
    ]
    weighted_log_densities = [
        math.log(row.weight) + _log_densities(x[:, :8], row.mean, row.covariance)
        for row in components
    ]
    np.testing.assert_allclose(scores.probability, 1 / (1 + np.exp(-margins[0])))
    np.testing.assert_allclose(scores.predicted_target, margins[1])
    np.testing.assert_allclose(
        scores.log_density, np.logaddexp(*weighted_log_densities)
    )
    assert (
        scores.component.tolist() == np.argmax(weighted_log_densities, axis=0).tolist()
    )


def test_unlabeled_points_are_scored_only_by_gaussian_mixture(
    spark, make_tables, reports
):
    vectors = np.random.default_rng(0).normal(size=(50, 12)).tolist()
    input_dir = make_tables(
        labeled_points=[
            {"point_id": n, "features": vector} for n, vector in enumerate(vectors)
        ]
    )
    scores = scoring.saved_model_scoring(spark, input_dir).toPandas()
    assert (
        scores.count().tolist() == [50, 50, 0, 0, 50, 50]
        and len(reports["saved_model_scoring"]) == 2
    )
    with pytest.raises(ValueError, match="folder of the saved models"):
        scoring.saved_model_scoring(spark, input_dir, train=False)
