"""Gradient descent for the two linear classifiers that ``pyspark.ml`` lacks. Labels are 0 and 1.

Each iteration is one aggregation over the cached data; the driver and executors exchange only weights and gradients.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.learning.fitting import NoTrainingData
from gaugeworks.operators.matrix import compute_moments, safe_reciprocal, sum_over_rows
from gaugeworks.plans.workspace import cached

# Width of the margin interval over which the hinge loss is smoothed to make it differentiable everywhere.
_HINGE_SMOOTHING = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing on large margins."""
    return np.exp(-np.logaddexp(0, -margins))


def _append_signed_label(train: DataFrame) -> DataFrame:
    """Append the label, encoded as -1 or +1, to the features in a single ``row`` array column."""
    return train.select(
        F.concat("features", F.array(2.0 * F.col("label") - 1)).alias("row")
    )


def _logistic_gradient(weights: np.ndarray, block: np.ndarray) -> np.ndarray:
    x, y = block[:, :-1], block[:, -1]
    return x.T @ (-y * sigmoid(-y * (x @ weights)))


def logistic_gradient_descent(
    train: DataFrame, initial_weights: Sequence[float], iterations: int = 5
) -> np.ndarray:
    """Fit weights by unit-step gradient descent on the summed logistic loss, with no intercept or regularisation."""
    weights = np.array(initial_weights, dtype=float)
    with cached(_append_signed_label(train)) as cached_df:
        for _ in range(iterations):
            weights = weights - sum_over_rows(
                cached_df, "row", partial(_logistic_gradient, weights), len(weights) + 1
            )
    return weights


def _hinge_gradient(
    mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute the smoothed hinge loss gradient on standardised features. The last weight is the intercept."""
    x = np.column_stack([(block[:, :-1] - mean) * scale, np.ones(len(block))])
    y = block[:, -1]
    return x.T @ (-y * np.clip((1 - y * (x @ weights)) / _HINGE_SMOOTHING, 0, 1))


def fit_l1_svm(
    train: DataFrame, n_features: int, penalty: float, iterations: int
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with an L1 penalty on standardised features and return ``(coefficients, intercept)``.

    Uses FISTA (Beck and Teboulle, 2009): a gradient step, soft thresholding, then momentum
    extrapolation. The step size is the largest that the feature correlations allow.
    """
    moments = compute_moments(train, "features", n_features)
    if not moments.n:
        raise NoTrainingData("there are no rows to learn from")
    covariance = moments.scatter / moments.n
    scale = safe_reciprocal(np.sqrt(np.diag(covariance)))
    step_size = _HINGE_SMOOTHING / max(
        np.linalg.eigvalsh(covariance * np.outer(scale, scale))[-1], 1
    )
    l1_threshold = step_size * np.append(np.full(n_features, penalty), 0)
    weights = lookahead = np.zeros(n_features + 1)
    with cached(_append_signed_label(train)) as cached_df:
        for iteration in range(iterations):
            gradient = sum_over_rows(
                cached_df,
                "row",
                partial(_hinge_gradient, moments.mean, scale, lookahead),
                n_features + 1,
            )
            updated = lookahead - step_size * gradient / moments.n
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - l1_threshold, 0
            )
            lookahead = thresholded + iteration / (iteration + 3) * (
                thresholded - weights
            )
            weights = thresholded
    coefficients = weights[:-1] * scale
    return coefficients, float(weights[-1] - coefficients @ moments.mean)
