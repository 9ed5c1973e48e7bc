"""Linear, generalised linear, isotonic and survival regression."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.errors import IllegalArgumentException
from pyspark.ml.regression import (
    AFTSurvivalRegression,
    AFTSurvivalRegressionModel,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    IsotonicRegression,
    IsotonicRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.learning.fitting import NoTrainingData, with_ml_vectors, fit
from gaugeworks.operators.matrix import gram, solve_normal_equations


class ElasticNet(LinearRegression):
    """Spark's linear regression, extended to support a constant label.

    Spark scales the regularisation by the label's standard deviation and raises if that is zero.
    In that case, the model is refitted without regularisation.
    """

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        try:
            return super()._fit(dataset)
        except IllegalArgumentException as exc:
            if "standard deviation of the label is zero" not in str(exc):
                raise
            return self.copy({self.regParam: 0.0}).fit(dataset)


def linear_regression(
    train: DataFrame,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    max_iterations: int = 100,
) -> LinearRegressionModel:
    """Fit least squares with an elastic-net penalty on coefficients scaled by sample standard deviations.

    The normal-equation solver scans the data once regardless of the iteration count. It scales by
    population standard deviations, so the penalty is adjusted to compensate.
    """
    n = train.count()
    if n < 2:
        raise NoTrainingData("a regression needs at least two rows")
    reg_param = penalty * math.sqrt(n / (n - 1))
    estimator = LinearRegression(
        solver="normal",
        regParam=reg_param,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
    )
    return estimator.fit(with_ml_vectors(train))


def fit_least_squares(
    train: DataFrame, n_features: int, bases: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Fit least squares without an intercept on the features projected onto the rows of each basis.

    Returns one weight vector per basis, in the original feature space. All fits share a single
    pass over the data.
    """
    gram_matrix = gram(train, F.concat("features", F.array("label")), n_features + 1)
    xtx = gram_matrix[:-1, :-1]
    xty = gram_matrix[:-1, -1]
    return [
        basis.T @ solve_normal_equations(basis @ xtx @ basis.T, basis @ xty)
        for basis in bases
    ]


def glm(
    train: DataFrame,
    family: str = "gaussian",
    link: str = "identity",
    penalty: float = 0.3,
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM with an L2 penalty; its ``summary`` has the standard errors and significance tests."""
    return GeneralizedLinearRegression(family=family, link=link, regParam=penalty).fit(
        with_ml_vectors(train)
    )


def fit_isotonic_regression(
    grouped_df: DataFrame,
    feature_col: str,
    label_col: str,
    weight_col: str,
    increasing: bool = True,
) -> IsotonicRegressionModel:
    """Fit an isotonic regression to the mean label at each distinct value of ``feature_col``.

    Fitting group means weighted by their row counts gives the same curve as fitting every row, but
    the sequential part of the algorithm then processes only one point per distinct feature value.
    The model interpolates between its ``boundaries`` and is constant beyond them.
    """
    if grouped_df.isEmpty():
        raise NoTrainingData("there are no rows to learn from")
    return IsotonicRegression(
        featuresCol=feature_col,
        labelCol=label_col,
        weightCol=weight_col,
        isotonic=increasing,
    ).fit(grouped_df)


def fit_survival_regression(
    train: DataFrame, quantiles: Sequence[float] = (0.3, 0.6)
) -> AFTSurvivalRegressionModel:
    """Fit a Weibull accelerated failure time model; ``observed`` is 0 where the time in ``label`` is censored."""
    estimator = AFTSurvivalRegression(
        censorCol="observed",
        quantileProbabilities=list(quantiles),
        quantilesCol="quantiles",
        tol=1e-9,
    )
    return fit(estimator, train)
