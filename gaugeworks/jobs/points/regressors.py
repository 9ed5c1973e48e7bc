"""Regression jobs that predict the numeric target of the points dataset."""

from decimal import Decimal

import numpy as np
from pyspark.ml import Model
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.vectors import dot
from gaugeworks.jobs.points.inputs import (
    WIDTH,
    train_test_split,
    read_labelled_points,
    select_with_point_id,
)
from gaugeworks.jobs.support import empty_without_training_data
from gaugeworks.learning import regression, trees
from gaugeworks.learning.fitting import (
    NoTrainingData,
    coefficient_rows,
    predict,
    save_model,
)
from gaugeworks.learning.tuning import build_param_grid, train_validation_split
from gaugeworks.operators.features import compute_feature_statistics
from gaugeworks.operators.matrix import pca
from gaugeworks.operators.metrics import regression_metrics, with_totals
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows, write_parquet

_PREDICTIONS_SCHEMA = "point_id bigint, held_out boolean, prediction double"
_LINEAR_FIT_SCHEMA = "slot int, coefficient double, rmse double, r2 double"
_GLM_FIT_SCHEMA = """slot int, coefficient double, std_error double, t double, p_value double,
    deviance double, dispersion double, aic double"""
_GRID_SEARCH_SCHEMA = """penalty decimal(3,2), l1_share decimal(2,1), has_intercept boolean, validation_rmse double,
    is_best boolean, test_rmse double"""
_COMPARISON_SCHEMA = """point_id bigint, held_out boolean, prediction_full double, prediction_reduced double,
    mse_full double, mse_reduced double"""


def _write_residuals(model: Model, points: DataFrame, output: str | None) -> DataFrame:
    residual = (F.col("label") - F.col("prediction")).alias("residual")
    residuals = select_with_point_id(
        predict(model, points), F.col("label").alias("target"), "prediction", residual
    )
    return write_parquet(
        residuals, output or scratch_path(points.sparkSession, "residuals")
    )


@empty_without_training_data(_LINEAR_FIT_SCHEMA)
def linear_elastic_net(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit an elastic net regression and return its coefficients, RMSE and R-squared.

    Predictions and residuals are written to ``output``. The model is saved to ``model_folder`` if given.
    """
    points = read_labelled_points(spark, tables, "target")
    model = regression.linear_regression(points, penalty=0.3, l1_share=0.8)
    if model_folder:
        save_model(spark, model, model_folder)
    log_metrics("linear_elastic_net", objective_history=model.summary.objectiveHistory)
    metrics = regression_metrics(
        _write_residuals(model, points, output), "prediction", "target"
    ).first()
    coefficients = coefficient_rows(model.coefficients.toArray(), model.intercept)
    return from_rows(
        spark,
        [(*row, metrics["rmse"], metrics["r2"]) for row in coefficients],
        _LINEAR_FIT_SCHEMA,
    )


@empty_without_training_data(_GLM_FIT_SCHEMA)
def glm_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a regularised Gaussian GLM, write residuals to ``output`` and return coefficient and fit statistics."""
    points = read_labelled_points(spark, tables, "target")
    column_stats = compute_feature_statistics(
        points.withColumn("series", F.array_append("features", F.col("label"))),
        "series",
    )
    if (
        not column_stats
        or column_stats[0].n <= WIDTH + 1
        or any(stats.minimum == stats.maximum for stats in column_stats)
    ):
        raise NoTrainingData(
            "the tests need more points than coefficients, and no constant column"
        )
    model = regression.glm(points, penalty=0.3)
    summary = model.summary
    log_metrics(
        "glm",
        null_deviance=summary.nullDeviance,
        residual_dof=summary.residualDegreeOfFreedom,
        null_dof=summary.residualDegreeOfFreedomNull,
    )
    _write_residuals(model, points, output)
    coefficient_stats = zip(
        [*range(WIDTH), -1],
        [*model.coefficients.toArray(), model.intercept],
        summary.coefficientStandardErrors,
        summary.tValues,
        np.round(summary.pValues, 6),
    )
    fit_stats = (summary.deviance, summary.dispersion, summary.aic)
    return from_rows(
        spark, [(*row, *fit_stats) for row in coefficient_stats], _GLM_FIT_SCHEMA
    )


def _score_tree_model(
    job_name: str, model: Model, points: DataFrame, output: str | None
) -> DataFrame:
    predictions = predict(trees.publish(points.sparkSession, model, output), points)
    log_metrics(
        job_name,
        held_out_rmse=regression_metrics(
            predictions.filter("held_out"), "prediction", "label"
        ).first()["rmse"],
    )
    return select_with_point_id(predictions, "held_out", "prediction")


@empty_without_training_data(_PREDICTIONS_SCHEMA)
def tree_regressor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a decision tree regressor, save it to ``output`` and return its predictions."""
    points, train_df = train_test_split(
        read_labelled_points(spark, tables, "target"), 0.3
    )
    return _score_tree_model(
        "tree_regressor",
        trees.tree_regressor(train_df, max_categories=4),
        points,
        output,
    )


@empty_without_training_data(_PREDICTIONS_SCHEMA)
def forest_regressor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a random forest regressor, save it to ``output`` and return its predictions."""
    points, train_df = train_test_split(
        read_labelled_points(spark, tables, "target"), 0.3
    )
    return _score_tree_model(
        "forest_regressor", trees.forest_regressor(train_df), points, output
    )


@empty_without_training_data(_PREDICTIONS_SCHEMA)
def boosted_regressor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a gradient-boosted tree regressor, save it to ``output`` and return its predictions."""
    points, train_df = train_test_split(
        read_labelled_points(spark, tables, "target"), 0.3
    )
    return _score_tree_model(
        "boosted_regressor", trees.train_gbt_regressor(train_df), points, output
    )


def regression_grid_search(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare 12 elastic nets on a validation split and write the best model's test predictions to ``output``.

    With too few points to compare them, RMSE values are null and the first parameter set is marked as best.
    """
    points, train_df = train_test_split(
        read_labelled_points(spark, tables, "target"), 0.1
    )
    param_grid = build_param_grid(
        regParam=(0.1, 0.01),
        elasticNetParam=(0.0, 0.5, 1.0),
        fitIntercept=(True, False),
    )
    scores = [None] * len(param_grid)
    best_index = 0
    test_rmse = None
    if not train_df.isEmpty():
        tuning_result = train_validation_split(
            train_df,
            regression.ElasticNet(),
            param_grid,
            RegressionEvaluator(metricName="rmse"),
        )
        test_predictions = _write_residuals(
            tuning_result.model, points.filter("held_out"), output
        )
        scores = tuning_result.scores
        best_index = tuning_result.best
        test_rmse = regression_metrics(
            test_predictions, "prediction", "target"
        ).first()["rmse"]
    rows = []
    for index, (params, score) in enumerate(zip(param_grid, scores)):
        reg_param, l1_ratio = (
            Decimal(str(params[name])) for name in ("regParam", "elasticNetParam")
        )
        is_best = index == best_index
        rows.append(
            (
                reg_param,
                l1_ratio,
                params["fitIntercept"],
                score,
                is_best,
                test_rmse if is_best else None,
            )
        )
    return from_rows(spark, rows, _GRID_SEARCH_SCHEMA)


@empty_without_training_data(_COMPARISON_SCHEMA)
def pca_regression_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare linear regression on all features with regression on the top half of the principal components."""
    points, train_df = train_test_split(
        read_labelled_points(spark, tables, "target"), 0.4
    )
    bases = {
        "full": np.eye(WIDTH),
        "reduced": pca(train_df, "features", WIDTH, WIDTH // 2),
    }
    if not len(bases["reduced"]):
        raise NoTrainingData("principal components need at least two points")
    model_weights = regression.fit_least_squares(train_df, WIDTH, list(bases.values()))
    prediction_cols = {
        f"prediction_{name}": dot("features", weights)
        for name, weights in zip(bases, model_weights)
    }
    mse_cols = {
        f"mse_{name}": F.avg(
            F.when(
                F.col("held_out"),
                F.pow(F.col(f"prediction_{name}") - F.col("label"), 2),
            )
        )
        for name in bases
    }
    return select_with_point_id(
        with_totals(points.withColumns(prediction_cols), **mse_cols),
        "held_out",
        *prediction_cols,
        *mse_cols,
    )
