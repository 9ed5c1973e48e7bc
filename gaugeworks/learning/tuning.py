"""Hyperparameter tuning on held-out data.

Rows are assigned to folds by a hash of their ``id``, so the folds are disjoint and stay the same when
a partition is recomputed. Fits run concurrently to keep the cluster busy between solver steps.
"""

import itertools
import statistics
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.draws import Seed, uniform
from gaugeworks.learning.fitting import with_ml_vectors, training_rows, copy_with_params

_MAX_CONCURRENT_FITS = 6

Hyperparameters = dict[str, object]


@dataclass(frozen=True)
class TuningResult:
    """The parameter grid, its scores, the index of the best entry, and the best model refitted on all rows.

    The scores are None if there were too few rows to hold any out; the first grid entry is then selected.
    """

    grid: Sequence[Hyperparameters]
    scores: Sequence[float | None]
    best: int
    model: Model


def build_param_grid(**param_values: Iterable[object]) -> list[Hyperparameters]:
    """Return every combination of the candidate values for the given parameters."""
    return [
        dict(zip(param_values, values))
        for values in itertools.product(*param_values.values())
    ]


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _select_best_model(
    df: DataFrame,
    estimator: Estimator,
    grid: Sequence[Hyperparameters],
    evaluator: Evaluator,
    folds: Sequence[Column],
) -> TuningResult:
    with training_rows(with_ml_vectors(df)) as prepared_df:
        n_rows, *fold_sizes = prepared_df.agg(
            F.count("*"), *map(F.count_if, folds)
        ).first()
        folds = [fold for fold, size in zip(folds, fold_sizes) if 0 < size < n_rows]

        def evaluate_params(params: Hyperparameters) -> float | None:
            candidate = copy_with_params(estimator, params)
            fold_scores = [
                evaluator.copy().evaluate(
                    candidate.fit(prepared_df.filter(~fold)).transform(
                        prepared_df.filter(fold)
                    )
                )
                for fold in folds
            ]
            return statistics.fmean(fold_scores) if fold_scores else None

        scores = map_concurrently(df.sparkSession, evaluate_params, grid)
        best_index = (
            scores.index((max if evaluator.isLargerBetter() else min)(scores))
            if folds
            else 0
        )
        return TuningResult(
            grid,
            scores,
            best_index,
            copy_with_params(estimator, grid[best_index]).fit(prepared_df),
        )


def cross_validate(
    df: DataFrame,
    estimator: Estimator,
    grid: Sequence[Hyperparameters],
    evaluator: Evaluator,
    folds: int = 2,
    seed: Seed = 0,
) -> TuningResult:
    """Select the hyperparameters with the best mean score across random folds."""
    fold_id = F.floor(uniform("id", seed=f"{seed}/fold") * folds)
    return _select_best_model(
        df, estimator, grid, evaluator, [fold_id == i for i in range(folds)]
    )


def train_validation_split(
    df: DataFrame,
    estimator: Estimator,
    grid: Sequence[Hyperparameters],
    evaluator: Evaluator,
    train_ratio: float = 0.8,
    seed: Seed = 0,
) -> TuningResult:
    """Select the best hyperparameters by training on ``train_ratio`` of the rows and validating on the rest."""
    return _select_best_model(
        df,
        estimator,
        grid,
        evaluator,
        [uniform("id", seed=f"{seed}/validation") >= train_ratio],
    )
