"""Reproducible model fitting and model persistence."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol, Self, TypeVar

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeworks.plans.workspace import cached, ensure_checkpoint_dir
from gaugeworks.sources.versions import VersionedFolder

# Below the minimum, task overhead outweighs the extra parallelism; above the maximum, a task is too large.
_FEWEST_ROWS_PER_TASK = 8_000
_MOST_ROWS_PER_TASK = 1_000_000
# Task count at which tasks start to grow beyond the minimum size.
_SMALL_TASKS = 64


class NoTrainingData(ValueError):
    """Raised when there are too few rows to fit a model."""


class Persistable(Protocol):
    """An object with Spark ML-style ``save`` and ``load`` methods."""

    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, path: str) -> Self: ...


Stored = TypeVar("Stored", bound=Persistable)


def with_ml_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` to a Spark ML vector if it is an array column."""
    if "features" in df.columns and isinstance(
        df.schema["features"].dataType, ArrayType
    ):
        return df.withColumn("features", array_to_vector(F.col("features")))
    return df


def get_num_training_partitions(n_rows: int) -> int:
    """Return a partition count for iterative training that is independent of the cluster."""
    n_small_tasks = min(_SMALL_TASKS, math.ceil(n_rows / _FEWEST_ROWS_PER_TASK))
    return max(n_small_tasks, math.ceil(n_rows / _MOST_ROWS_PER_TASK), 1)


@contextmanager
def training_rows(df: DataFrame, weight: int = 1) -> Iterator[DataFrame]:
    """Yield ``df`` partitioned and sorted by ``id``, then cached; ``weight`` is the relative compute cost per row.

    Seeded estimators sample by partition and row position. A deterministic layout keeps their samples
    the same across reruns, clusters, and partitions recomputed after executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_rows = df.count()
    if not n_rows:
        raise NoTrainingData("there are no rows to learn from")
    with cached(
        df.repartition(
            get_num_training_partitions(n_rows * weight), "id"
        ).sortWithinPartitions("id")
    ) as train_df:
        yield train_df


def fit(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a deterministic estimator on the existing partitioning, without a shuffle."""
    if df.isEmpty():
        raise NoTrainingData("there are no rows to learn from")
    return estimator.fit(with_ml_vectors(df))


def fit_seeded(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a randomised estimator reproducibly, using :func:`training_rows`."""
    with training_rows(df) as train_df:
        return estimator.fit(with_ml_vectors(train_df))


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Return ``df`` with the model's output columns added."""
    return model.transform(with_ml_vectors(df))


def copy_with_params(
    estimator: Estimator, *overrides: Mapping[str, object]
) -> Estimator:
    """Copy the estimator with params overridden by name. Later overrides take precedence."""
    return estimator.copy(
        {
            estimator.getParam(name): value
            for params in overrides
            for name, value in params.items()
        }
    )


def fit_with_params(
    estimator: Estimator, df: DataFrame, *overrides: Mapping[str, object]
) -> Model:
    """Fit with param overrides, without mutating the estimator."""
    return fit(copy_with_params(estimator, *overrides), df)


def coefficient_rows(
    coefficients: Sequence[float], intercept: float
) -> list[tuple[int, float]]:
    """Return ``(feature_index, coefficient)`` pairs, with the intercept at index -1."""
    return [
        (index, float(value))
        for index, value in enumerate([intercept, *coefficients], start=-1)
    ]


def save_model(spark: SparkSession, model: Persistable, folder: str) -> str:
    """Publish a model or unfitted estimator as the new current version in ``folder``."""
    return VersionedFolder(spark, folder).publish(
        lambda version_path: model.save(f"{version_path}/model")
    )


def load_model(spark: SparkSession, model_class: type[Stored], folder: str) -> Stored:
    """Load the latest model version written to ``folder`` by :func:`save_model`."""
    version_path = VersionedFolder(spark, folder).latest()
    if version_path is None:
        raise FileNotFoundError(f"no model has been saved in {folder}")
    return model_class.load(f"{version_path}/model")


def save_and_reload_model(spark: SparkSession, model: Stored, folder: str) -> Stored:
    """Save and reload a model, so results come from the same artifact that downstream consumers load."""
    save_model(spark, model, folder)
    return load_model(spark, type(model), folder)
