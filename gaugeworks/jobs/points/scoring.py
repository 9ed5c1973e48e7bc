"""Train and save models, then reuse the saved models to score points."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.vectors import dot
from gaugeworks.jobs.points.inputs import (
    CONTINUOUS_SLOTS,
    feature_rows,
    train_test_split,
    read_labelled_points,
    select_with_point_id,
)
from gaugeworks.learning.classification import (
    logistic_regression,
    with_num_classes_metadata,
)
from gaugeworks.learning.clustering import Mixture, gaussian_mixture
from gaugeworks.learning.fitting import (
    NoTrainingData,
    Persistable,
    load_model,
    save_model,
)
from gaugeworks.learning.regression import linear_regression
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.versions import VersionedFolder

HELD_OUT_SHARE = 0.4


def _publish(
    rows: DataFrame, fit_fn: Callable[[DataFrame], Persistable], model_path: str
) -> None:
    try:
        save_model(
            rows.sparkSession,
            fit_fn(train_test_split(rows, HELD_OUT_SHARE).train),
            model_path,
        )
    except NoTrainingData as exc:
        log_metrics("saved_model_scoring", not_trained=model_path, reason=str(exc))


def score_with_saved_models(points: DataFrame, models_dir: str) -> DataFrame:
    """Add ``probability``, ``predicted_target``, ``component`` and ``log_density`` to rows with ``features``.

    Loads the latest versions of the ``logistic``, ``linear`` and ``mixture`` models under ``models_dir``.
    If a model is missing, its output columns are null.
    """
    spark = points.sparkSession
    null_col = F.lit(None).cast("double")

    def load_if_exists(model_cls: type, name: str) -> Persistable | None:
        return VersionedFolder(spark, f"{models_dir}/{name}").latest() and load_model(
            spark, model_cls, f"{models_dir}/{name}"
        )

    def compute_margin(model_cls: type, name: str) -> Column:
        model = load_if_exists(model_cls, name)
        return (
            dot("features", model.coefficients.toArray(), model.intercept)
            if model
            else null_col
        )

    probability = 1 / (1 + F.exp(-compute_margin(LogisticRegressionModel, "logistic")))
    predicted_target = compute_margin(LinearRegressionModel, "linear")
    scored_df = points.withColumns(
        {"probability": probability, "predicted_target": predicted_target}
    )
    if mixture := load_if_exists(Mixture, "mixture"):
        return mixture.score(scored_df)
    return scored_df.withColumns(
        {"component": null_col.cast("int"), "log_density": null_col}
    )


def saved_model_scoring(
    spark: SparkSession, tables: str, output: str | None = None, train: bool = True
) -> DataFrame:
    """Score every point with the logistic, linear and Gaussian mixture models saved in ``output``.

    The models are trained on 60% of the points, saved, and reloaded for scoring.
    If ``train`` is false, the models saved by a previous run are used.
    """
    if not train and output is None:
        raise ValueError(
            "without training, output has to name the folder of the saved models"
        )
    output = output or scratch_path(spark, "models")
    if train:
        labelled_df = with_num_classes_metadata(
            read_labelled_points(spark, tables, "label"), 2
        )
        _publish(labelled_df, logistic_regression, f"{output}/logistic")
        _publish(
            read_labelled_points(spark, tables, "target"),
            linear_regression,
            f"{output}/linear",
        )
        _publish(
            feature_rows(spark, tables, CONTINUOUS_SLOTS),
            gaussian_mixture,
            f"{output}/mixture",
        )
    scored_df = score_with_saved_models(
        train_test_split(feature_rows(spark, tables), HELD_OUT_SHARE).points, output
    )
    return select_with_point_id(
        scored_df,
        "held_out",
        "probability",
        "predicted_target",
        "component",
        "log_density",
    )
