"""Decision trees, random forests and gradient-boosted trees."""

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.learning.classification import with_num_classes_metadata
from gaugeworks.learning.fitting import fit_seeded, load_model, save_model
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.storage import Storage


def _fit_tree_model(
    estimator: Estimator,
    train: DataFrame,
    max_categories: int = 0,
    depth: int = 5,
    bins: int = 32,
    seed: int = 0,
) -> Model:
    """Fit a tree estimator, treating features with at most ``max_categories`` distinct values as categorical."""
    estimator.setParams(maxDepth=depth, maxBins=bins, seed=seed)
    if not max_categories:
        return fit_seeded(estimator, train)
    indexer = VectorIndexer(
        inputCol="features",
        outputCol="indexed",
        maxCategories=max_categories,
        handleInvalid="keep",
    )
    return fit_seeded(
        Pipeline(stages=[indexer, estimator.setFeaturesCol("indexed")]), train
    )


def tree_classifier(
    train: DataFrame, n_classes: int, impurity: str = "gini", **tree_params: int
) -> Model:
    """Fit a decision tree classifier that also outputs each row's ``leaf``.

    Throughout this module, ``tree_params`` accepts ``depth`` (5), ``bins`` (32), ``max_categories`` and ``seed``.
    """
    return _fit_tree_model(
        DecisionTreeClassifier(impurity=impurity, leafCol="leaf"),
        with_num_classes_metadata(train, n_classes),
        **tree_params,
    )


def forest_classifier(
    train: DataFrame,
    n_classes: int,
    n_trees: int = 10,
    subset_strategy: str = "auto",
    **tree_params: int,
) -> Model:
    """Fit a random forest classifier; ``subset_strategy`` sets how many features each split considers."""
    estimator = RandomForestClassifier(
        numTrees=n_trees, featureSubsetStrategy=subset_strategy
    )
    return _fit_tree_model(
        estimator, with_num_classes_metadata(train, n_classes), **tree_params
    )


def train_gbt_classifier(
    train: DataFrame, iterations: int = 10, **tree_params: int
) -> Model:
    """Fit a gradient-boosted tree classifier on labels 0 and 1 with logistic loss."""
    return _fit_tree_model(GBTClassifier(maxIter=iterations), train, **tree_params)


def tree_regressor(train: DataFrame, **tree_params: int) -> Model:
    """Fit a decision tree regressor that splits by variance reduction."""
    return _fit_tree_model(DecisionTreeRegressor(), train, **tree_params)


def forest_regressor(
    train: DataFrame,
    n_trees: int = 10,
    subset_strategy: str = "auto",
    **tree_params: int,
) -> Model:
    """Fit a random forest regressor that averages the predictions of its trees."""
    return _fit_tree_model(
        RandomForestRegressor(numTrees=n_trees, featureSubsetStrategy=subset_strategy),
        train,
        **tree_params,
    )


def train_gbt_regressor(
    train: DataFrame, iterations: int = 10, **tree_params: int
) -> Model:
    """Fit a gradient-boosted tree regressor with squared loss."""
    return _fit_tree_model(GBTRegressor(maxIter=iterations), train, **tree_params)


def describe_trees(model: Model) -> str:
    """Return the splits and leaves of a fitted tree model as indented text."""
    return (
        model.stages[-1] if isinstance(model, PipelineModel) else model
    ).toDebugString


def publish(spark: SparkSession, model: Model, model_dir: str | None = None) -> Model:
    """Save a tree model along with its description in ``trees.txt``, and return the reloaded model."""
    model_dir = model_dir or scratch_path(spark, "trees")
    version_path = save_model(spark, model, model_dir)
    Storage(spark, version_path).write(
        f"{version_path}/trees.txt", describe_trees(model)
    )
    log_metrics("tree_model", saved_in=version_path)
    return load_model(spark, type(model), model_dir)
