"""Train an estimator selected by name, with any Spark parameters, and evaluate it on held-out data."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel, classification, regression
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame

from gaugeworks.learning.fitting import (
    NoTrainingData,
    fit_seeded,
    predict,
    copy_with_params,
)
from gaugeworks.operators.metrics import accuracy, regression_metrics

CLASSIFIERS = {
    "logistic": classification.LogisticRegression,
    "svm": classification.LinearSVC,
    "naive-bayes": classification.NaiveBayes,
    "perceptron": classification.MultilayerPerceptronClassifier,
    "tree-classifier": classification.DecisionTreeClassifier,
    "forest-classifier": classification.RandomForestClassifier,
    "boosted-classifier": classification.GBTClassifier,
}
REGRESSORS = {
    "linear": regression.LinearRegression,
    "glm": regression.GeneralizedLinearRegression,
    "tree-regressor": regression.DecisionTreeRegressor,
    "forest-regressor": regression.RandomForestRegressor,
    "boosted-regressor": regression.GBTRegressor,
}


def train_by_name(
    name: str, train: DataFrame, params: Mapping[str, object]
) -> PipelineModel:
    """Fit the named estimator to output a ``prediction`` of ``label``. Classes may be any numbers, such as -1 and 1."""
    estimator = (CLASSIFIERS | REGRESSORS)[name]()
    # Default to a fixed seed; otherwise the estimator would get a different one in every Python process.
    estimator = copy_with_params(
        estimator, {"seed": 0} if estimator.hasParam("seed") else {}, params
    )
    if name in REGRESSORS:
        return fit_seeded(Pipeline(stages=[estimator]), train)
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train)
    if len(indexer.labels) < 2:
        raise NoTrainingData("a classifier needs at least two classes")
    model = fit_seeded(
        estimator.setParams(labelCol="class", predictionCol="likeliest"),
        indexer.transform(train),
    )
    label_decoder = IndexToString(
        inputCol="likeliest", outputCol="likeliest_label", labels=indexer.labels
    )
    cast_stage = SQLTransformer(
        statement="SELECT *, double(likeliest_label) AS prediction FROM __THIS__"
    )
    return PipelineModel([model, label_decoder, cast_stage])


def quality(name: str, model: PipelineModel, df: DataFrame) -> dict[str, float | None]:
    """Evaluate a model from :func:`train_by_name`: accuracy for a classifier, error metrics for a regressor."""
    predictions_df = predict(model, df)
    if name in REGRESSORS:
        return (
            regression_metrics(predictions_df, "prediction", "label").first().asDict()
        )
    return {"accuracy": accuracy(predictions_df, "prediction", "label")}
