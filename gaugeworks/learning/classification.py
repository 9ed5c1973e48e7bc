"""Linear, naive Bayes and neural network classifiers. Labels are zero-based integers."""

from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.vectors import dot
from gaugeworks.learning.descent import fit_l1_svm
from gaugeworks.learning.fitting import NoTrainingData, fit, fit_seeded
from gaugeworks.learning.stages import LinearScorerModel
from gaugeworks.learning.tuning import map_concurrently


def logistic_regression(
    train: DataFrame,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    max_iterations: int = 100,
    threshold: float = 0.5,
) -> LogisticRegressionModel:
    """Fit binary logistic regression with an elastic-net penalty on the standardised coefficients."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
        threshold=threshold,
    )
    return fit(estimator, train)


def fit_multinomial_regression(
    train: DataFrame,
    n_classes: int,
    penalty: float = 0.3,
    l1_share: float = 0.8,
    max_iterations: int = 100,
) -> LogisticRegressionModel:
    """Fit softmax regression with one linear score per class, including classes absent from the training data."""
    estimator = LogisticRegression(
        family="multinomial",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
    )
    return fit(estimator, with_num_classes_metadata(train, n_classes))


def with_num_classes_metadata(df: DataFrame, n_classes: int) -> DataFrame:
    """Set the number of classes in the ``label`` metadata, saving the estimator a pass to infer it."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return df.withColumn("label", F.col("label").cast("double")).withMetadata(
        "label", metadata
    )


def linear_svm(
    train: DataFrame,
    n_features: int,
    penalty: float = 0.01,
    norm: str = "l2",
    max_iterations: int = 100,
) -> LinearScorerModel:
    """Fit a linear SVM (hinge loss) with ``l1`` or ``l2`` regularisation on standardised features."""
    if norm == "l1":
        coefficients, intercept = fit_l1_svm(train, n_features, penalty, max_iterations)
    elif norm == "l2":
        model = fit(
            LinearSVC(regParam=penalty, maxIter=max_iterations),
            with_num_classes_metadata(train, 2),
        )
        coefficients = model.coefficients.toArray()
        intercept = model.intercept
    else:
        raise ValueError(f"norm must be 'l1' or 'l2', not {norm!r}")
    return LinearScorerModel(["features"], coefficients.tolist(), intercept)


def naive_bayes(train: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit a multinomial naive Bayes model on counts that outputs the most likely label as ``predicted_class``.

    Spark's own ``prediction`` is only an index into the classes seen during training.
    """
    classes = train.agg(
        F.sort_array(F.collect_set(F.col("label").cast("int")))
    ).first()[0]
    if not classes:
        raise NoTrainingData("there are no rows to learn from")
    label_expr = f"array({', '.join(map(str, classes))})[int(prediction)]"
    index_to_label = SQLTransformer(
        statement=f"SELECT *, {label_expr} AS predicted_class FROM __THIS__"
    )
    return PipelineModel([fit(NaiveBayes(smoothing=smoothing), train), index_to_label])


def fit_mlp_classifier(
    train: DataFrame, layers: Sequence[int], max_iterations: int = 100, seed: int = 0
) -> PipelineModel:
    """Fit a multilayer perceptron on standardised features; ``layers`` lists layer sizes from input to output."""
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True
    )
    mlp = MultilayerPerceptronClassifier(
        featuresCol="standardised",
        layers=list(layers),
        maxIter=max_iterations,
        seed=seed,
    )
    return fit_seeded(Pipeline(stages=[scaler, mlp]), train)


def one_vs_rest(
    train: DataFrame,
    n_classes: int,
    estimator: LogisticRegression | LinearSVC | None = None,
) -> list[Model]:
    """Fit a one-vs-rest binary linear classifier for each class."""
    estimator = estimator or LogisticRegression(family="binomial")

    def fit_binary_model(label: int) -> Model:
        return fit(
            estimator.copy(),
            with_num_classes_metadata(
                train.withColumn("label", F.col("label") == label), 2
            ),
        )

    return map_concurrently(train.sparkSession, fit_binary_model, range(n_classes))


def predict_one_vs_rest(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Add each class's margin as ``score_<class>`` and the argmax as ``prediction``; ties go to the lowest class."""
    scores = {
        f"score_{label}": dot("features", model.coefficients, model.intercept)
        for label, model in enumerate(models)
    }
    best_class = F.array_position(F.array(*scores), F.array_max(F.array(*scores))) - 1
    return df.withColumns(scores).withColumn("prediction", best_class.cast("int"))
