"""Classification jobs on the points. Unless noted otherwise, ``output`` is the path the model is saved to."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs.points.inputs import (
    CLASSES,
    N_CATEGORIES,
    WIDTH,
    read_all_points,
    train_test_split,
    read_labelled_points,
    select_with_point_id,
)
from gaugeworks.jobs.support import empty_without_training_data
from gaugeworks.learning import classification, descent, trees
from gaugeworks.learning.fitting import (
    coefficient_rows,
    fit_with_params,
    predict,
    save_model,
    save_and_reload_model,
)
from gaugeworks.learning.tuning import map_concurrently
from gaugeworks.operators.metrics import (
    accuracy,
    area_under_roc,
    best_threshold,
    multiclass_metrics,
)
from gaugeworks.operators.relational import union_tagged
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows, write_parquet
from gaugeworks.sources.vector_text import parse_libsvm, write_sparse_vectors

SPARSE_WIDTH = 300

_HELD_OUT_SCHEMA = "point_id bigint, held_out boolean"
_COEFFICIENTS_SCHEMA = "slot int, coefficient double"
_CLASS_METRICS_SCHEMA = """category int, as_0 bigint, as_1 bigint, as_2 bigint,
    precision double, recall double, f1 double, accuracy double"""


def _probabilities() -> Column:
    return vector_to_array(F.col("probability"))


def _confidence() -> Column:
    return F.array_max(_probabilities()).alias("confidence")


def _prediction() -> Column:
    return F.col("prediction").cast("int")


def _report_accuracy_and_select(
    model_name: str, scored: DataFrame, *columns: Column | str
) -> DataFrame:
    log_metrics(
        model_name,
        held_out_accuracy=accuracy(scored.filter("held_out"), "prediction", "label"),
    )
    return select_with_point_id(scored, "held_out", *columns)


def _write_predictions(model: Model, points: DataFrame, output: str | None) -> None:
    predictions = select_with_point_id(
        predict(model, points), _prediction(), _probabilities().alias("probabilities")
    )
    write_parquet(
        predictions, output or scratch_path(points.sparkSession, "predictions")
    )


@empty_without_training_data(_COEFFICIENTS_SCHEMA)
def logistic_elastic_net(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit a binary logistic regression with elastic net regularisation and return its coefficients.

    Predictions are written to ``output``. The model is saved to ``model_folder`` if given.
    """
    points = read_labelled_points(spark, tables, "label")
    model = classification.logistic_regression(points, penalty=0.3, l1_share=0.8)
    if model_folder:
        save_model(spark, model, model_folder)
    log_metrics(
        "logistic_elastic_net", objective_history=model.summary.objectiveHistory
    )
    _write_predictions(model, points, output)
    return from_rows(
        spark,
        coefficient_rows(model.coefficients.toArray(), model.intercept),
        _COEFFICIENTS_SCHEMA,
    )


@empty_without_training_data(
    f"{_HELD_OUT_SCHEMA}, probability double, threshold double, prediction int"
)
def logistic_best_threshold(
    spark: SparkSession, tables: str, penalty: float = 0.01
) -> DataFrame:
    """Predict the label with logistic regression, using the threshold that maximises F1 on the training set."""
    points, train = train_test_split(read_labelled_points(spark, tables, "label"), 0.4)
    model = classification.logistic_regression(train, penalty)
    scored = predict(model, points).withColumn("probability", _probabilities()[1])
    threshold = best_threshold(scored.filter("NOT held_out"), "probability", "label")
    prediction = (F.col("probability") >= threshold).cast("int")
    classified = scored.withColumns(
        {"threshold": F.lit(threshold), "prediction": prediction}
    )
    return _report_accuracy_and_select(
        "logistic_best_threshold", classified, "probability", "threshold", "prediction"
    )


@empty_without_training_data(f"category int, {_COEFFICIENTS_SCHEMA}")
def multinomial_elastic_net(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit an elastic net softmax model, write predictions to ``output`` and return the per-category coefficients."""
    points = read_labelled_points(spark, tables, "category")
    model = classification.fit_multinomial_regression(
        points, N_CATEGORIES, penalty=0.3, l1_share=0.8
    )
    _write_predictions(model, points, output)
    per_category = enumerate(
        map(
            coefficient_rows,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
        )
    )
    rows = [
        (category, *row)
        for category, coefficients in per_category
        for row in coefficients
    ]
    return from_rows(spark, rows, f"category int, {_COEFFICIENTS_SCHEMA}")


@empty_without_training_data(_CLASS_METRICS_SCHEMA)
def multinomial_held_out_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-category test set metrics for an unregularised softmax model."""
    points, train = train_test_split(
        read_labelled_points(spark, tables, "category"), 0.4
    )
    model = classification.fit_multinomial_regression(
        train, N_CATEGORIES, penalty=0.0, l1_share=0.0
    )
    metrics = multiclass_metrics(
        predict(model, points.filter("held_out")),
        "prediction",
        "label",
        CLASSES["category"],
    )
    category = F.col("label").cast("int").alias("category")
    return metrics.select(
        category, "as_0", "as_1", "as_2", "precision", "recall", "f1", "accuracy"
    )


@empty_without_training_data(
    "model string, point_id bigint, penalty double, threshold double, probability double, prediction int"
)
def logistic_refit_overrides(spark: SparkSession, tables: str) -> DataFrame:
    """Return logistic regression predictions with and without ``regParam`` and ``threshold`` overrides."""
    points = read_labelled_points(spark, tables, "label")
    estimator = LogisticRegression(family="binomial", regParam=0.01)

    def fit_and_predict(overrides: Sequence[Mapping[str, float]]) -> DataFrame:
        model = fit_with_params(estimator, points, *overrides)
        params = [
            F.lit(model.getRegParam()).alias("penalty"),
            F.lit(model.getThreshold()).alias("threshold"),
        ]
        return select_with_point_id(
            predict(model, points),
            *params,
            _probabilities()[1].alias("probability"),
            _prediction(),
        )

    base_df, override_df = map_concurrently(
        spark, fit_and_predict, [[], [{"regParam": 0.1}, {"threshold": 0.55}]]
    )
    return union_tagged("model", base=base_df, override=override_df)


def logistic_gradient_descent(
    spark: SparkSession,
    tables: str,
    initial_weights: tuple[float, ...] = (0.0,) * 10,
    iterations: int = 5,
) -> DataFrame:
    """Fit logistic regression weights for the first ``len(initial_weights)`` features by gradient descent."""
    points = read_labelled_points(spark, tables, "label", len(initial_weights))
    weights = descent.logistic_gradient_descent(points, initial_weights, iterations)
    return from_rows(spark, enumerate(weights), "slot int, weight double")


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, score double, prediction int")
def linear_svm(
    spark: SparkSession, tables: str, output: str | None = None, norm: str = "l2"
) -> DataFrame:
    """Return the raw scores of a linear SVM with L2 regularisation, or L1 if ``norm="l1"``."""
    points, train = train_test_split(read_labelled_points(spark, tables, "label"), 0.2)
    fitted_model = classification.linear_svm(train, WIDTH, norm=norm)
    model = save_and_reload_model(
        spark, fitted_model, output or scratch_path(spark, "svm")
    )
    scored = model.transform(points).withColumnRenamed("raw_1", "score")
    log_metrics(
        "linear_svm",
        held_out_area_under_roc=area_under_roc(
            scored.filter("held_out"), "score", "label"
        ),
    )
    return select_with_point_id(scored, "held_out", "score", "prediction")


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, prediction int, probability double")
def naive_bayes_sparse(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Classify points with multinomial naive Bayes, using count features parsed from their LIBSVM lines."""
    lines = read_all_points(spark, tables).select(
        F.col("point_id").alias("id"), "sparse_line"
    )
    parsed = parse_libsvm(spread(lines), "sparse_line")
    has_valid_counts = (F.size("slots") == 0) | (
        (F.array_max("slots") < SPARSE_WIDTH) & (F.array_min("values") >= 0)
    )
    valid_df = parsed.filter(
        F.col("label").isin(*CLASSES["category"]) & has_valid_counts
    ).drop("valid")
    points, train = train_test_split(
        write_sparse_vectors(valid_df, SPARSE_WIDTH, scratch_path(spark, "counts")), 0.2
    )
    model = save_and_reload_model(
        spark,
        classification.naive_bayes(train),
        output or scratch_path(spark, "naive-bayes"),
    )
    scored = model.transform(points).withColumn("prediction", F.col("predicted_class"))
    return _report_accuracy_and_select(
        "naive_bayes", scored, "prediction", _confidence().alias("probability")
    )


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, leaf int, prediction int")
def tree_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the category with a decision tree and include each point's leaf index."""
    points, train = train_test_split(
        read_labelled_points(spark, tables, "category"), 0.3
    )
    model = trees.publish(
        spark, trees.tree_classifier(train, N_CATEGORIES, max_categories=4), output
    )
    return _report_accuracy_and_select(
        "tree_classifier",
        predict(model, points),
        F.col("leaf").cast("int"),
        _prediction(),
    )


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, prediction int, confidence double")
def forest_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the category with a random forest and include the predicted class probability."""
    points, train = train_test_split(
        read_labelled_points(spark, tables, "category"), 0.3
    )
    scored = predict(
        trees.publish(spark, trees.forest_classifier(train, N_CATEGORIES), output),
        points,
    )
    return _report_accuracy_and_select(
        "forest_classifier", scored, _prediction(), _confidence()
    )


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, probability double, prediction int")
def boosted_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the label with gradient-boosted trees."""
    points, train = train_test_split(read_labelled_points(spark, tables, "label"), 0.3)
    scored = predict(
        trees.publish(spark, trees.train_gbt_classifier(train), output), points
    )
    probability = _probabilities()[1].alias("probability")
    return _report_accuracy_and_select(
        "boosted_classifier", scored, probability, _prediction()
    )


@empty_without_training_data(f"{_HELD_OUT_SCHEMA}, prediction int, confidence double")
def perceptron_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the category with a multilayer perceptron that has hidden layers of five and four units."""
    points, train = train_test_split(
        read_labelled_points(spark, tables, "category"), 0.4
    )
    scored = predict(
        classification.fit_mlp_classifier(train, [WIDTH, 5, 4, N_CATEGORIES]), points
    )
    return _report_accuracy_and_select(
        "perceptron_classifier", scored, _prediction(), _confidence()
    )


@empty_without_training_data(
    f"{_HELD_OUT_SCHEMA}, score_0 double, score_1 double, score_2 double, prediction int"
)
def one_vs_rest_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the category with one-vs-rest logistic regression."""
    points, train = train_test_split(
        read_labelled_points(spark, tables, "category"), 0.2
    )
    scored = classification.predict_one_vs_rest(
        classification.one_vs_rest(train, N_CATEGORIES), points
    )
    score_columns = [f"score_{label}" for label in CLASSES["category"]]
    return _report_accuracy_and_select(
        "one_vs_rest", scored, *score_columns, "prediction"
    )
