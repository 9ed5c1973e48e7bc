"""Test classifiers against the exact minimum of their objective function or by held-out accuracy."""

import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from gaugeworks.jobs.points import classifiers, features
from gaugeworks.learning import classification
from gaugeworks.learning.fitting import (
    load_model,
    predict,
    save_model,
    copy_with_params,
)
from gaugeworks.learning.stages import LinearScorer, RowFunction, Shift
from tests.comparison import assert_rows_equal
from tests.points import Points, area_under_roc, usable, add_intercept_column

EXAMPLE_SCHEMA = "id bigint, features array<double>, label double"


class LogisticObjective:
    """Mean log loss plus an elastic net penalty on standardised coefficients.

    Weight matrices have one row per class (a single row if binary), with the intercept in column 0.
    """

    def __init__(self, points: Points, l1: float, l2: float):
        self.mean = points.x.mean(axis=0)
        self.deviation = points.x.std(axis=0, ddof=1)
        self.x = add_intercept_column((points.x - self.mean) / self.deviation)
        self.y = points.y
        self.l1 = l1
        self.l2 = l2

    def standardised(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                weights[:, 0] + weights[:, 1:] @ self.mean,
                weights[:, 1:] * self.deviation,
            ]
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        odds = np.exp(self.x @ weights.T)
        odds = add_intercept_column(odds) if len(weights) == 1 else odds
        return odds / odds.sum(axis=1, keepdims=True)

    def value(self, weights: np.ndarray) -> float:
        loss = -np.log(
            self.probabilities(weights)[np.arange(len(self.y)), self.y]
        ).mean()
        return (
            loss
            + self.l1 * np.abs(weights[:, 1:]).sum()
            + self.l2 * np.square(weights[:, 1:]).sum()
        )

    def minimiser(self, n_rows: int) -> np.ndarray:
        weights = np.zeros((n_rows, 13))
        penalty_mask = np.arange(13) > 0
        for _ in range(3000):
            errors = (self.probabilities(weights) - np.eye(max(n_rows, 2))[self.y])[
                :, -n_rows:
            ]
            updated = weights - 0.5 * (
                errors.T @ self.x / len(self.y) + 2 * self.l2 * weights * penalty_mask
            )
            weights = np.sign(updated) * np.maximum(
                np.abs(updated) - 0.5 * self.l1 * penalty_mask, 0
            )
        return weights


def test_binary_elastic_net(spark, tables, records, reports, tmp_path):
    points = usable(records, "label")
    objective = LogisticObjective(points, l1=0.24, l2=0.03)
    coefficients_df = classifiers.logistic_elastic_net(
        spark, tables, str(tmp_path / "out")
    )
    weights = objective.standardised(
        np.array(sorted(coefficients_df.collect()))[:, 1].reshape(1, 13)
    )
    assert objective.value(weights) == pytest.approx(
        objective.value(objective.minimiser(1)), rel=1e-4
    )
    assert len(reports["logistic_elastic_net"][0]["objective_history"]) > 1
    points.aligned(spark.read.parquet(str(tmp_path / "out")))


def test_multinomial_elastic_net(spark, tables, records):
    objective = LogisticObjective(usable(records, "category"), l1=0.24, l2=0.03)
    coefficients_df = classifiers.multinomial_elastic_net(spark, tables)
    weights = objective.standardised(
        np.array(sorted(coefficients_df.collect()))[:, 2].reshape(3, 13)
    )
    assert objective.value(weights) == pytest.approx(
        objective.value(objective.minimiser(3)), rel=1e-3
    )


def test_selected_threshold_maximises_training_f1(spark, tables, records):
    points = usable(records, "label")
    result = points.aligned(classifiers.logistic_best_threshold(spark, tables), 0.4)
    scores = result.probability[~result.held_out].to_numpy()
    labels = points.y[~result.held_out]

    def f1(threshold: float) -> float:
        return (
            2
            * labels[scores >= threshold].sum()
            / (labels.sum() + (scores >= threshold).sum())
        )

    assert set(result.threshold) == {
        max(scores, key=lambda threshold: (f1(threshold), threshold))
    }
    assert (result.prediction == (result.probability >= result.threshold)).all()
    assert (result.prediction == points.y)[result.held_out].mean() >= 0.8


def test_multinomial_held_out_metrics(spark, tables, records):
    metrics = (
        classifiers.multinomial_held_out_scores(spark, tables)
        .toPandas()
        .sort_values("category")
    )
    confusion = metrics[["as_0", "as_1", "as_2"]].to_numpy()
    assert confusion.sum() / len(usable(records, "category").y) == pytest.approx(
        0.4, abs=0.04
    )
    np.testing.assert_allclose(
        metrics.recall, confusion.diagonal() / confusion.sum(axis=1)
    )
    assert (metrics.accuracy >= 0.93).all()


def test_refit_applies_param_overrides(spark, tables, records):
    points = usable(records, "label")
    predictions_df = classifiers.logistic_refit_overrides(spark, tables)
    for model, penalty, threshold in (("base", 0.01, 0.5), ("override", 0.1, 0.55)):
        result = points.aligned(predictions_df.where(predictions_df.model == model))
        objective = LogisticObjective(points, 0, penalty / 2)
        np.testing.assert_allclose(
            result.probability,
            objective.probabilities(objective.minimiser(1))[:, 1],
            atol=0.005,
        )
        assert (result.prediction == (result.probability > threshold)).all()
        assert set(zip(result.penalty, result.threshold)) == {(penalty, threshold)}


def test_copy_with_params_applies_overrides_in_order_without_mutating_estimator(spark):
    estimator = LogisticRegression(regParam=0.01, maxIter=7)
    copied = copy_with_params(
        estimator, {"regParam": 0.5, "tol": 0.1}, {"regParam": 0.2}
    )
    assert (
        copied.getRegParam(),
        copied.getTol(),
        copied.getMaxIter(),
        estimator.getRegParam(),
    ) == (0.2, 0.1, 7, 0.01)


def test_gradient_descent(spark, tables, records):
    points = usable(records, "label")
    weights = np.zeros(10)
    x, y = points.x[:, :10], 2 * points.y - 1
    for _ in range(5):
        weights -= x.T @ (y * (np.tanh(y * (x @ weights) / 2) - 1) / 2)
    assert_rows_equal(
        classifiers.logistic_gradient_descent(spark, tables),
        enumerate(weights.tolist()),
    )


def test_svm(spark, tables, records, reports):
    points = usable(records, "label")
    result = points.aligned(classifiers.linear_svm(spark, tables), 0.2)
    assert np.linalg.lstsq(add_intercept_column(points.x), result.score)[1] < 1e-12
    assert (result.prediction == (result.score > 0)).all()
    assert (result.prediction == points.y)[result.held_out].mean() >= 0.82
    auc = area_under_roc(result.score[result.held_out], points.y[result.held_out])
    assert reports["linear_svm"] == [{"held_out_area_under_roc": pytest.approx(auc)}]


def test_l1_penalty_zeroes_uninformative_coefficients(frame):
    x = np.random.default_rng(0).normal(size=(200, 3)) * [10, 1, 0] + 5
    train_df = frame(
        EXAMPLE_SCHEMA,
        *[(n, row, float(row[0] > 5)) for n, row in enumerate(x.tolist())]
    )
    model = classification.linear_svm(
        train_df, 3, penalty=0.2, norm="l1", max_iterations=12
    )
    assert model.getOrDefault("coefficients")[1:] == [0, 0]
    assert model.transform(train_df).where("prediction = label").count() >= 190


def test_naive_bayes(spark, tables, records):
    parsed = {}
    for row in records("labeled_points"):
        label, *entries = re.split(" +", (row["sparse_line"] or "").strip(" "))
        if label in ("0", "1", "2") and all(
            re.fullmatch(r"\d+:\d+(\.\d+)?", entry) for entry in entries
        ):
            counts = [
                (int(entry.split(":")[0]), float(entry.split(":")[1]))
                for entry in entries
            ]
            if (np.diff([0, *[index for index, _ in counts], 301]) > 0).all():
                parsed[row["point_id"]] = [
                    dict(counts).get(index, 0) for index in range(1, 301)
                ], int(label)
    points = Points(
        np.array(sorted(parsed)),
        *map(np.array, zip(*[parsed[key] for key in sorted(parsed)]))
    )
    result = points.aligned(classifiers.naive_bayes_sparse(spark, tables), 0.2)
    train_one_hot = np.eye(3)[points.y] * ~result.held_out.to_numpy()[:, None]
    totals = train_one_hot.T @ points.x + 1
    scores = (
        np.log(train_one_hot.sum(axis=0) + 1)
        + points.x @ np.log(totals / totals.sum(axis=1, keepdims=True)).T
    )
    assert (result.prediction == scores.argmax(axis=1)).all()
    np.testing.assert_allclose(
        result.probability,
        np.exp(scores.max(axis=1) - np.logaddexp.reduce(scores, axis=1)),
    )


def test_naive_bayes_preserves_labels_when_class_is_missing(frame):
    train_df = frame(EXAMPLE_SCHEMA, (1, [5.0, 0.0], 2.0), (2, [0.0, 5.0], 1.0))
    assert_rows_equal(
        predict(classification.naive_bayes(train_df), train_df).select(
            "id", "predicted_class"
        ),
        [(1, 2), (2, 1)],
    )


def test_decision_tree(spark, tables, records, tmp_path):
    points = usable(records, "category")
    result = points.aligned(
        classifiers.tree_classifier(spark, tables, str(tmp_path)), 0.3
    )
    for _, leaf in result[~result.held_out].groupby("leaf"):
        class_counts = np.bincount(points.y[leaf.index])
        assert (class_counts[leaf.prediction] == class_counts.max()).all()
    assert (
        result.leaf.nunique() <= 32
        and (result.prediction == points.y)[result.held_out].mean() >= 0.93
    )
    assert "If (feature" in next(tmp_path.glob("*/*/trees.txt")).read_text()
    assert 10 in load_model(spark, PipelineModel, str(tmp_path)).stages[0].categoryMaps


def _assert_confidence_calibrated(found, points: Points) -> None:
    is_correct = found.prediction == points.y
    assert (
        found.confidence.between(1 / 3, 1).all()
        and area_under_roc(found.confidence, is_correct) > 0.65
    )
    assert abs(found.confidence.mean() - is_correct.mean()) < 0.15


def _assert_positive_class_probability(found, points: Points) -> None:
    assert (
        found.prediction == (found.probability > 0.5)
    ).all() and found.probability.nunique() > 50
    assert np.square(found.probability - points.y)[found.held_out].mean() < 0.14


def _assert_optimal_log_odds(found, points: Points) -> None:
    scores = found[["score_0", "score_1", "score_2"]].to_numpy()
    train_mask = ~found.held_out.to_numpy()
    errors = (np.exp(-np.logaddexp(0, -scores)) - np.eye(3)[points.y])[train_mask]
    gradients = (
        add_intercept_column(points.x / points.x.std(axis=0))[train_mask].T
        @ errors
        / train_mask.sum()
    )
    assert (found.prediction == scores.argmax(axis=1)).all() and np.abs(
        gradients
    ).max() < 1e-3


@pytest.mark.parametrize(
    ("job", "label", "share", "accuracy", "check"),
    [
        (
            classifiers.forest_classifier,
            "category",
            0.3,
            0.93,
            _assert_confidence_calibrated,
        ),
        (
            classifiers.boosted_classifier,
            "label",
            0.3,
            0.8,
            _assert_positive_class_probability,
        ),
        (
            classifiers.perceptron_classifier,
            "category",
            0.4,
            0.9,
            _assert_confidence_calibrated,
        ),
        (
            classifiers.one_vs_rest_classifier,
            "category",
            0.2,
            0.93,
            _assert_optimal_log_odds,
        ),
    ],
)
def test_held_out_accuracy(
    spark, tables, records, reports, job, label, share, accuracy, check
):
    points = usable(records, label)
    result = points.aligned(job(spark, tables), share)
    check(result, points)
    actual = (result.prediction == points.y)[result.held_out].mean()
    assert actual >= accuracy and list(reports.values())[-1] == [
        {"held_out_accuracy": pytest.approx(actual)}
    ]


def test_custom_function_is_saved_with_pipeline(spark, make_tables):
    tables_dir = make_tables(
        labeled_points=[{"point_id": 1, "features": [3.0, 4.0] + [0.0] * 10}]
    )
    stage = RowFunction("math:hypot", ["v1", "v2"], "v4")
    result = features.custom_stage_scoring(
        spark,
        tables_dir,
        statement="SELECT *, v1 AS v3 FROM __THIS__",
        own_stages=[stage],
    )
    assert_rows_equal(result, [(1, 3.0, 5.0, 3.5, 1.5, -1.5, 0)])


def test_custom_stage_validation_fitting_and_persistence(spark, frame, tmp_path):
    with pytest.raises(TypeError, match="must be a double"):
        Shift("x", "y").transform(frame("x int", 1))
    df = frame("x double, v array<double>", (1.0, [2.0, 3.0]))
    assert LinearScorer(["x", "v"]).fit(df).getOrDefault("coefficients") == [0, 0, 0]
    for shift in (1.0, 2.0):
        save_model(spark, Shift("x", "y", shift), str(tmp_path))
    assert load_model(spark, Shift, str(tmp_path)).transform(df).first().y == 3.0
