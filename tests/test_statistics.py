"""Check matrix decompositions, statistical tests and metrics against NumPy and worked examples."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gaugeworks.jobs import documents, messages
from gaugeworks.jobs.points import features, geometry, statistics
from gaugeworks.operators import metrics
from gaugeworks.operators.features import r_formula
from gaugeworks.operators.matrix import compute_moments, svd
from gaugeworks.operators.statistics import correlation_matrix
from gaugeworks.operators.term_weights import english_stop_words
from tests.comparison import assert_rows_equal
from tests.points import usable


def _normalise_signs(vectors: np.ndarray) -> np.ndarray:
    return np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )


def test_pca_projection_matches_numpy(spark, tables, records):
    points = usable(records)
    components = _normalise_signs(
        np.linalg.svd(points.x - points.x.mean(axis=0), full_matrices=False).Vh[:3]
    )
    actual = points.aligned(geometry.pca_projection(spark, tables))
    np.testing.assert_allclose(
        actual[["pc1", "pc2", "pc3"]], points.x @ components.T, atol=1e-7
    )


def test_truncated_svd_matches_numpy(spark, tables, records):
    points = usable(records)
    _, sigma, v = np.linalg.svd(points.x, full_matrices=False)
    v = _normalise_signs(v[:5]).T
    actual = (
        geometry.truncated_svd(spark, tables)
        .toPandas()
        .pivot(index=["factor", "entry_id"], columns="component", values="value")
    )
    for factor, expected in {
        "s": [sigma[:5]],
        "v": v,
        "u": points.x @ v / sigma[:5],
    }.items():
        np.testing.assert_allclose(actual.loc[factor], expected, atol=1e-9)


def test_handles_degenerate_matrices(frame):
    df = frame("v array<double>", *[[1e9 + n, 0.1, -2.0 * n] for n in range(50)])
    assert_rows_equal(
        correlation_matrix(df, "v", 3), [(0, 1, None), (0, 2, -1.0), (1, 2, None)]
    )
    assert compute_moments(df.limit(0), "v", 3).n == 0
    assert svd(frame("v array<double>", [1.0, 2.0], [2.0, 4.0]), "v", 2, 2)[
        0
    ] == pytest.approx([5.0])


def test_sampled_cosine_similarity_approximates_exact_values(spark, tables):
    actual = geometry.column_cosine_sampled(spark, tables).toPandas()
    assert_rows_equal(
        actual[["slot_a", "slot_b", "cosine"]].itertuples(index=False),
        geometry.column_cosine_similarity(spark, tables),
    )
    errors = (actual.cosine - actual.estimate).abs()
    assert 0 < errors.mean() < 0.02 and errors.max() < 0.1
    np.testing.assert_allclose(actual.mean_abs_error, errors.mean())


def test_kolmogorov_smirnov_matches_reference(spark, tables, records):
    x = np.sort(usable(records).x, axis=0)
    cdfs = {
        "normal": np.vectorize(lambda v: math.erfc(-v / 2**0.5) / 2),
        "uniform": lambda v: np.clip((v + 3) / 6, 0, 1),
    }
    n, expected = len(x), []
    for feature_index in range(3):
        for name, cdf in cdfs.items():
            cdf_diffs = cdf(x[:, feature_index]) - np.arange(n) / n
            ks_statistic = float(max(cdf_diffs.max(), (1 / n - cdf_diffs).max()))
            p_value = -2 * sum(
                (-1) ** k * math.exp(-2 * n * (k * ks_statistic) ** 2)
                for k in range(1, 99)
            )
            expected.append((feature_index, name, n, ks_statistic, p_value))
    assert_rows_equal(statistics.ks_distribution_test(spark, tables), expected)


def _chi_square_tail(statistic: float, dof: int) -> float:
    half = statistic / 2
    series = sum(
        math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
        for k in range(dof % 2, dof, 2)
    )
    return series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0)


def test_numeric_binning(spark, tables, records):
    targets = pd.Series(
        {row["point_id"]: row["target"] for row in records("labeled_points")}
    ).dropna()
    actual = (
        features.numeric_binning(spark, tables)
        .toPandas()
        .set_index("point_id")
        .loc[targets.index]
    )
    splits = actual.low_cut.iloc[0], actual.high_cut.iloc[0]
    for tertile, split in enumerate(splits, 1):
        tolerance = 0.001 * len(targets) + 1
        assert (
            (targets < split).sum() - tolerance
            <= tertile * len(targets) / 3
            <= (targets <= split).sum() + tolerance
        )
    assert (actual.above == (targets > 0.5)).all()
    assert (actual.bucket == np.digitize(targets, [-0.5, 0, 0.5])).all()
    assert (actual.quantile_bucket == np.digitize(targets, splits)).all()


def test_r_formula_handles_empty_strings_and_constant_columns(frame):
    df = frame(
        "y boolean, kind string, same string, n int",
        (True, "", "x", 2),
        (False, "", "x", 3),
        (False, "b", "x", 4),
    )
    expected = [
        (True, "", "x", 2, [1.0, 2.0], 1.0),
        (False, "", "x", 3, [1.0, 3.0], 0.0),
        (False, "b", "x", 4, [0.0, 4.0], 0.0),
    ]
    assert_rows_equal(r_formula(df, "y ~ .", "features", "label"), expected)


def test_chi_square_selection_writes_selected_features(
    spark, tables, records, tmp_path
):
    ranking_df = features.chi_square_feature_selection(
        spark, tables, str(tmp_path / "points"), keep=2
    )
    points = usable(records, "category")
    indices = sorted(row.slot for row in ranking_df.where("selected").collect())
    assert np.array_equal(
        np.stack(points.aligned(spark.read.parquet(str(tmp_path / "points"))).features),
        points.x[:, indices],
    )


def test_hashed_tf_idf_matches_reference(spark, tables):
    lines = {
        row.message_id: " ".join(row.tokens)
        for row in messages.text_token_features(spark, tables).collect()
    }
    actual = messages.hashed_tf_idf(spark, tables).collect()
    buckets = {row.term: row.bucket for row in actual}
    term_counts = {
        key: Counter(re.findall("[^ ]+", line)) for key, line in lines.items()
    }
    bucket_tf = {
        key: Counter(buckets[term] for term in counts.elements())
        for key, counts in term_counts.items()
    }
    doc_freq = Counter(bucket for counts in bucket_tf.values() for bucket in counts)
    idf = {
        bucket: math.log((len(lines) + 1) / (n + 1)) * (n > 1)
        for bucket, n in doc_freq.items()
    }
    assert_rows_equal(
        actual,
        [
            (
                key,
                term,
                n,
                buckets[term],
                bucket_tf[key][buckets[term]],
                bucket_tf[key][buckets[term]] * idf[buckets[term]],
            )
            for key, counts in term_counts.items()
            for term, n in counts.items()
        ],
    )
    assert (
        set(doc_freq) == set(range(20))
        and max(Counter(buckets.values()).values()) < len(buckets) / 10
    )


def test_custom_vocabulary_and_english_stop_words(spark, make_tables):
    docs = [
        {"doc_id": 1, "text": "b B a"},
        {"doc_id": 2, "text": "a c"},
        {"doc_id": 3, "text": ""},
    ]
    actual = documents.vocabulary_tf_idf(
        spark, make_tables(documents=docs), vocabulary=["unused", "b"]
    )
    assert_rows_equal(actual, [(1, "b", 1, 2, 2 * math.log(2))])
    assert {"the", "ourselves", "mine!"} <= set(english_stop_words(["mine!"]))


def test_single_class_auc_and_best_threshold(frame):
    for label, expected_auc in ((1, 1.0), (0, 0.0)):
        single_class_df = frame("score double, label int", (0.1, label), (0.2, label))
        assert metrics.area_under_roc(single_class_df, "score", "label") == expected_auc
    two_class_df = frame(
        "score double, label int", (0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1)
    )
    assert metrics.best_threshold(two_class_df, "score", "label") == 0.9


def test_multilabel_metrics(frame):
    predictions_df = frame(
        "p array<int>, t array<int>", ([0, 1], [0]), ([], [1]), ([1, 1], [1]), ([], [])
    )
    actual = dict(
        metrics.multilabel_metrics(predictions_df, "p", "t", [0, 1]).collect()
    )
    expected = {
        "precision": 3 / 8,
        "recall": 1 / 2,
        "subset_accuracy": 1 / 2,
        "hamming_loss": 1 / 4,
        "micro_f1": 2 / 3,
        "recall_1": 1 / 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_ranking_metrics(frame):
    ranked = frame(
        "user int, item string, position int",
        (1, "a", 1),
        (1, "b", 2),
        (1, "c", 3),
        (2, "a", 1),
    )
    relevant = frame(
        "user int, item string", (1, "b"), (1, "c"), (1, "c"), (1, "z"), (3, "a")
    )
    dcg = 1 / math.log2(3)
    assert_rows_equal(
        metrics.ranking_metrics(ranked, relevant, "user", "item", [2]),
        [(2, 1 / 4, dcg / (1 + dcg) / 2, 7 / 36)],
    )


def test_regression_metrics(frame):
    predictions_df = frame("p double, y double", (1.0, 0.0), (5.0, 2.0), (None, 9.0))
    assert_rows_equal(
        metrics.regression_metrics(predictions_df, "p", "y"),
        [(2, 5.0, math.sqrt(5), 2.0, -4.0, 8.0)],
    )
