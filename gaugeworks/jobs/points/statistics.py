"""Statistics for the points dataset, and classification metrics that use existing columns as predictions."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.distributions import normal_cdf, uniform_cdf
from gaugeworks.functions.numbers import is_finite
from gaugeworks.jobs.points.inputs import (
    CLASSES,
    SLOTS_SQL,
    UNIT_SCALE_SLOTS,
    USABLE_SQL,
    WIDTH,
    read_all_points,
    read_valid_points,
)
from gaugeworks.operators import metrics, statistics

DISTRIBUTIONS = {
    "normal": normal_cdf,
    "uniform": partial(uniform_cdf, low=-3.0, high=3.0),
}

_PREDICTED_CATEGORY_INDEX = 10


def vector_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, variance, non-zero count, minimum and maximum of each feature."""
    return statistics.vector_summary(read_valid_points(spark, tables), "features")


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the features and the target, which is reported as slot -1."""
    return statistics.correlation(
        read_valid_points(spark, tables).filter(is_finite("target")),
        "target",
        "features",
        WIDTH,
    )


def ks_distribution_test(
    spark: SparkSession,
    tables: str,
    distributions: Mapping[str, Callable[[Column], Column]] = DISTRIBUTIONS,
) -> DataFrame:
    """Run Kolmogorov-Smirnov tests of the three unit-scale features against each CDF."""
    unit_scale_features = F.slice("features", 1, UNIT_SCALE_SLOTS)
    feature_values = read_valid_points(spark, tables).select(
        F.posexplode(unit_scale_features).alias("slot", "value")
    )
    return statistics.ks_test(feature_values, "slot", "value", distributions)


def kernel_density(
    spark: SparkSession,
    tables: str,
    eval_points: tuple[float, ...] = (-1, 2, 5),
    bandwidth: float = 3.0,
) -> DataFrame:
    """Evaluate a kernel density estimate of the target at ``eval_points``."""
    return statistics.kernel_density(
        read_all_points(spark, tables), "target", eval_points, bandwidth
    )


def binary_threshold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute binary classification metrics at every threshold, using ``target`` as the score."""
    scored_df = read_all_points(spark, tables).filter(
        F.col("label").isin(*CLASSES["label"]) & is_finite("target")
    )
    return metrics.binary_metrics(scored_df, "target", "label", {"f_half": 0.5})


def multiclass_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute multiclass metrics for the feature that holds the predicted category."""
    predictions = read_valid_points(spark, tables).withColumn(
        "guess", F.get("features", _PREDICTED_CATEGORY_INDEX)
    )
    return metrics.multiclass_metrics(
        predictions, "guess", "category", CLASSES["category"]
    )


VECTOR_SUMMARY_SQL = f"""
WITH {SLOTS_SQL}
SELECT slot, count(*) AS n, avg(x) AS mean, coalesce(var_samp(x), 0) AS variance, count(*) FILTER (x <> 0) AS n_nonzero,
       min(x) AS minimum, max(x) AS maximum
FROM slots GROUP BY slot"""

CORRELATION_MATRIX_SQL = f"""
WITH {USABLE_SQL}, series AS (SELECT list_prepend(target, features) AS v FROM usable WHERE isfinite(target))
SELECT i::INT AS slot_a, j::INT AS slot_b, nullif(corr(v[i + 2], v[j + 2]), 'NaN') AS correlation
FROM range(-1, 12) first(i) JOIN range(12) second(j) ON i < j LEFT JOIN series ON true GROUP BY i, j"""

KERNEL_DENSITY_SQL = """
SELECT x, avg(exp(-((target - x) ** 2) / 18)) / (3 * sqrt(2 * pi())) AS density
FROM (VALUES (-1), (2), (5)) points(x) LEFT JOIN labeled_points ON isfinite(target) GROUP BY x"""

BINARY_THRESHOLD_METRICS_SQL = """
WITH counts AS (
    SELECT target AS threshold, (sum(sum(label)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
           sum(sum(label)) OVER () AS positives, sum(sum(1 - label)) OVER () AS negatives
    FROM labeled_points WHERE label IN (0, 1) AND isfinite(target) GROUP BY target
    WINDOW falling AS (ORDER BY target DESC)),
rates AS (
    SELECT threshold, tp, fp, tp / (tp + fp) AS precision, coalesce(tp / nullif(positives, 0), 0) AS recall,
           coalesce(fp / nullif(negatives, 0), 0) AS fpr, 2 * tp / (positives + tp + fp) AS f1,
           5 * tp / (positives + 4 * (tp + fp)) AS f_half
    FROM counts),
steps AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER falling) * (recall + lag(recall, 1, 0) OVER falling) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER falling) * (precision + lag(precision, 1, 1) OVER falling) / 2 AS pr
    FROM rates WINDOW falling AS (ORDER BY threshold DESC))
SELECT * EXCLUDE (roc, pr), row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best,
       sum(roc) OVER () + (1 - max(fpr) OVER ()) * (1 + max(recall) OVER ()) / 2 AS area_roc, sum(pr) OVER () AS area_pr
FROM steps"""

MULTICLASS_METRICS_SQL = f"""
WITH {USABLE_SQL},
guesses AS (
    SELECT category, features[11] AS guess FROM usable WHERE category IN (0, 1, 2) AND features[11] IN (0, 1, 2)),
classes AS (
    SELECT category, count(*) FILTER (guess = 0) AS as_0, count(*) FILTER (guess = 1) AS as_1,
           count(*) FILTER (guess = 2) AS as_2, count(*) FILTER (guess = category) AS correct, count(*) AS size,
           (SELECT count(*) FROM guesses WHERE guess = own.category) AS predicted, sum(count(*)) OVER () AS total
    FROM guesses own GROUP BY category),
scores AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision, correct / size AS recall,
           2 * correct / (predicted + size) AS f1, coalesce((predicted - correct) / nullif(total - size, 0), 0) AS fpr
    FROM classes)
SELECT * EXCLUDE (correct, size, predicted, total), sum(correct) OVER () / total AS accuracy,
       sum(precision * size) OVER () / total AS weighted_precision,
       sum(recall * size) OVER () / total AS weighted_recall,
       sum(f1 * size) OVER () / total AS weighted_f1, sum(fpr * size) OVER () / total AS weighted_fpr
FROM scores"""
