"""Clustering of dense vectors."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import double_array
from gaugeworks.functions.vectors import array_sum, dot, squared_distance
from gaugeworks.learning.fitting import (
    with_ml_vectors,
    fit_seeded,
    predict,
    training_rows,
)
from gaugeworks.operators.matrix import sum_over_rows
from gaugeworks.plans.workspace import cached
from gaugeworks.sources.storage import Storage


def kmeans(
    points: DataFrame,
    k: int,
    max_iterations: int = 20,
    init_mode: str = "k-means||",
    seed: int = 0,
) -> KMeansModel:
    """Fit k-means with ``k`` centroids using ``random`` or ``k-means||`` initialisation."""
    # Spark's block solver fails when there are fewer points than centroids.
    estimator = KMeans(
        k=k,
        maxIter=max_iterations,
        initMode=init_mode,
        seed=seed,
        solver="row",
        predictionCol="cluster",
    )
    return fit_seeded(estimator, points)


def _centroids_literal(centroids: Sequence[Sequence[float]]) -> Column:
    return F.array(*map(double_array, centroids))


def _predict_clusters(model: Model, points: DataFrame) -> DataFrame:
    return predict(model, points).select(
        "id", vector_to_array(F.col("features")).alias("features"), "cluster"
    )


def _with_centroid_distance(
    assignments: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    with_centroid = assignments.withColumn(
        "centre", _centroids_literal(centroids)[F.col("cluster")]
    )
    distance = squared_distance("features", "centre", len(centroids[0]))
    return with_centroid.select(
        "id", "cluster", "centre", distance.alias("squared_distance")
    )


def assign_clusters(model: KMeansModel, points: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``cluster``, the centroid (``centre``) and the ``squared_distance`` to it."""
    return _with_centroid_distance(
        _predict_clusters(model, points), model.clusterCenters()
    )


def _collect_cluster_stats(assignments: DataFrame) -> list[Row]:
    """Collect the min, mean, max and sum of squared deviations, grouped and sorted by cluster and feature index."""
    grouped = assignments.select(
        "cluster", F.posexplode("features").alias("slot", "x")
    ).groupBy("cluster", "slot")
    stats = grouped.agg(
        F.min("x"), F.avg("x"), F.max("x"), F.var_pop("x") * F.count("*")
    )
    return sorted(
        stats.toDF("cluster", "slot", "low", "mean", "high", "scatter").collect()
    )


def bisecting_kmeans(
    points: DataFrame, k: int, max_iterations: int = 20, seed: int = 0
) -> DataFrame:
    """Bisect clusters until there are ``k`` or none is divisible; the output schema matches :func:`assign_clusters`.

    Spark's estimator stops splitting a cluster if its first split produces an empty child. The remaining
    splits are made here, each at the mean of the cluster feature with the largest sum of squared deviations.
    """
    estimator = BisectingKMeans(
        k=k, maxIter=max_iterations, seed=seed, predictionCol="cluster"
    )
    assignments = _predict_clusters(fit_seeded(estimator, points), points)
    while True:
        stats = _collect_cluster_stats(assignments)
        cluster_ids = sorted({row.cluster for row in stats})
        divisible = [row for row in stats if row.low < row.high]
        if len(cluster_ids) >= k or not divisible:
            break
        best_split = max(divisible, key=lambda row: float(f"{row.scatter:.9g}"))
        threshold = (
            best_split.mean
            if best_split.low < best_split.mean <= best_split.high
            else best_split.high
        )
        in_new_cluster = (F.col("cluster") == best_split.cluster) & (
            F.col("features")[best_split.slot] >= threshold
        )
        assignments = assignments.withColumn(
            "cluster",
            F.when(in_new_cluster, cluster_ids[-1] + 1).otherwise(F.col("cluster")),
        )
    renumbered = assignments.withColumn(
        "cluster",
        F.array_position(F.lit(cluster_ids), F.col("cluster")).cast("int") - 1,
    )
    return _with_centroid_distance(
        renumbered, np.reshape([row.mean for row in stats], (len(cluster_ids), -1))
    )


def nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid nearest to ``features``; ties go to the lowest index."""

    def distance_with_index(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("features", centroid, lambda a, b: (a - b) * (a - b))
        return F.struct(
            array_sum(squared_diffs).alias("distance"), index.alias("index")
        )

    return F.array_min(F.transform(_centroids_literal(centroids), distance_with_index))[
        "index"
    ]


def compute_cluster_sums(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the points nearest to each centroid; ties go to the lowest index."""

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        nearest = np.argmin(
            [np.square(block - centroid).sum(axis=1) for centroid in centroids], axis=0
        )
        membership = np.arange(len(centroids))[:, None] == nearest
        return membership @ np.column_stack([block, np.ones(len(block))])

    totals = sum_over_rows(points, "features", aggregate_block, centroids.shape[1])
    return totals[:, :-1], totals[:, -1]


@dataclass(frozen=True)
class LloydResult:
    """Final centroids, cluster sizes from the last iteration, and the number of iterations run."""

    centres: np.ndarray
    sizes: np.ndarray
    iterations: int


def kmeans_lloyd(
    points: DataFrame,
    initial_centroids: Sequence[Sequence[float]],
    tolerance: float,
    max_iterations: int,
) -> LloydResult:
    """Run Lloyd's algorithm until the total squared centroid shift is at most ``tolerance``.

    Runs for at most ``max_iterations``. An empty cluster keeps its previous centroid.
    """
    centroids = np.array(initial_centroids, dtype=float)
    sizes = np.zeros(len(initial_centroids))
    n_iterations = 0
    with cached(points.select("features")) as features_df:
        while n_iterations < max_iterations:
            sums, sizes = compute_cluster_sums(features_df, centroids)
            previous_centroids = centroids
            centroids = np.divide(
                sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
            )
            n_iterations += 1
            if np.square(centroids - previous_centroids).sum() <= tolerance:
                break
    return LloydResult(centroids, sizes.astype(np.int64), n_iterations)


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters and the mean log-likelihood of the training data."""

    weights: Sequence[float]
    means: Sequence[np.ndarray]
    covariances: Sequence[np.ndarray]
    log_likelihood: float

    def score(self, points: DataFrame) -> DataFrame:
        """Add each point's most likely ``component`` and its ``log_density`` (natural log) under the mixture."""

        def weighted_log_density(
            weight: float, mean: np.ndarray, covariance: np.ndarray
        ) -> Column:
            whitener = np.linalg.inv(np.linalg.cholesky(covariance))
            log_constant = (
                math.log(weight)
                + np.log(np.diag(whitener)).sum()
                - len(mean) * math.log(math.tau) / 2
            )
            return (
                float(log_constant)
                - sum(F.pow(dot("features", row, -row @ mean), 2) for row in whitener)
                / 2
            )

        max_log_prob = F.array_max("_parts")
        log_density = max_log_prob + F.log(
            array_sum(F.transform("_parts", lambda x: F.exp(x - max_log_prob)))
        )
        log_probs = F.array(
            *map(weighted_log_density, self.weights, self.means, self.covariances)
        )
        output_cols = {
            "component": F.array_position("_parts", max_log_prob).cast("int") - 1,
            "log_density": log_density,
        }
        return (
            points.withColumn("_parts", log_probs)
            .withColumns(output_cols)
            .drop("_parts")
        )

    def save(self, path: str) -> None:
        """Write the parameters as one JSON file."""
        parameters = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        Storage(SparkSession.active(), path).write(path, json.dumps(parameters))

    @classmethod
    def load(cls, path: str) -> "Mixture":
        """Load a mixture written by :meth:`save`."""
        saved = json.loads(Storage(SparkSession.active(), path).read(path))
        return cls(
            saved["weights"],
            np.array(saved["means"]),
            np.array(saved["covariances"]),
            saved["log_likelihood"],
        )


def _regularize_covariance(covariance: np.ndarray) -> np.ndarray:
    """Add diagonal jitter so that duplicate points or rounding errors cannot leave the covariance singular."""
    eigenvalue_shift = max(-np.linalg.eigvalsh(covariance)[0], 0.0)
    return covariance + np.eye(len(covariance)) * (
        eigenvalue_shift + 1e-10 * max(np.trace(covariance), 1.0)
    )


def gaussian_mixture(
    points: DataFrame,
    k: int = 2,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
    seed: int = 0,
) -> Mixture:
    """Fit ``k`` full-covariance Gaussians, stopping when the mean log-likelihood improves by less than ``tolerance``."""
    with training_rows(points) as train_df:
        n = train_df.count()
        model = GaussianMixture(
            k=k, maxIter=max_iterations, tol=tolerance * n, seed=seed
        ).fit(with_ml_vectors(train_df))
        components = model.gaussiansDF.collect()
        weights = model.weights
        means = [component.mean.toArray() for component in components]
        covariances = [
            _regularize_covariance(component.cov.toArray()) for component in components
        ]
        whiteners = [
            np.linalg.inv(np.linalg.cholesky(covariance)) for covariance in covariances
        ]

        def sum_log_density(block: np.ndarray) -> np.ndarray:
            log_probs = [
                math.log(weight)
                + np.log(np.diag(whitener)).sum()
                - np.square((block - mean) @ whitener.T).sum(axis=1) / 2
                for weight, mean, whitener in zip(weights, means, whiteners)
            ]
            return (
                np.logaddexp.reduce(log_probs).sum()
                - block.size * math.log(math.tau) / 2
            )

        total_log_likelihood = float(
            sum_over_rows(train_df, "features", sum_log_density, len(means[0]))
        )
    return Mixture(weights, means, covariances, total_log_likelihood / n)
