"""Clustering jobs on the points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.vectors import is_valid_vector
from gaugeworks.jobs.points.inputs import CONTINUOUS_SLOTS, feature_rows
from gaugeworks.jobs.support import empty_without_training_data
from gaugeworks.learning import clustering
from gaugeworks.learning.fitting import (
    NoTrainingData,
    save_model,
    save_and_reload_model,
)
from gaugeworks.operators.aggregates import count_by
from gaugeworks.operators.graph.spectral import cluster_by_affinity
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.tables import read_table

_ASSIGNMENTS_SCHEMA = (
    "point_id bigint, cluster int, centre array<double>, squared_distance double"
)
_CENTROIDS_SCHEMA = "cluster int, slot int, value double, n_points bigint, rounds int"
_MIXTURE_SCHEMA = "component int, weight double, mean array<double>, covariance array<double>, log_likelihood double"


@empty_without_training_data(f"{_ASSIGNMENTS_SCHEMA}, rounds int")
def kmeans_clusters(
    spark: SparkSession, tables: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Fit k-means and assign each point to its nearest centroid. Log the cost and save the model to ``output``."""
    points = feature_rows(spark, tables)
    model = clustering.kmeans(points, k)
    log_metrics("kmeans", cost=model.summary.trainingCost)
    assignments = clustering.assign_clusters(
        save_and_reload_model(spark, model, output or scratch_path(spark, "kmeans")),
        points,
    )
    return assignments.withColumnRenamed("id", "point_id").withColumn(
        "rounds", F.lit(model.summary.numIter)
    )


@empty_without_training_data(_CENTROIDS_SCHEMA)
def kmeans_lloyd(
    spark: SparkSession,
    tables: str,
    k: int = 6,
    tolerance: float = 0.1,
    max_iterations: int = 30,
) -> DataFrame:
    """Compute centroids with Lloyd's algorithm, initialised from the first ``k`` points by id."""
    points = feature_rows(spark, tables)
    initial_centroids = [row["features"] for row in points.orderBy("id").take(k)]
    if not initial_centroids:
        raise NoTrainingData("there are no points to start from")
    result = clustering.kmeans_lloyd(
        points, initial_centroids, tolerance, max_iterations
    )
    rows = [
        (cluster, feature_index, value, result.sizes[cluster], result.iterations)
        for cluster, centroid in enumerate(result.centres)
        for feature_index, value in enumerate(centroid)
    ]
    return from_rows(spark, rows, _CENTROIDS_SCHEMA)


@empty_without_training_data(_ASSIGNMENTS_SCHEMA)
def bisecting_kmeans(spark: SparkSession, tables: str, k: int = 6) -> DataFrame:
    """Assign each point to one of ``k`` clusters with bisecting k-means and log the cost."""
    assignments = clustering.bisecting_kmeans(feature_rows(spark, tables), k)
    log_metrics(
        "bisecting_kmeans", cost=assignments.agg(F.sum("squared_distance")).first()[0]
    )
    return assignments.withColumnRenamed("id", "point_id")


@empty_without_training_data(_MIXTURE_SCHEMA)
def gaussian_mixture(
    spark: SparkSession, tables: str, k: int = 2, output: str | None = None
) -> DataFrame:
    """Fit a ``k``-component Gaussian mixture to the continuous features, saving it to ``output`` if given."""
    mixture = clustering.gaussian_mixture(
        feature_rows(spark, tables, CONTINUOUS_SLOTS), k
    )
    if output:
        save_model(spark, mixture, output)
    rows = [
        (
            component,
            weight,
            mean.tolist(),
            covariance.ravel().tolist(),
            mixture.log_likelihood,
        )
        for component, (weight, mean, covariance) in enumerate(
            zip(mixture.weights, mixture.means, mixture.covariances)
        )
    ]
    return from_rows(spark, rows, _MIXTURE_SCHEMA)


def affinity_graph_clusters(
    spark: SparkSession, tables: str, k: int = 3, iterations: int = 15
) -> DataFrame:
    """Run power iteration clustering on the affinity graph of 2D points, which can separate concentric rings.

    Points without neighbours get a null score and cluster. Cluster sizes are logged.
    """
    points = (
        read_table(spark, tables, "ring_points")
        .select("point_id", F.array("x", "y"))
        .toDF("id", "value")
    )
    assignments = cluster_by_affinity(
        points.filter(is_valid_vector("value", 2)), 2, k, iterations
    )
    log_metrics(
        "affinity_graph_clusters",
        sizes=dict(sorted(count_by(assignments.dropna(), "cluster").collect())),
    )
    return assignments.withColumnRenamed("id", "point_id")
