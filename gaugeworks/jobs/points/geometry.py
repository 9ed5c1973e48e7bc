"""Similarity search and matrix decomposition jobs on the points' feature vectors."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.vectors import dot, project
from gaugeworks.jobs.points.inputs import (
    SLOTS_SQL,
    USABLE_SQL,
    WIDTH,
    read_valid_points,
)
from gaugeworks.operators import matrix, similarity
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows


def _read_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return read_valid_points(spark, tables).select(
        F.col("point_id").alias("id"), F.col("features").alias("value")
    )


def euclidean_similarity_join(
    spark: SparkSession, tables: str, threshold: float = 2.5
) -> DataFrame:
    """Return all pairs of points whose Euclidean distance is strictly below ``threshold``."""
    return similarity.radius_join(
        _read_vectors(spark, tables), None, WIDTH, math.nextafter(threshold, 0)
    )


def euclidean_hashed_join(
    spark: SparkSession, tables: str, threshold: float = 2.5, recall: float = 0.95
) -> DataFrame:
    """Find pairs of points closer than ``threshold`` using LSH over all features. Some pairs may be missed."""
    return similarity.euclidean_lsh_join(
        _read_vectors(spark, tables), None, WIDTH, threshold, recall
    )


def euclidean_nearest_points(
    spark: SparkSession,
    tables: str,
    query_vector: Sequence[float] | None = None,
    k: int = 2,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of ``query_vector`` or, by default, of the point with the lowest id."""
    points = _read_vectors(spark, tables)
    if query_vector is None:
        query_id, query_vector = points.orderBy("id").first() or (None, [0.0] * WIDTH)
        points = points.filter(F.col("id") != query_id)
    nearest = similarity.euclidean_neighbors(points, query_vector, k)
    return nearest.select("position", F.col("id").alias("point_id"), "distance")


def gaussian_affinity_pairs(
    spark: SparkSession, tables: str, min_affinity: float = 0.001
) -> DataFrame:
    """Build a weighted similarity graph of all point pairs with Gaussian affinity of at least ``min_affinity``."""
    return similarity.pairwise_affinity(
        _read_vectors(spark, tables), WIDTH, min_affinity
    )


def column_cosine_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact cosine similarity between every pair of features."""
    return matrix.column_cosine(read_valid_points(spark, tables), "features", WIDTH)


def column_cosine_sampled(
    spark: SparkSession, tables: str, threshold: float = 0.1
) -> DataFrame:
    """Estimate cosine similarities between features from sampled entries and include the estimation error."""
    return matrix.column_cosine_sampled(
        read_valid_points(spark, tables), "point_id", "features", WIDTH, threshold
    )


def pca_projection(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Project the points onto their top ``k`` principal components and log the components."""
    points = read_valid_points(spark, tables)
    column_names = [f"pc{i + 1}" for i in range(k)]
    components = matrix.pca(points, "features", WIDTH, k)
    log_metrics("principal_components", components=components.tolist())
    if not len(components):
        return from_rows(
            spark,
            [],
            ", ".join(
                ["point_id bigint", *[f"{name} double" for name in column_names]]
            ),
        )
    projections = [
        dot("features", component).alias(name)
        for name, component in zip(column_names, components)
    ]
    return points.select("point_id", *projections)


def truncated_svd(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Return the SVD factors ``s``, ``v`` and ``u`` for the top ``k`` singular values, one row per entry."""
    points = read_valid_points(spark, tables)
    singular_values, right_vectors = matrix.svd(points, "features", WIDTH, k)
    entries = [
        ("s", component, 0, value) for component, value in enumerate(singular_values)
    ]
    entries += [
        ("v", component, index, value)
        for (component, index), value in np.ndenumerate(right_vectors)
    ]
    projected = project("features", right_vectors / singular_values[:, None])
    u_df = points.select(
        F.lit("u").alias("factor"),
        F.col("point_id").alias("entry_id"),
        F.posexplode(projected).alias("component", "value"),
    )
    return from_rows(
        spark, entries, "factor string, component int, entry_id bigint, value double"
    ).unionByName(u_df)


EUCLIDEAN_NEAREST_POINTS_SQL = f"""
WITH {USABLE_SQL},
distances AS (
    SELECT point_id, list_distance(features, (SELECT arg_min(features, point_id) FROM usable)) AS distance
    FROM usable WHERE point_id > (SELECT min(point_id) FROM usable))
SELECT row_number() OVER (ORDER BY distance, point_id)::INT AS position, point_id, distance
FROM distances QUALIFY position <= 2"""

_CLOSE_PAIRS_SQL = f"""
WITH {USABLE_SQL},
pairs AS (
    SELECT a.point_id AS id_a, b.point_id AS id_b,
           {" + ".join(f"(a.features[{i}] - b.features[{i}]) ** 2" for i in range(1, WIDTH + 1))} AS squared
    FROM usable a JOIN usable b ON b.features[4] BETWEEN a.features[4] - 4 AND a.features[4] + 4
    WHERE a.point_id < b.point_id)"""

EUCLIDEAN_SIMILARITY_JOIN_SQL = f"""{_CLOSE_PAIRS_SQL}
SELECT id_a, id_b, sqrt(squared) AS distance FROM pairs WHERE distance < 2.5"""

GAUSSIAN_AFFINITY_PAIRS_SQL = f"""{_CLOSE_PAIRS_SQL}
SELECT id_a, id_b, exp(-squared / 2) AS affinity FROM pairs WHERE affinity >= 0.001"""

COLUMN_COSINE_SIMILARITY_SQL = f"""
WITH {SLOTS_SQL}
SELECT i::INT AS slot_a, j::INT AS slot_b,
       coalesce(sum(x * features[j + 1]) / nullif(sqrt(sum(x * x)) * sqrt(sum(features[j + 1] ** 2)), 0), 0) AS cosine
FROM range(12) first(i) JOIN range(12) second(j) ON i < j LEFT JOIN slots ON slot = i GROUP BY i, j"""
