"""Recommendation and frequent pattern mining jobs for movie ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import clamp, is_finite
from gaugeworks.jobs.support import empty_without_training_data
from gaugeworks.learning.fitting import save_and_reload_model
from gaugeworks.learning.recommendation import (
    train_explicit_als,
    train_implicit_als,
    recommend_top_n,
)
from gaugeworks.operators import mining
from gaugeworks.operators.metrics import ranking_metrics, regression_metrics
from gaugeworks.operators.sampling import split_train_test
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.tables import read_table

# Ratings above this threshold mean that the user liked the movie.
NEUTRAL_RATING = 2.5
TEST_FRACTION = 0.2
MIN_SUPPORT = 0.2


def _read_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "movie_ratings")


def _pairs(ratings: DataFrame) -> DataFrame:
    """Return one row per user-movie pair, with the mean of its finite ratings and a ``held_out`` flag."""
    pairs = (
        ratings.filter(is_finite("rating"))
        .groupBy("user_id", F.col("movie_id").alias("item_id"))
        .agg(F.avg("rating").alias("rating"))
    )
    return freeze(
        split_train_test(pairs, "user_id", "item_id", test_share=TEST_FRACTION)
    )


def _centre_ratings(ratings: DataFrame) -> DataFrame:
    """Subtract ``NEUTRAL_RATING`` from each pair's rating, so positive values mean the user liked the movie."""
    return _pairs(ratings).withColumn("rating", F.col("rating") - NEUTRAL_RATING)


def _compute_test_rmse(
    predictions: DataFrame, prediction_col: str, label_col: str
) -> float | None:
    return regression_metrics(
        predictions.filter("held_out"), prediction_col, label_col
    ).first()["rmse"]


def predict_ratings(
    ratings: DataFrame,
    model_folder: str,
    rank: int = 10,
    iterations: int = 5,
    penalty: float = 0.01,
) -> DataFrame:
    """Train explicit-feedback ALS on 80% of the rated pairs, save the model and predict all rated pairs."""
    pairs = _pairs(ratings)
    counts = pairs.agg(
        F.count("*"), F.count_distinct("user_id"), F.count_distinct("item_id")
    )
    n_ratings, n_users, n_movies = counts.first()
    log_metrics("ratings", n_ratings=n_ratings, n_users=n_users, n_movies=n_movies)
    model = train_explicit_als(pairs.filter("NOT held_out"), rank, iterations, penalty)
    predictions = save_and_reload_model(
        ratings.sparkSession, model, model_folder
    ).predict(pairs)
    log_metrics(
        "rating_prediction",
        held_out_rmse=_compute_test_rmse(predictions, "prediction", "rating"),
    )
    return predictions.withColumnRenamed("item_id", "movie_id")


@empty_without_training_data(
    "user_id bigint, movie_id bigint, rating double, held_out boolean, prediction double"
)
def rating_prediction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict the rating of every rated user-movie pair using ALS matrix factorisation."""
    return predict_ratings(
        _read_ratings(spark, tables), output or scratch_path(spark, "factors")
    )


def predict_likes(
    ratings: DataFrame, rank: int = 10, iterations: int = 20, penalty: float = 1.0
) -> DataFrame:
    """Train implicit-feedback ALS on 80% of the rated pairs and predict a preference score for all rated pairs."""
    pairs = _centre_ratings(ratings)
    model = train_implicit_als(pairs.filter("NOT held_out"), rank, iterations, penalty)
    predictions = model.predict(pairs).select(
        "user_id",
        F.col("item_id").alias("movie_id"),
        (F.col("rating") > 0).cast("int").alias("liked"),
        "held_out",
        clamp("prediction", 0.0, 1.0).alias("score"),
    )
    log_metrics(
        "implicit_preferences",
        held_out_rmse=_compute_test_rmse(predictions, "score", "liked"),
    )
    return predictions


@empty_without_training_data(
    "user_id bigint, movie_id bigint, liked int, held_out boolean, score double"
)
def implicit_preference_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predict whether users like the movies they rated, using distance from the neutral rating as confidence."""
    return predict_likes(_read_ratings(spark, tables))


@empty_without_training_data(
    "user_id bigint, position int, movie_id bigint, score double"
)
def recommend_top_movies(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Recommend the top ``n`` movies for each user, including movies they have already rated."""
    pairs = _centre_ratings(_read_ratings(spark, tables))
    recommendations = freeze(recommend_top_n(train_explicit_als(pairs), n))
    metrics = ranking_metrics(
        recommendations, pairs.filter("rating > 0"), "user_id", "item_id"
    )
    log_metrics(
        "recommendations",
        precision_at=dict(metrics.select("k", "precision_at_k").collect()),
    )
    return recommendations.select(
        "user_id", "position", F.col("item_id").alias("movie_id"), "score"
    )


@empty_without_training_data(
    "k int, precision_at_k double, ndcg_at_k double, mean_average_precision double"
)
def recommendation_quality(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Compute ranking metrics for the top ``n`` recommendations, treating each user's liked movies as relevant."""
    pairs = _centre_ratings(_read_ratings(spark, tables))
    return ranking_metrics(
        recommend_top_n(train_explicit_als(pairs), n),
        pairs.filter("rating > 0"),
        "user_id",
        "item_id",
    )


def _format_itemset(items_col: str) -> Column:
    return F.array_join(F.col(items_col).cast("array<string>"), ",")


def frequent_itemsets(
    spark: SparkSession, tables: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets, treating the movies each user rated as one basket."""
    return mining.frequent_itemsets(
        _read_ratings(spark, tables), "user_id", "movie_id", min_support
    ).select(
        _format_itemset("items").alias("itemset"),
        F.size("items").alias("n_items"),
        F.col("freq").alias("n_baskets"),
    )


def association_rules(
    spark: SparkSession,
    tables: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules: users who rated the antecedent movies also rated the consequent."""
    itemsets = mining.frequent_itemsets(
        _read_ratings(spark, tables), "user_id", "movie_id", min_support
    )
    return mining.association_rules(itemsets, min_confidence).select(
        _format_itemset("antecedent").alias("antecedent"),
        "consequent",
        F.col("freq").alias("n_baskets"),
        "confidence",
    )


_ITEMSETS_SQL = """
WITH RECURSIVE
singles AS (
    SELECT movie_id, list(DISTINCT user_id) AS users, (SELECT count(DISTINCT user_id) FROM movie_ratings) AS n_all
    FROM movie_ratings GROUP BY movie_id HAVING 5 * count(DISTINCT user_id) >= n_all),
sets(items, users) AS (
    SELECT [movie_id], users FROM singles
    UNION ALL
    SELECT list_append(items, movie_id), list_intersect(sets.users, singles.users)
    FROM sets JOIN singles ON movie_id > items[-1] WHERE 5 * len(list_intersect(sets.users, singles.users)) >= n_all)"""

FREQUENT_ITEMSETS_SQL = f"""{_ITEMSETS_SQL}
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS n_items, len(users) AS n_baskets FROM sets"""

ASSOCIATION_RULES_SQL = f"""{_ITEMSETS_SQL}
SELECT array_to_string(sets.items, ',') AS antecedent, consequent, n_baskets, n_baskets / len(users) AS confidence
FROM (SELECT items AS whole, unnest(items) AS consequent, len(users) AS n_baskets FROM sets)
JOIN sets ON sets.items = list_filter(whole, lambda item: item <> consequent)
WHERE 5 * n_baskets >= 4 * len(users)"""
