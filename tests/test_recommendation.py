"""Tests for matrix factorisation on held-out data and top-N recommendations against brute-force scoring."""

import numpy as np
import pandas as pd
import pytest

from gaugeworks.jobs import ratings
from gaugeworks.learning import recommendation
from tests.comparison import assert_rows_equal
from tests.points import area_under_roc

KEYS = ["user_id", "movie_id"]


@pytest.fixture(scope="module")
def pairs(records) -> pd.Series:
    return pd.DataFrame(records("movie_ratings")).groupby(KEYS).rating.mean().dropna()


def _check_pairs(result: pd.DataFrame, pairs: pd.Series, column: str) -> pd.DataFrame:
    """Assert that only cold-start pairs lack a prediction, and return the held-out pairs that have one."""
    train = result[~result.held_out]
    assert sorted(zip(result.user_id, result.movie_id)) == pairs.index.tolist()
    assert (
        result[column].notna()
        == (result.user_id.isin(train.user_id) & result.movie_id.isin(train.movie_id))
    ).all()
    assert result.held_out.mean() == pytest.approx(0.2, abs=0.02)
    return result[result.held_out].dropna()


def test_rating_prediction(spark, tables, pairs, reports):
    held_out = _check_pairs(
        ratings.rating_prediction(spark, tables).toPandas(), pairs, "prediction"
    )
    rmse = np.sqrt(np.mean((held_out.prediction - held_out.rating) ** 2))
    assert rmse <= 0.85 * pairs.std() and reports["rating_prediction"] == [
        {"held_out_rmse": pytest.approx(rmse)}
    ]
    assert reports["ratings"][0]["n_ratings"] == len(pairs)


def test_implicit_preferences(spark, tables, pairs):
    held_out = _check_pairs(
        ratings.implicit_preference_prediction(spark, tables).toPandas(), pairs, "score"
    )
    assert (
        held_out.score.between(0, 1).all()
        and area_under_roc(held_out.score, held_out.liked) >= 0.6
    )


def test_recommended_movies_are_rated_above_average(spark, tables, pairs, reports):
    result = ratings.recommend_top_movies(spark, tables).toPandas().join(pairs, on=KEYS)
    positions = result.groupby("user_id").position.apply(sorted).to_dict()
    assert positions == {user: list(range(1, 11)) for user, _ in pairs.index}
    assert result.rating.mean() >= pairs.mean() + 0.5

    precision = pytest.approx(
        {k: (result.rating[result.position <= k] > 2.5).mean() for k in (1, 3, 5)}
    )
    assert reports["recommendations"][0]["precision_at"] == precision
    assert {
        row.k: row.precision_at_k
        for row in ratings.recommendation_quality(spark, tables).collect()
    } == precision


def test_top_n_across_tiles_with_ties(frame, monkeypatch):
    monkeypatch.setattr(recommendation, "ITEMS_PER_TILE", 4)
    users, items = (
        np.random.default_rng(n).integers(-2, 3, (n, 2)).astype(float) for n in (9, 30)
    )
    factors = recommendation.Factors(
        frame("user_id bigint, user_factors array<float>", *enumerate(users.tolist())),
        frame("item_id bigint, item_factors array<float>", *enumerate(items.tolist())),
    )
    expected = [
        (user, int(item), scores[item], rank)
        for user, scores in enumerate(users @ items.T)
        for rank, item in enumerate(np.argsort(-scores, kind="stable")[:5], 1)
    ]
    assert_rows_equal(recommendation.recommend_top_n(factors, 5), expected)


def test_item_tiles_are_pruned_by_norm_bound(frame):
    users = frame(
        "user_id bigint, user_factors array<float>",
        (1, [3.0, 4.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 0.0]),
    )
    top_scores = frame(
        "user_id bigint, score double",
        (1, 20.0),
        (1, 10.0),
        (2, 9.0),
        (2, 8.0),
        (3, 9.0),
    )
    tiles = recommendation.select_candidate_tiles(
        users, top_scores, longest=[9.0, 2.0, 1.9], n=2
    )
    assert_rows_equal(tiles.select("user_id", "item_tile"), [(1, 1), (3, 1), (3, 2)])


def test_all_pairs_are_scored_without_positive_feedback(spark, make_tables):
    rows = [
        {"user_id": user, "movie_id": movie, "rating": 2.0}
        for user in range(5)
        for movie in range(5)
    ]
    result = ratings.implicit_preference_prediction(
        spark, make_tables(movie_ratings=rows)
    )
    assert_rows_equal(result.select("liked", "score"), [(0, 0.0)] * 25)
