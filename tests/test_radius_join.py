"""Tests that the exact radius join limits replication across grid cells without changing the result."""

import math

import numpy as np
import pytest

from gaugeworks.operators.similarity import (
    buckets,
    pairwise_affinity,
    radius_join,
    vectors,
)
from tests.comparison import assert_rows_equal, physical_plan

VECTOR_SCHEMA = "id bigint, value array<double>"


@pytest.fixture
def meetings(monkeypatch) -> list[buckets.Sides]:
    """Capture the left and right inputs of each bucket join in the test."""
    join_inputs = []
    monkeypatch.setattr(
        vectors,
        "meet",
        lambda sides, condition: join_inputs.append(sides)
        or buckets.meet(sides, condition),
    )
    return join_inputs


def _pairs_within(points: np.ndarray, radius: float) -> list[tuple]:
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    return [
        (a, b, distances[a, b])
        for a, b in np.argwhere(distances <= radius).tolist()
        if a < b
    ]


def test_scattered_vectors_replicate_to_few_cells_without_losing_pairs(frame, meetings):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.uniform(-500, 500, (400, 6)), 2, axis=0) + rng.normal(
        0, 0.3, (800, 6)
    )
    result = radius_join(
        frame(VECTOR_SCHEMA, *enumerate(points.tolist())), None, 6, 1.0
    )
    assert_rows_equal(result, _pairs_within(points, 1.0))
    assert meetings[0].left.count() < 4 * len(points)
    assert not [
        line
        for line in physical_plan(result).splitlines()
        if "Join" in line and "SQRT" in line
    ]


def test_grid_cells_stay_small_with_dense_cluster_among_scattered_vectors(
    frame, meetings
):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.uniform(-4.5, 4.5, (900, 2)), rng.uniform(-1e4, 1e4, (500, 2))]
    )
    assert_rows_equal(
        radius_join(frame(VECTOR_SCHEMA, *enumerate(points.tolist())), None, 2, 1.0),
        _pairs_within(points, 1.0),
    )
    assert meetings[0].right.groupBy("bucket").count().filter("count > 150").isEmpty()


def test_vectors_with_duplicate_ids_match_across_cells(frame):
    points = frame(VECTOR_SCHEMA, (1, [1.25]), (5, [1.25]), (1, [1.75]), (9, [50.0]))
    assert_rows_equal(
        radius_join(points, None, 1, 1.0), [(1, 5, 0.0), (1, 1, 0.5), (1, 5, 0.5)]
    )


def test_pairwise_affinity_handles_duplicates_invalid_rows_and_empty_input(frame):
    points = frame(
        VECTOR_SCHEMA,
        (1, [0.0]),
        (1, [0.0]),
        (2, [1.0]),
        (None, [0.5]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
    )
    assert_rows_equal(pairwise_affinity(points, 1), [(1, 2, math.exp(-0.5))] * 2)
    assert_rows_equal(pairwise_affinity(frame(VECTOR_SCHEMA), 1), [])
