"""Tests for the metric range join, using a brute-force all-pairs comparison as the reference."""

import math

import numpy as np
import pytest

from gaugeworks.llm.embedding_dedup import find_cells_to_probe, group_similar_embeddings
from gaugeworks.llm.queries import embedding_near_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.plain import min_id_per_component

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected_groups(rows, threshold):
    ids, edges = [row[0] for row in rows], []
    valid_indices = [
        i
        for i, row in enumerate(rows)
        if any(row[1] or []) and np.isfinite(np.array(row[1], float)).all()
    ]
    for width in {len(rows[i][1]) for i in valid_indices}:
        indices = np.array([i for i in valid_indices if len(rows[i][1]) == width])
        vectors = np.array([rows[i][1] for i in indices], np.float32).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        pairs = indices[
            np.argwhere(vectors @ vectors.T / np.outer(norms, norms) >= threshold)
        ]
        edges += [(a, b) for a, b in pairs.tolist() if a != b]
    neighbor_counts = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    return [
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(
            ids, neighbor_counts, min_id_per_component(ids, edges)
        )
    ]


def test_query_matches_brute_force_on_sample_and_edge_cases(spark, stored, sample):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    extreme = [
        [1e38, 1e38],
        [1e-40, 1e-40],
        [1.0, 0.0],
        [1.0, -0.0],
        [-1.0, 0.0],
        [1.0],
        [1.0, 0.0, 0.0, 0.0, 0.0],
    ]
    at_threshold = [[19.0, 6.0, 1.0, 1.0, 1.0]]
    rows = sample("embeddings") + [
        (n, v, None) for n, v in enumerate(invalid + extreme + at_threshold, 10**6)
    ]
    rows += [
        rows[3],
        (None, rows[4][1], 1),
        (None, [3.0, 2.0, 1.0], 1),
        (None, None, None),
        (5, [0.0, 1.0], 2),
    ]
    assert_rows_equal(
        embedding_near_duplicates(spark, stored(rows, "embeddings", EMBEDDING_SCHEMA)),
        expected_groups(rows, 0.95),
    )
    assert (
        embedding_near_duplicates(
            spark, stored([], "embeddings", EMBEDDING_SCHEMA)
        ).count()
        == 0
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.995), (8, 0.9)])
def test_counts_pairs_once_across_cells_and_within_skewed_cell(
    cluttered, width, threshold
):
    rng = np.random.default_rng(width)
    near_duplicates = rng.normal(1, 0.03 * width - 0.04, (200, width))
    vectors = [*rng.normal(size=(600, width)), *near_duplicates, *np.ones((100, width))]
    rows = [(n, vector.tolist(), n % 3) for n, vector in enumerate(vectors)]
    groups_df = group_similar_embeddings(
        cluttered(rows, EMBEDDING_SCHEMA), threshold, cell_size=32
    )
    assert_rows_equal(groups_df, expected_groups(rows, threshold))


def unit_circle_points(*degrees):
    return np.column_stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))])


def test_replicates_only_vectors_near_cell_boundary():
    home_cells, probe_mask = find_cells_to_probe(
        unit_circle_points(20, 44, 46, 54, 56, 70),
        unit_circle_points(0, 90),
        math.sin(math.radians(10)),
    )
    assert home_cells.tolist() == [0, 0, 1, 1, 1, 1] and probe_mask.sum(
        axis=1
    ).tolist() == [1, 1, 2, 2, 1, 1]


def test_pivot_near_duplicates_are_compared_only_with_nearby_vectors():
    home_cells, probe_mask = find_cells_to_probe(
        unit_circle_points(-4, 0, 4, 6, 14, 16),
        unit_circle_points(0, 90),
        math.radians(10),
    )
    assert home_cells.tolist() == [2, 2, 2, 0, 0, 0]
    assert [np.flatnonzero(row).tolist() for row in probe_mask] == [
        [],
        [],
        [],
        [0, 2],
        [0, 2],
        [0],
    ]
