"""Similarity join tests against brute-force pairwise comparison."""

import itertools
import math
import re

import numpy as np
import pytest

from gaugeworks.jobs import documents, search
from gaugeworks.jobs.points import geometry
from gaugeworks.operators import similarity
from gaugeworks.operators.similarity import (
    GridHashing,
    MinHashing,
    SignatureIndex,
    buckets,
)
from gaugeworks.operators.similarity.buckets import Sides, meet_in_any_table
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal, physical_plan
from tests.points import usable

VECTOR_SCHEMA = "id bigint, value array<double>"
SET_SCHEMA = "id bigint, value array<string>"


def _expected_vector_pairs(
    ids, vectors: np.ndarray, threshold: float
) -> dict[tuple, float]:
    pairs = {}
    for i, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors[i + 1 :] - vector, axis=1)
        pairs |= {
            (int(ids[i]), int(ids[i + 1 + n])): float(distances[n])
            for n in np.flatnonzero(distances < threshold)
        }
    return pairs


def _assert_pairs_and_recall(
    rows: list, expected: dict[tuple, float], min_recall: float
) -> None:
    actual = {(row.id_a, row.id_b): row.distance for row in rows}
    assert len(actual) == len(rows) >= min_recall * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_euclidean_hashed_join(spark, tables, records):
    points = usable(records)
    result = geometry.euclidean_hashed_join(spark, tables).collect()
    _assert_pairs_and_recall(
        result, _expected_vector_pairs(points.ids, points.x, 2.5), 0.95
    )
    assert_rows_equal(geometry.euclidean_hashed_join(spark, tables), result)


@pytest.mark.usefixtures("like_a_cluster")
def test_vectors_are_not_shuffled_once_per_hash_table(frame, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    points = frame(VECTOR_SCHEMA, (1, [0.0, 0.0]), (2, [0.0, 0.25]), (3, [9.0, 9.0]))
    result = similarity.euclidean_lsh_join(points, None, 2, 1.0, recall=0.999)
    assert not re.search(r"explode\(keys.*value", physical_plan(result))
    assert_rows_equal(result, [(1, 2, 0.25)])


def test_radius_join_of_inputs_with_overlapping_ids(frame):
    left, right = np.random.default_rng(3).normal(0, 2, (2, 80, 3)).round()
    distances = np.linalg.norm(left[:, None] - right, axis=2)
    result = similarity.radius_join(
        *[frame(VECTOR_SCHEMA, *enumerate(side.tolist())) for side in (left, right)],
        3,
        1.0,
    )
    assert_rows_equal(
        result,
        [
            (a, b, distance)
            for (a, b), distance in np.ndenumerate(distances)
            if distance <= 1
        ],
    )


def test_bucket_join_deduplicates_pairs_and_skips_singleton_buckets(frame, monkeypatch):
    join_inputs = []
    monkeypatch.setattr(
        buckets,
        "tiled_join",
        lambda *args: join_inputs.append(args[0]) or skew.tiled_join(*args),
    )
    sides = Sides(
        frame(
            "id int, keys array<bigint>",
            (1, [10, 20, 30]),
            (2, [10, 20, 30]),
            (3, [11, 21, 30]),
        )
    )
    assert_rows_equal(
        meet_in_any_table(sides, sides.each_pair_once()).select("id_a", "id_b"),
        [(1, 2), (1, 3), (2, 3)],
    )
    assert {row.bucket for row in join_inputs[0].collect()} == {10, 20, 30}


@pytest.fixture(scope="module")
def similar_documents(records) -> dict[tuple, float]:
    token_sets = {
        row["doc_id"]: set(re.findall(r"\S+", (row["text"] or "").lower(), re.ASCII))
        for row in records("documents")
    }
    expected = {}
    for a, b in itertools.combinations(
        sorted(doc_id for doc_id in token_sets if token_sets[doc_id]), 2
    ):
        n_shared = len(token_sets[a] & token_sets[b])
        if (
            distance := 1
            - n_shared / (len(token_sets[a]) + len(token_sets[b]) - n_shared)
        ) < 0.6:
            expected[a, b] = distance
    return expected


def test_similar_documents(spark, tables, similar_documents):
    _assert_pairs_and_recall(
        documents.jaccard_similarity_join(spark, tables).collect(),
        similar_documents,
        0.9,
    )


def test_minhash_join_is_deterministic_and_unaffected_by_unrelated_sets(spark, frame):
    near_threshold = frame(
        SET_SCHEMA,
        *[(n, [f"{n // 2}/{k + n % 2 * 30}" for k in range(71)]) for n in range(200)],
    )
    unrelated = spark.range(1000, 31_000).selectExpr("id", "array(string(id)) AS value")
    result = similarity.minhash_join(near_threshold, None).collect()
    assert 75 < len(result) < 100
    assert_rows_equal(
        similarity.minhash_join(unrelated.union(near_threshold), None), result
    )


def test_stored_index_search_returns_nearest_neighbors(
    spark, tables, records, similar_documents
):
    points = usable(records)
    result = search.stored_signature_search(spark, tables).collect()
    for name, expected in (
        ("documents", similar_documents),
        ("points", _expected_vector_pairs(points.ids, points.x, 2.5)),
    ):
        rows = {
            (row.probe_id, row.position): row
            for row in result
            if row.collection == name
        }
        assert len({(row.probe_id, row.neighbour_id) for row in rows.values()}) == len(
            rows
        )
        for row in rows.values():
            assert row.distance == pytest.approx(
                expected[tuple(sorted((row.probe_id, row.neighbour_id)))]
            )
        sorted_distances = sorted(
            (probe_id, distance)
            for pair, distance in expected.items()
            for probe_id in pair
        )
        nearest = {
            (probe_id, position): distance
            for probe_id, group in itertools.groupby(
                sorted_distances, lambda entry: entry[0]
            )
            for position, (_, distance) in zip((1, 2), group)
        }
        matched_keys = {
            key
            for key, row in rows.items()
            if row.distance == pytest.approx(nearest[key])
        }
        assert len(matched_keys) >= 0.9 * len(nearest) and matched_keys >= {
            key for key in nearest if nearest[key] == 0
        }


@pytest.mark.parametrize(
    ("hashing", "schema", "values", "distance"),
    [
        (
            MinHashing(),
            SET_SCHEMA,
            [list("abcdefgh"), list("abcdefg"), list("xyz")],
            1 / 8,
        ),
        (
            GridHashing(2, 1.0, recall=0.999),
            VECTOR_SCHEMA,
            [[0.0, 0.0], [0.0, 0.25], [9.0, 9.0]],
            0.25,
        ),
    ],
)
def test_stored_indexes_are_queried_and_joined_without_rehashing(
    spark, frame, tmp_path, monkeypatch, hashing, schema, values, distance
):
    SignatureIndex.build(frame(schema, *enumerate(values)), hashing, f"{tmp_path}/a")
    SignatureIndex.build(frame(schema, (7, values[1])), hashing, f"{tmp_path}/b")
    original_sign = type(hashing).sign
    hashed_counts = []
    monkeypatch.setattr(
        type(hashing),
        "sign",
        lambda self, df: hashed_counts.append(df.count()) or original_sign(self, df),
    )
    index_a, index_b = (
        SignatureIndex.load(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    assert_rows_equal(index_a.join(index_b), [(0, 7, distance), (1, 7, 0.0)])
    assert_rows_equal(
        index_a.nearest(frame(schema, (0, values[0]))),
        [(0, 1, 0, 0.0), (0, 2, 1, distance)],
    )
    assert hashed_counts == [1]


def test_recall_near_distance_threshold(frame):
    rng = np.random.default_rng(1)
    left = rng.normal(0, 100, (300, 12))
    right = left + rng.choice([-1, 1], left.shape) * 2.499 / math.sqrt(12)
    result = similarity.euclidean_lsh_join(
        *[frame(VECTOR_SCHEMA, *enumerate(side.tolist())) for side in (left, right)],
        12,
        2.5,
    )
    assert result.filter("id_a = id_b").count() == result.count() >= 0.9 * 300

    sides = [
        frame(
            SET_SCHEMA,
            *[(n, [f"{n}/{k}" for k in range(start, start + 71)]) for n in range(300)],
        )
        for start in (0, 30)
    ]
    result = similarity.minhash_join(*sides, threshold=0.6)
    assert result.filter("id_a = id_b").count() == result.count() >= 0.8 * 300


@pytest.mark.usefixtures("like_a_cluster")
def test_joins_preserve_pairs_with_skewed_buckets_and_duplicates(frame, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 8)
    rng = np.random.default_rng(2)
    boundary_points = np.array(
        list(itertools.product([-1.5, -0.0, 0.5, 1.5], repeat=3))
    )
    vectors = np.vstack(
        [
            rng.normal(0, 2, (150, 3)),
            boundary_points,
            np.full((60, 3), 0.25),
            np.full((2, 3), 1e300),
        ]
    )
    points = frame(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    expected = _expected_vector_pairs(
        range(len(vectors)), np.minimum(vectors, 1e100), 1 + 1e-12
    )
    assert_rows_equal(
        similarity.radius_join(points, None, 3, 1.0),
        [(*pair, distance) for pair, distance in expected.items()],
    )
    _assert_pairs_and_recall(
        similarity.euclidean_lsh_join(points, None, 3, 1 + 1e-12).collect(),
        expected,
        0.95,
    )

    duplicates = frame(
        SET_SCHEMA,
        *[(n, ["a", "b", "c"] + ["d"] * (n % 2)) for n in range(100)],
        (100, []),
        (101, None),
    )
    assert_rows_equal(
        similarity.minhash_join(duplicates, None),
        [(a, b, (a - b) % 2 / 4) for a, b in itertools.combinations(range(100), 2)],
    )


def test_nearest_neighbor_search_accepts_custom_query_and_k(
    spark, tables, records, frame
):
    points = usable(records)
    assert_rows_equal(
        geometry.euclidean_nearest_points(spark, tables, points.x[0].tolist(), k=1),
        [(1, int(points.ids[0]), 0.0)],
    )
    sets = frame(SET_SCHEMA, (1, ["a", "a", "b"]), (2, []), (3, ["é"]))
    assert_rows_equal(
        similarity.jaccard_neighbors(sets, ["é", "a", "é"], k=5),
        [(3, 0.5, 1), (1, 2 / 3, 2)],
    )
