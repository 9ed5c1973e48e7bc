"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs reference."""

import itertools

import numpy as np
import pytest
import xxhash

from gaugeworks.llm import simhash
from gaugeworks.llm.queries import simhash_near_duplicates
from gaugeworks.llm.simhash import (
    allocate_thresholds,
    drop_near_duplicates,
    group_correlated_bits,
    find_hamming_edges,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, edited, edge_case_documents, generate_text
from tests.llm.plain import ascii_lower, min_id_per_component, split_words


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def test_query_matches_brute_force(spark, stored, sample):
    rows = (
        sample("documents")
        + edge_case_documents()
        + documents([edited(generate_text(0, 400), n) for n in range(300)], 10**6)
    )
    ids = [row[0] for row in rows]
    fingerprints = np.array([reference_simhash(row[1]) for row in rows], np.uint64)
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        min_id_per_component(ids, close_pairs(fingerprints, 4)),
    )
    assert_rows_equal(simhash_near_duplicates(spark, stored(rows)), expected)
    assert simhash_near_duplicates(spark, stored([])).count() == 0


@pytest.mark.parametrize("distance, n_parts", [(1, 2), (4, 2), (4, 3), (4, 4), (7, 6)])
def test_components_match_brute_force_with_skew_and_small_tiles(
    frame, monkeypatch, distance, n_parts
):
    monkeypatch.setattr(simhash, "_number_of_parts", lambda *_: n_parts)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**64, 300, np.uint64)
    centres[:150] |= np.uint64(0xFFFF_FF00_00FF_FFFF)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, distance + n % 2, replace=False))
        for n in range(900)
    ]
    fingerprints = np.unique(
        np.concatenate(
            [centres, np.repeat(centres, 3) ^ np.array(flip_masks, np.uint64)]
        )
    )
    ids = fingerprints.view(np.int64).tolist()
    edges = find_hamming_edges(
        frame("node bigint", *ids), distance, tile_side=16
    ).collect()
    component_ids = min_id_per_component(
        ids, [(ids.index(src), ids.index(dst)) for src, dst in edges]
    )
    assert (
        component_ids == min_id_per_component(ids, close_pairs(fingerprints, distance))
        and len(set(component_ids)) < len(ids) - 400
    )


def test_dense_cluster_produces_sparse_edge_set(frame):
    fingerprints = [1 << a | 1 << b for a, b in itertools.combinations(range(50), 2)]
    assert find_hamming_edges(
        frame("node bigint", *fingerprints), 4
    ).count() < 10 * len(fingerprints)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(200, 3, 6)).cumsum(axis=2) ** 3
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for row_costs, thresholds in zip(costs, allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), allocation].sum(),
        )


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(64) % 4
    bit_groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.05), 4
    )
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(cluttered):
    text = generate_text("original", 3000)
    expected = [
        (2, text, "en", None, 1),
        (2, generate_text("other", 50), None, "a", 2),
        (7, None, "en", "a", 0),
    ]
    expected.append((None, generate_text("no id", 50), None, None, None))
    duplicates = [
        expected[0],
        expected[3],
        (None, text, "de", "b", 3),
        (9, edited(text, 1), "en", "a", 4),
        (8, " ", "en", "a", 1),
    ]
    assert_rows_equal(
        drop_near_duplicates(cluttered(duplicates + expected)), cluttered(expected)
    )
