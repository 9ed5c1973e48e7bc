"""Tests for exact Jaccard verification of MinHash candidate pairs."""

import itertools

from gaugeworks.operators.similarity import minhash_join, overlaps, sets
from gaugeworks.operators.similarity.buckets import meet_in_any_table
from tests.comparison import assert_rows_equal, physical_plan

SET_SCHEMA = "id bigint, value array<int>"


def test_near_duplicates_are_compared_without_joining_sets_to_each_pair(
    frame, monkeypatch
):
    monkeypatch.setattr(overlaps, "PAIRS_PER_BATCH", 50)
    input_sets = [{*range(100), *range(1000 * n, 1000 * n + n % 7)} for n in range(30)]
    result = minhash_join(frame(SET_SCHEMA, *enumerate(map(list, input_sets))), None)
    assert "value_a" not in physical_plan(result)
    pairs = itertools.combinations(enumerate(input_sets), 2)
    assert_rows_equal(
        result,
        [
            (a, b, 1 - len(set_a & set_b) / len(set_a | set_b))
            for (a, set_a), (b, set_b) in pairs
        ],
    )


def test_pairs_sharing_only_frequent_elements_are_pruned_within_buckets(
    frame, monkeypatch
):
    pair_dfs = []
    monkeypatch.setattr(
        sets,
        "meet_in_any_table",
        lambda *args: pair_dfs.append(meet_in_any_table(*args)) or pair_dfs[0],
    )
    unrelated = frame(
        SET_SCHEMA,
        *[(n, [*range(15), *range(100 * n, 100 * n + 85)]) for n in range(1, 1001)]
    )
    assert minhash_join(unrelated, None).count() == 0
    assert pair_dfs[0].count() < 20
