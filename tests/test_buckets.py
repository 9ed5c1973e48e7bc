"""Tests for shuffle behavior and candidate pair generation in hash-bucketed similarity joins."""

import itertools

import pytest

from gaugeworks.operators.similarity.buckets import (
    Sides,
    bundle_copies,
    meet_in_any_table,
)
from gaugeworks.plans import skew
from gaugeworks.plans.workspace import store
from tests.comparison import assert_rows_equal, physical_plan

ROW_SCHEMA = "id int, keys array<bigint>, payload string"


@pytest.mark.usefixtures("like_a_cluster")
def test_payload_is_not_replicated_per_hash_table(frame, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    join_sides = Sides(
        frame(
            ROW_SCHEMA,
            (1, [10, 20, 30], "a"),
            (2, [11, 20, 31], "b"),
            (3, [12, 22, 32], "c"),
        )
    )
    pairs_df = meet_in_any_table(
        join_sides, join_sides.each_pair_once(), "payload_a", "payload_b"
    )
    assert not [
        line
        for line in physical_plan(pairs_df).splitlines()
        if "Generate" in line and "payload" in line
    ]
    assert_rows_equal(pairs_df, [(1, 2, "a", "b")])


def test_two_input_join_emits_each_pair_once_across_skewed_and_small_buckets(
    frame, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 6)
    left = [(n, [n % 2, 10 + n % 9, 100 + n], "") for n in range(30)]
    right = [*left[:4], (None, [5, 11, 129], "")]
    join_sides = Sides(frame(ROW_SCHEMA, *left), frame(ROW_SCHEMA, *right))
    expected = [
        (a[0], b[0]) for a, b in itertools.product(left, right) if set(a[1]) & set(b[1])
    ]
    assert_rows_equal(
        meet_in_any_table(join_sides, join_sides.each_pair_once()), expected
    )


def test_duplicate_values_are_grouped_in_one_shuffle(frame):
    rows = [
        (2, [0.0]),
        (1, [-0.0]),
        (None, [0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (3, []),
        (4, None),
        (None, [2.0]),
    ]
    grouped_df = bundle_copies(
        store(frame("id int, value array<double>", *rows), "values")
    )
    assert physical_plan(grouped_df).count("Exchange hashpartitioning") == 1
    assert_rows_equal(
        grouped_df.selectExpr("id", "sort_array(ids)", "value"),
        [
            (1, [1, 2], [0.0]),
            (3, [3, 3], [1.0]),
            (3, [3], []),
            (4, [4], None),
            (None, [], [2.0]),
        ],
    )
