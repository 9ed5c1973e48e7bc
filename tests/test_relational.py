"""Tests for filters, joins, ordering and aggregates across multiple partitions."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators import aggregates, joins, ordering, relational
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal, max_partition_rows, physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_filters_and_nulls(frame):
    df = frame("x double", 1.0, 2.0, 3.0, math.nan, None)
    assert relational.filter_equals(df, "x", 1.0, negate=True).count() == 4
    assert_rows_equal(relational.filter_range(df, "x", low=2), [(2.0,), (3.0,)])
    assert_rows_equal(relational.filter_range(df, "x", 1, 3, inclusive=False), [(2.0,)])
    assert_rows_equal(
        relational.filter_text(frame("x string", "ab", "Ab", None), "x", "a_", "like"),
        [("ab",)],
    )


def test_conform_schema(frame):
    assert relational.conform_schema(
        frame("b int, a int, c int", (1, 2, 3)), "a bigint, b double"
    ).first() == (2, 1.0)
    with pytest.raises(ValueError, match="lack"):
        relational.conform_schema(frame("a int"), "b int")


def test_intersect_distinct_matches_spark_intersect(frame):
    left = frame("x int", 1, 1, 2, None)
    right = frame("x int", 1, 3, 3, None)
    assert_rows_equal(relational.intersect_distinct(left, right), left.intersect(right))


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_equi_join_matches_spark_join(frame, how):
    left = frame(
        "a int, b int, x string", (1, 1, "p"), (1, 1, "p"), (1, 2, "q"), (None, 1, "r")
    )
    right = frame("c int, d int", (1, 1), (1, 1), (3, 3), (None, 1))
    expected = left.join(right, F.expr("a = c AND b = d"), how)
    assert_rows_equal(
        joins.equi_join(left, right, {"a": "c", "b": "d"}, how).drop("matched"),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "SortMergeJoin"), (10_000, "BroadcastHashJoin")]
)
def test_lookups_broadcast_only_small_tables(frame, monkeypatch, limit, join):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    codes = frame("code string", "N12", "N1 2 3", "X", None)
    lookup_df = frame(
        "key string, to string", ("N1", "a"), ("N12", None), ("N1 2", "b")
    )
    expected = {
        joins.broadcast_lookup: [None, "Unknown", "Unknown", "Unknown"],
        joins.shortest_prefix_lookup: ["a", "a", "Unknown", "Unknown"],
        joins.prefix_join: [None, "a", "b", None, None],
    }
    for lookup, values in expected.items():
        result = lookup(codes, "code", lookup_df, "key", "to")
        assert join in physical_plan(result) and "NestedLoop" not in physical_plan(
            result
        )
        assert_rows_equal(result.select("to"), [(value,) for value in values])


@pytest.mark.parametrize(
    "lookup", [joins.broadcast_lookup, joins.shortest_prefix_lookup]
)
def test_lookups_reject_duplicate_keys(frame, lookup):
    with pytest.raises(ValueError, match="repeated"):
        lookup(
            frame("code string"),
            "code",
            frame("key string, to string", ("a", "x"), ("a", "y")),
            "key",
            "to",
        )


def test_prefix_join_returns_one_row_per_match_with_duplicate_keys(frame):
    lookup_df = frame(
        "key string, to string",
        ("a", "x"),
        ("a", "y"),
        ("a b", "z"),
        ("a b", "z"),
        ("a b", None),
    )
    joined = joins.prefix_join(
        frame("code string", "a b c", "q", None), "code", lookup_df, "key", "to"
    )
    assert_rows_equal(
        joined,
        [
            *[("a b c", value) for value in ("x", "y", "z", "z", None)],
            ("q", None),
            (None, None),
        ],
    )


def test_running_sums_need_no_shuffle_after_sort(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    summed = ordering.with_running_sums(spark.range(300), ["id"], total="id")
    assert (
        "Exchange" not in physical_plan(summed)
        and summed.filter("2 * total = id * (id + 1)").count() == 300
    )


def test_duplicate_values_are_sorted_across_partitions(spark, monkeypatch):
    original_freeze, sorted_dfs = ordering.freeze, []
    monkeypatch.setattr(
        ordering,
        "freeze",
        lambda df: sorted_dfs.append(original_freeze(df)) or sorted_dfs[-1],
    )
    input_df = spark.range(4000).selectExpr("id", "'key' AS key", "'value' AS value")
    pages = aggregates.group_collect(
        input_df, "key", "value", page_size=1500, row_id="id"
    )
    assert_rows_equal(
        pages.select("page", F.size("values")), [(0, 1500), (1, 1500), (2, 1000)]
    )
    assert max_partition_rows(sorted_dfs[0]) < 1000


def test_row_numbers_and_running_sums_across_partitions(frame):
    rows = [(n, None if n % 50 == 0 else min(n % 7, 2)) for n in range(500)]
    df = frame("id int, x int", *rows)
    order = [F.desc_nulls_last("x"), "id"]
    ranked = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    numbered = ordering.with_row_number(df, order)
    summed = ordering.with_running_sums(df, order, total="x")
    assert_rows_equal(numbered, [(*row, rank) for rank, row in enumerate(ranked, 1)])
    assert_rows_equal(
        summed,
        [
            (*row, total)
            for row, total in zip(
                ranked, itertools.accumulate(x or 0 for _, x in ranked)
            )
        ],
    )
    assert (
        numbered.rdd.getNumPartitions() > 4
        and "SinglePartition" not in physical_plan(summed)
    )
    assert_rows_equal(
        ordering.top_k(df.repartition(5), order, 3),
        [(*row, rank) for rank, row in enumerate(ranked[:3], 1)],
    )
    assert_rows_equal(ordering.top_k(df, order, 1000), numbered)
    assert_rows_equal(ordering.with_row_number(df.filter("id < 0"), order), [])


def test_hot_key_is_collected_in_bounded_pages(frame):
    df = frame("key string, x int", *[("hot", n // 2) for n in range(25)], (None, 1))
    pages = aggregates.group_collect(df, "key", "x", page_size=10)
    assert_rows_equal(
        pages.select("key", "page", F.size("values")),
        [("hot", 0, 10), ("hot", 1, 10), ("hot", 2, 5), (None, 0, 1)],
    )
    assert_rows_equal(
        aggregates.merge_pages(pages, "key"),
        [("hot", [n // 2 for n in range(25)]), (None, [1])],
    )


def test_product_handles_intermediate_overflow(frame):
    groups = {
        1: [1e200, 1e200, -1e-200, 1e-200],
        2: [1e200, 1e200, 0.0],
        3: [1.0, 2.0, 3.0, 4.0, 5.0],
    }
    df = frame(
        "key int, x double",
        *[(key, x) for key, values in groups.items() for x in values],
    )
    assert_rows_equal(
        aggregates.product(df, "x", "key"), [(1, 4, -1.0), (2, 3, 0.0), (3, 5, 120.0)]
    )


def test_word_count_can_drop_empty_words(frame):
    assert_rows_equal(
        aggregates.word_count(frame("line string", " a\ta  b", ""), drop_empty=True),
        [("a", 2), ("b", 1)],
    )


def test_describe_includes_columns_without_valid_values(frame):
    assert_rows_equal(
        aggregates.describe(frame("x double", math.nan), ["x"]),
        [("x", 0, 0, None, None, None, None)],
    )
