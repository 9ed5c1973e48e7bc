"""Pattern mining tests against a brute-force reference implementation."""

import itertools
import random
from collections import defaultdict

import pytest

from gaugeworks.jobs import clickstream
from gaugeworks.operators import mining
from gaugeworks.plans.shaping import spread
from tests.comparison import assert_rows_equal, physical_plan


def _contains_pattern(sequence: list, pattern: tuple) -> bool:
    steps = iter(sequence)
    return all(
        any(set(itemset).issubset(step) for step in steps) for itemset in pattern
    )


def test_sequential_patterns(spark, tables, records):
    visits = defaultdict(lambda: defaultdict(set))
    for view in records("page_views"):
        if None not in (view["user_id"], view["url"]):
            visits[view["user_id"]][view["viewed_at"].timestamp() // 600].add(
                view["url"]
            )
    sequences = [
        [urls for _, urls in sorted(steps.items())] for steps in visits.values()
    ]

    def filter_frequent(patterns) -> dict:
        counts = {
            pattern: sum(_contains_pattern(sequence, pattern) for sequence in sequences)
            for pattern in patterns
        }
        return {pattern: n for pattern, n in counts.items() if 2 * n >= len(sequences)}

    frequent = filter_frequent(
        {((url,),) for sequence in sequences for step in sequence for url in step}
    )
    urls = [pattern[0][0] for pattern in frequent]
    expected = []
    for size in range(1, 6):
        expected += [
            ("".join(f"[{','.join(step)}]" for step in pattern), size, n)
            for pattern, n in frequent.items()
        ]
        itemset_extensions = [
            (*pattern[:-1], (*pattern[-1], url))
            for pattern in frequent
            for url in urls
            if url > pattern[-1][-1]
        ]
        frequent = filter_frequent(
            itemset_extensions
            + [(*pattern, (url,)) for pattern in frequent for url in urls]
        )
    assert_rows_equal(clickstream.sequential_patterns(spark, tables), expected)


def test_drop_redundant_steps_shortens_sequences_and_preserves_patterns(
    frame, like_a_cluster
):
    rng = random.Random(0)
    itemsets = [["a"], ["b"], ["a", "b"], ["c"]]
    sequences = [
        rng.choices(itemsets, [60, 8, 2, 1], k=length)
        for length in [20_000, *range(1, 120)]
    ]
    rows = [
        (owner, step, items)
        for owner, sequence in enumerate(sequences)
        for step, items in enumerate(sequence)
    ]
    pruned_rows = mining.drop_redundant_steps(
        frame("owner int, step int, items array<string>", *rows), 3
    ).collect()
    pruned = [
        [row.items for row in group]
        for _, group in itertools.groupby(sorted(pruned_rows), lambda row: row.owner)
    ]
    assert len(pruned[0]) < 200
    for pattern in itertools.chain(
        *[itertools.product(itemsets, repeat=length) for length in (1, 2, 3)]
    ):
        assert [_contains_pattern(seq, pattern) for seq in pruned] == [
            _contains_pattern(seq, pattern) for seq in sequences
        ]


def test_pruning_long_sequences_does_not_change_mined_patterns(frame, monkeypatch):
    visits = ["a" * 40 + "b" * 40 + "ac", "ab" * 50 + "c", "cba", "abac"]
    rows = [
        (user, minute, page)
        for user, pages in enumerate(visits)
        for minute, page in enumerate(pages)
    ]
    views = frame("user int, minute int, page string", *rows)
    expected = mining.sequential_patterns(views, "user", "minute", "page")
    monkeypatch.setattr(mining, "LONG_SEQUENCE_STEPS", 10)
    assert_rows_equal(
        mining.sequential_patterns(views, "user", "minute", "page"), expected
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("n_pages", "is_broadcast"), [(3, True), (5_000, False)])
def test_rows_are_shuffled_by_item_only_if_many_items_are_frequent(
    frame, n_pages, is_broadcast
):
    frequent_rows = [(user, 0, page) for user in range(2) for page in range(n_pages)]
    single_user_reloads = [(2, minute, -1) for minute in range(9)]
    views = frame(
        "user int, minute int, page int",
        *frequent_rows,
        *single_user_reloads,
        (3, 0, -2),
    )
    filtered_df, min_count = mining._filter_frequent_items(views, "user", "page", 0.5)
    plan = physical_plan(filtered_df)
    assert ("Broadcast" in plan, "Exchange hashpartitioning" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
    assert min_count == 2
    assert_rows_equal(filtered_df.select(views.columns), frequent_rows)


def test_aggregated_sequences_are_not_repartitioned_again(
    spark, frame, settings, monkeypatch
):
    spread_inputs = []
    monkeypatch.setattr(
        mining,
        "spread",
        lambda sequences: spread_inputs.append(sequences) or spread(sequences),
    )
    settings(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    )
    views = frame(
        "user int, minute int, page string", *[(user, 0, "a") for user in range(20)]
    )
    assert_rows_equal(
        mining.sequential_patterns(views, "user", "minute", "page"), [([["a"]], 20)]
    )
    assert spread(spread_inputs[0]) is spread_inputs[0]


def test_sequential_patterns_handle_nulls_duplicates_and_empty_input(frame):
    def mine_patterns(*rows: tuple):
        return mining.sequential_patterns(
            frame("user int, minute int, page string", *rows), "user", "minute", "page"
        )

    null_time_first = [
        (user, minute, page)
        for user in (1, 1, 2)
        for minute, page in ((None, ""), (5, "a"))
    ]
    infrequent = [(3, 0, "b"), (3, 1, "b"), (4, 0, "c")]
    ignored = [(None, 0, "c"), (5, 0, None), (6, 0, None)]
    assert_rows_equal(
        mine_patterns(*null_time_first, *infrequent, *ignored),
        [([[""]], 2), ([["a"]], 2), ([[""], ["a"]], 2)],
    )
    assert_rows_equal(mine_patterns((1, 0, "a"), (2, 0, "b"), (3, 0, "c")), [])
    assert_rows_equal(mine_patterns(), [])


def test_min_support_is_inclusive(frame):
    rows = [(user, item) for user in range(3) for item in "aab"] + [
        (user, f"own {user}") for user in range(15)
    ]
    assert_rows_equal(
        mining.frequent_itemsets(
            frame("user int, item string", *rows), "user", "item", 0.2
        ),
        [(["a"], 3), (["b"], 3), (["a", "b"], 3)],
    )


def test_association_rules_from_precomputed_itemsets(frame):
    itemsets = frame(
        "items array<string>, freq bigint", (["a"], 15), (["b"], 35), (["b", "a"], 12)
    )
    assert_rows_equal(mining.association_rules(itemsets, 0.8), [(["a"], "b", 12, 0.8)])
