"""Tests for the utilities that bound memory usage and mitigate key skew."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeworks.llm.support import linking
from gaugeworks.llm.support.arrays import pack, splitmix64_hash, unpack
from gaugeworks.llm.support.blocks import (
    ROW_OVERHEAD_BYTES,
    pack_blocks,
    rebatch_by_size,
)
from gaugeworks.llm.support.counting import (
    compute_corpus_totals,
    map_with_totals,
    count_keys,
)
from gaugeworks.llm.support.linking import (
    TILE,
    UnionFind,
    assign_component_ids,
    split_into_tiles,
)
from gaugeworks.llm.support.shards import shard_by_range
from gaugeworks.llm.support.word_cache import WordCache
from gaugeworks.plans.workspace import store
from tests.llm.plain import min_id_per_component


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_pack_unpack_round_trip(arrays):
    assert [
        array.tolist()
        for array in unpack(pack(*[np.array(values, np.uint64) for values in arrays]))
    ] == arrays


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.none() | st.text(max_size=40)), min_size=1
    ),
    st.integers(1, 9),
)
def test_rebatching_ignores_input_batch_size_and_never_splits_groups(rows, batch_size):
    keys, texts = zip(*sorted(rows, key=lambda row: row[0]))
    table = pa.table({"key": keys, "text": pa.array(texts, pa.string())})
    for key in (None, "key"):
        batches = [
            batch.to_pylist()
            for batch in rebatch_by_size(
                table.to_batches(batch_size), 3 * ROW_OVERHEAD_BYTES, key=key
            )
        ]
        assert batches == [
            batch.to_pylist()
            for batch in rebatch_by_size(
                table.to_batches(), 3 * ROW_OVERHEAD_BYTES, key=key
            )
        ]
        assert sum(batches, []) == table.to_pylist()
        assert all(
            a[-1]["key"] != b[0]["key"] if key else len(a) <= 3
            for a, b in itertools.pairwise(batches)
        )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_root_is_min_id_of_component(edges):
    union_find = UnionFind(30)
    for edge_batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        union_find.link(*edge_batch.T)
    assert union_find.roots.tolist() == min_id_per_component(list(range(30)), edges)


@pytest.mark.parametrize("capacity, n_encoded", [(10**6, 3), (0, 5)])
def test_word_cache_reencodes_only_when_full(capacity, n_encoded):
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.uint32()))

    cache = WordCache(encode_words, capacity)
    for words in (["ab", "c", "ab"], ["", "c", "ab"]):
        ids, offsets = cache.encode(pa.array(words).dictionary_encode())
        assert bytes(ids.tolist()).decode() == "".join(words) and np.diff(
            offsets
        ).tolist() == list(map(len, words))
    assert len(cache_misses) == n_encoded


@pytest.mark.parametrize("fan_in", [3, 6, 100])
def test_blocks_receive_corpus_totals_for_any_fan_in(spark, fan_in):
    numbers_df = spark.range(0, 600, 1, 4).selectExpr(
        "if(id % 3 = 0, 7, id * id % 211) AS n", "'' AS text"
    )
    blocks_df = store(pack_blocks(numbers_df, 25 * ROW_OVERHEAD_BYTES), "blocks")

    def count_block_keys(block):
        return [
            count_keys(splitmix64_hash(block["n"].to_numpy())),
            count_keys(np.zeros(0, np.uint64)),
        ]

    def attach_totals(_, block, get_totals):
        keys = splitmix64_hash(block["n"].to_numpy())
        return pa.table(
            {
                "n": block["n"],
                "total": get_totals(0)[np.searchsorted(np.unique(keys), keys)],
            }
        )

    totals_df = compute_corpus_totals(blocks_df, count_block_keys, fan_in)
    actual = map_with_totals(
        blocks_df, totals_df, attach_totals, "n bigint, total bigint"
    ).collect()
    expected = Counter(row.n for row in numbers_df.collect())
    assert len(actual) == 600 and all(total == expected[n] for n, total in actual)
    assert tuple(totals_df.agg(F.sum("n_keys"), F.sum("n_occurrences")).first()) == (
        len(expected),
        600,
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries_df = spark.range(900).selectExpr(
        "if(id < 600, 0, id div 2) AS bucket", "id % 2 = 0 AS resident", "id AS node"
    )
    tiles_df = split_into_tiles(entries_df, side=50)
    pairs_df = tiles_df.filter("resident").join(
        tiles_df.filter("NOT resident").withColumnRenamed("node", "guest"), list(TILE)
    )
    assert (
        pairs_df.count()
        == pairs_df.select("node", "guest").distinct().count()
        == 300 * 300 + 150
    )
    assert tiles_df.groupBy(*TILE).count().agg(F.max("count")).first()[0] < 150


def test_components_converge_quickly_on_sorted_chain_and_star_graphs(
    spark, monkeypatch
):
    original_leaders = linking._leaders
    iterations = []
    monkeypatch.setattr(
        linking,
        "_leaders",
        lambda edges_df, seed: iterations.append(seed)
        or original_leaders(edges_df, seed),
    )
    edges_df = (
        spark.range(1, 900)
        .filter("id != 100")
        .selectExpr("id AS src", "if(id < 100, id - 1, 100) AS dst")
    )
    components_df = assign_component_ids(
        spark.range(901).selectExpr("id AS node", "-id AS first_id"), edges_df
    )
    assert (
        dict(components_df.collect())
        == {node: -99 if node < 100 else -899 for node in range(900)}
        and len(iterations) < 14
    )


def test_shards_balance_bytes_under_skew_and_ignore_input_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS a", "id", "if(id < 300, 900, 50) AS size"
    )

    def collect_sharded_rows(df):
        sharded_df = shard_by_range(
            df, [F.col("a"), F.col("id")], F.col("size"), 100_000
        )
        return sharded_df.withColumn("shard", F.spark_partition_id()).collect()

    actual = collect_sharded_rows(input_df)
    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row.shard] += row.size + ROW_OVERHEAD_BYTES
    assert (
        actual
        == collect_sharded_rows(input_df.repartition(7))
        == sorted(actual, key=lambda row: (row.a is not None, row.id))
    )
    assert len(shard_sizes) >= 5 and max(shard_sizes.values()) < 140_000
