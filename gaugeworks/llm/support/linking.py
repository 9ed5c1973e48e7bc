"""Cluster bucketed candidates into near-duplicate groups without materialising every pair in a group.

A search puts *index entries* (``resident`` is true) in buckets and sends *probes* (``resident`` is
false) to the buckets that may contain their neighbours. Tasks compare the two and emit only a
spanning forest of the edges they find.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.draws import random_bits
from gaugeworks.operators.graph.links import with_reverse_edges
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import store

TILE = ("bucket", "tile_row", "tile_column")

_CONTRACTIONS_PER_ORDER = 4


def split_into_tiles(entries: DataFrame, side: int) -> DataFrame:
    """Split buckets of ``(bucket, resident, node)`` rows into tiles of about ``side`` index entries by ``side`` probes.

    Each pair of an index entry and a probe from the same bucket shares exactly one ``TILE``, so a
    skewed bucket is spread across many tasks without missing any pair.
    """
    is_indexed = F.col("resident")
    grid_shape = [
        F.greatest(F.ceil(F.count_if(condition) / side), F.lit(1))
        .cast("int")
        .alias(name)
        for name, condition in (("n_rows", is_indexed), ("n_columns", ~is_indexed))
    ]
    skewed_buckets = broadcast_if_small(
        entries.groupBy("bucket").agg(*grid_shape).filter("n_rows > 1 OR n_columns > 1")
    )
    with_shape = entries.join(skewed_buckets, "bucket", "left").fillna(
        {"n_rows": 1, "n_columns": 1}
    )
    salt = F.pmod(F.hash("node"), F.expr("if(resident, n_rows, n_columns)"))
    replicated = with_shape.withColumn(
        "other", F.explode(F.expr("sequence(0, if(resident, n_columns, n_rows) - 1)"))
    )
    return replicated.select(
        *entries.columns,
        F.when(is_indexed, salt).otherwise(F.col("other")).alias("tile_row"),
        F.when(is_indexed, F.col("other")).otherwise(salt).alias("tile_column"),
    )


class UnionFind:
    """Vectorised union-find over ``0 .. size - 1``; ``roots`` always holds the current root of each element."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-ranked of itself and its neighbours.

    Nodes are ranked by value if ``seed`` is 0, and pseudo-randomly otherwise.
    """

    def with_rank(node: str) -> Column:
        rank = random_bits(node, seed=seed) if seed else F.col(node)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    neighbours = (
        with_reverse_edges(links)
        .groupBy("src")
        .agg(F.min_by("dst", with_rank("dst")["rank"]).alias("dst"))
    )
    return neighbours.select(
        "src", F.least(with_rank("src"), with_rank("dst"))["node"]
    ).toDF("node", "leader")


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each linked ``node`` a ``component_id``: the smallest ``first_id`` in its connected component.

    Nodes with the same leader are contracted until no edges remain. The per-task forests are stars
    centred on their smallest nodes, so most components collapse in one iteration. Periodically
    re-randomising the node order makes long chains shrink geometrically too. The edges of a
    high-degree node are only ever aggregated, never collected in one task.
    """
    levels = []
    while not levels or not links.isEmpty():
        leaders = broadcast_if_small(
            _leaders(links, seed=len(levels) // _CONTRACTIONS_PER_ORDER)
        )
        relabelled = links.join(leaders.toDF("src", "one"), "src").join(
            leaders.toDF("dst", "other"), "dst"
        )
        contracted = relabelled.filter("one != other").select(
            F.greatest("one", "other"), F.least("one", "other")
        )
        links = store(contracted.toDF("src", "dst").distinct(), "links")
        levels.append(leaders)
    members = nodes.select("node", "first_id").join(levels[0], "node")
    for leaders in levels[1:]:
        with_next_leader = members.join(
            leaders.toDF("leader", "next"), "leader", "left"
        )
        members = with_next_leader.select(
            "node", "first_id", F.coalesce("next", "leader").alias("leader")
        )
    members = store(members, "components")
    component_ids = broadcast_if_small(
        members.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "leader").select("node", "component_id")
