"""The three steps shared by all similarity joins.

1. :func:`bundle_copies` collapses duplicate values into groups (bundles), so each is hashed and compared only once.
2. :func:`meet` joins the groups on their bucket, splitting skewed buckets into tiles.
3. :func:`expand_group_pairs` expands the matching group pairs into id pairs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.plans.shaping import partitions_to_avoid_spill, shuffle_partitions
from gaugeworks.plans.skew import (
    find_skewed_keys,
    plan_skew_tiles,
    exceeds_tile,
    tiled_join,
    with_salt,
)
from gaugeworks.plans.workspace import store

_KEYS_PER_TASK = 3_000_000
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Sides:
    """The inputs of a join. Omit ``right`` for a self-join."""

    left: DataFrame
    right: DataFrame | None = None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Sides":
        """Apply ``transform`` to each input (only once for a self-join)."""
        return Sides(
            transform(self.left), None if self.right is None else transform(self.right)
        )

    def suffixed(self) -> tuple[DataFrame, DataFrame]:
        """Return both sides with ``_a`` and ``_b`` appended to every column name except ``bucket``."""

        def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
            return df.toDF(
                *[name if name == "bucket" else name + suffix for name in df.columns]
            )

        return add_suffix(self.left, "_a"), add_suffix(
            self.left if self.right is None else self.right, "_b"
        )

    @property
    def right_number(self) -> int:
        """The index of the right input: 0 for a self-join, otherwise 1. The left input is always 0."""
        return 0 if self.right is None else 1

    def numbered(self) -> "Sides":
        """Tag each input with its index in a ``side`` column."""
        return Sides(
            self.left.withColumn("side", F.lit(0)),
            self.right and self.right.withColumn("side", F.lit(1)),
        )

    def together(self, *columns: str) -> DataFrame:
        """Select ``columns`` from each input and union the results."""
        projected = self.map(lambda df: df.select(*columns))
        return (
            projected.left
            if projected.right is None
            else projected.left.union(projected.right)
        )

    def each_pair_once(self) -> Column:
        """Return the join condition that prevents a self-join from emitting a pair in both orders."""
        return F.col("id_a") < F.col("id_b") if self.right is None else F.lit(True)


def required_trials(success_prob: float, recall: float) -> int:
    """Return the number of independent trials needed to reach ``recall`` if each succeeds with ``success_prob``."""
    return (
        max(1, math.ceil(math.log1p(-recall) / math.log1p(-success_prob)))
        if success_prob < 1
        else 1
    )


def bundle_copies(df: DataFrame) -> DataFrame:
    """Group rows by ``value``, collecting their ``ids`` and using the lowest as the group's ``id``.

    A heavily duplicated value is salted into several groups of about one tile each.
    """
    hashed_df = df.select("id", "value", F.xxhash64("value").alias("_copy"))
    skewed_keys = find_skewed_keys(hashed_df, "_copy")
    if skewed_keys is None:
        # Avoid a constant salt: Spark would drop it from the grouping keys only, then shuffle the values again.
        keyed_df, partition_keys = hashed_df, ["_copy"]
    else:
        keyed_df = with_salt(hashed_df, "_copy", skewed_keys, "id", "_part")
        partition_keys = ["_copy", "_part"]
    return (
        keyed_df.repartition(shuffle_partitions(df.sparkSession), *partition_keys)
        .groupBy(*partition_keys, "value")
        .agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
        .select("id", "ids", "value")
    )


def meet(sides: Sides, keep: Column) -> DataFrame:
    """Join the sides on ``bucket`` and return the pairs that satisfy ``keep``, with suffixed columns."""
    left, right = sides.suffixed()
    return tiled_join(
        left,
        right,
        "bucket",
        ("id_a", "id_b"),
        keep,
        plan_skew_tiles(left, right, "bucket"),
    )


def _colliding_buckets(rows: DataFrame) -> DataFrame:
    """Explode ``keys`` into ``bucket`` entries and keep those in buckets with a row ``count`` above one."""
    n_partitions = partitions_to_avoid_spill(
        rows.sparkSession, rows.agg(F.sum(F.size("keys"))).first()[0], _KEYS_PER_TASK
    )
    bucket_entries = (
        rows.withColumn("bucket", F.explode("keys"))
        .drop("keys")
        .repartition(n_partitions, "bucket")
    )
    counted_df = bucket_entries.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    return store(counted_df.filter("count > 1"), "buckets")


def meet_in_any_table(sides: Sides, keep: Column, *more: Column | str) -> DataFrame:
    """Like :func:`meet`, for rows whose ``keys`` hold one bucket for each of several hash tables.

    Each pair is returned once, as its two ids plus the ``more`` columns. Most buckets hold a single row; these
    are found by shuffling only the keys, and a row is replicated only to buckets where it collides. Near-duplicates
    collide in almost every table, so a collision is skipped if both rows have the same previous colliding
    bucket. This never skips a pair's first collision, and leaves few duplicate pairs to shuffle.
    """
    tagged_sides = sides.numbered().map(
        lambda df: df.withColumn("owner", F.xxhash64("side", "id", "keys"))
    )
    collisions = _colliding_buckets(tagged_sides.together("side", "owner", "keys"))
    n_partitions = partitions_to_avoid_spill(
        collisions.sparkSession, collisions.count(), _ROWS_PER_TASK
    )
    previous_bucket = F.lag("bucket").over(
        Window.partitionBy("owner").orderBy("bucket")
    )
    bucket_entries = (
        collisions.drop("side")
        .repartition(n_partitions, "owner")
        .withColumn("before", previous_bucket)
        .hint("merge")
    )
    bucketed_sides = tagged_sides.map(
        lambda df: df.drop("side", "keys")
        .repartition(n_partitions, "owner")
        .join(bucket_entries, "owner")
    )
    may_be_new_pair = F.col("before_a").isNull() | ~F.col("before_a").eqNullSafe(
        F.col("before_b")
    )

    def join_buckets(bucket_filter: Column, tiles: DataFrame | None) -> DataFrame:
        left, right = bucketed_sides.map(
            lambda df: df.filter(bucket_filter).drop("owner", "count")
        ).suffixed()
        joined_df = tiled_join(
            left,
            right,
            "bucket",
            ("id_a", "id_b"),
            may_be_new_pair & keep,
            tiles,
            n_partitions,
        )
        return joined_df.select("id_a", "id_b", *more)

    # Without tiling, both sides of a self-join reuse the same shuffle.
    is_skewed = exceeds_tile("count")
    pairs = join_buckets(~is_skewed, None)
    skewed_entries = [
        collisions.filter(is_skewed & (F.col("side") == side))
        for side in (0, sides.right_number)
    ]
    if (skew_tiles := plan_skew_tiles(*skewed_entries, "bucket")) is not None:
        pairs = pairs.union(join_buckets(is_skewed, skew_tiles))
    return pairs.repartition(n_partitions, "id_b").distinct()


def expand_group_pairs(pairs: DataFrame, groups: Sides) -> DataFrame:
    """Expand group pairs into id pairs. A self-join also pairs the duplicates within each group."""
    is_self_join = groups.right is None
    pairs = pairs.select(
        "ids_a", "ids_b", "distance", F.lit(False).alias("_same_bundle")
    )
    if is_self_join:
        pairs = pairs.union(
            groups.left.filter(F.size("ids") > 1).select(
                "ids", "ids", F.lit(0.0), F.lit(True)
            )
        )
    id_pairs = (
        pairs.repartition(
            shuffle_partitions(pairs.sparkSession),
            F.array_min("ids_a"),
            F.array_min("ids_b"),
        )
        .withColumn("a", F.explode("ids_a"))
        .withColumn("b", F.explode("ids_b"))
    )
    if not is_self_join:
        return id_pairs.select(
            F.col("a").alias("id_a"), F.col("b").alias("id_b"), "distance"
        )
    unique_pairs = id_pairs.filter(~F.col("_same_bundle") | (F.col("a") < F.col("b")))
    return unique_pairs.select(
        F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "distance"
    )
