"""Helpers for joins on skewed keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides of the join come directly
from a shuffle, and it detects skew by input size. These helpers cover the other cases: one side is an
aggregate, one side is pre-partitioned, or a moderately sized bucket produces a very large number of pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gaugeworks.plans.shaping import shuffle_partitions
from gaugeworks.plans.workspace import freeze

BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS = 100_000
ROWS_PER_TILE = 1_000

_ROW_OVERHEAD_BYTES = 64
# Salt buckets are hash-partitioned, so they must be small to fill the partitions evenly.
_FEWEST_LANES = 32


def allow_skew_split(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that AQE can split skewed partitions when it is joined.

    Otherwise the join reuses the aggregate's partitioning, which prevents AQE from splitting the
    other side. An extra shuffle of the small side removes that restriction.
    """
    return aggregate.hint("rebalance")


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the bytes a value occupies beyond its fixed 8-byte slot."""
    if isinstance(kind, StructType):
        return sum(
            (
                8 + _variable_length_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _variable_length_bytes(
            F.map_keys(value), keys_type
        ) + _variable_length_bytes(F.map_values(value), values_type)
    if not isinstance(kind, ArrayType):
        size = (
            F.octet_length(value)
            if isinstance(kind, StringType | BinaryType)
            else F.lit(0)
        )
    elif isinstance(kind.elementType, NumericType):
        size = 8 * F.array_size(value).cast("bigint")
    else:
        zero = F.lit(0).cast("bigint")
        size = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + 8 + _variable_length_bytes(item, kind.elementType),
        )
    return F.coalesce(size.cast("bigint"), F.lit(0))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a broadcast table."""
    return sum(
        (
            8 + _variable_length_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        ),
        F.lit(_ROW_OVERHEAD_BYTES),
    )


def broadcast_within_limit(table: DataFrame, measured_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, or a sort-merge join otherwise."""
    return (
        F.broadcast(table)
        if (measured_bytes or 0) <= BROADCAST_BYTES
        else table.hint("merge")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a typically small derived table, measure it, and broadcast it if it fits.

    Spark cannot predict the size of an aggregate, and would start shuffling the large side of the
    join before discovering that a broadcast is possible.
    """
    table = freeze(df)
    return broadcast_within_limit(
        table, table.agg(F.sum(estimate_row_bytes(table))).first()[0]
    )


class JoinSalter:
    """Salts a join by distributing the rows of each ``hot`` key across several salt buckets.

    Join ``deal(skewed_df)`` to ``copy(lookup_df)`` on ``join_keys``. The number of hot keys is capped at
    the shuffle partition count, since any less frequent key cannot exceed the average partition size.
    """

    def __init__(self, skewed_df: DataFrame, key: str):
        counts = (
            skewed_df.dropna(subset=[key])
            .groupBy(key)
            .count()
            .filter(F.col("count") > HOT_KEY_ROWS)
        )
        hot_key_counts = counts.orderBy(F.desc("count"), key).take(
            shuffle_partitions(skewed_df.sparkSession)
        )
        self.hot = [row[key] for row in hot_key_counts]
        self.join_keys = [key, "_lane"] if self.hot else [key]
        salt_counts = [
            math.ceil(_FEWEST_LANES * row["count"] / HOT_KEY_ROWS)
            for row in hot_key_counts
        ]
        salt_count_by_key = F.map_from_arrays(
            F.lit(self.hot).cast(ArrayType(skewed_df.schema[key].dataType)),
            F.lit(salt_counts),
        )
        self._n_lanes = F.when(
            F.col(key).isin(self.hot), salt_count_by_key[F.col(key)]
        ).otherwise(1)

    def deal(self, skewed_df: DataFrame) -> DataFrame:
        """Hash each row to one of its key's salt buckets."""
        if not self.hot:
            return skewed_df
        return skewed_df.withColumn(
            "_lane", F.pmod(F.hash(*skewed_df.columns), self._n_lanes)
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.hot:
            return lookup_df
        return lookup_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), self._n_lanes - 1))
        )


def skewed_keys_from_counts(sizes: DataFrame) -> DataFrame | None:
    """Return the keys whose ``count`` exceeds one tile with their salt bucket count ``_parts``, or None if none do."""
    salt_counts = sizes.withColumn(
        "_parts", F.ceil(F.col("count") / ROWS_PER_TILE).cast("int")
    ).drop("count")
    skewed_keys = freeze(salt_counts.filter(F.col("_parts") > 1))
    return None if skewed_keys.isEmpty() else skewed_keys


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Count the rows per key and return the skewed keys; see :func:`skewed_keys_from_counts`."""
    return skewed_keys_from_counts(df.groupBy(key).count())


def with_salt(
    df: DataFrame, key: str, skewed_keys: DataFrame, row_id: str, name: str
) -> DataFrame:
    """Add each key's salt bucket count as ``_parts`` and each row's salt as column ``name``."""
    with_salt_counts = df.join(skewed_keys, key, "left").fillna({"_parts": 1})
    return with_salt_counts.withColumn(name, F.pmod(F.hash(row_id), F.col("_parts")))


def exceeds_tile(count: str) -> Column:
    """Check whether the row count in column ``count`` exceeds the tile size."""
    return F.col(count) > ROWS_PER_TILE


def plan_skew_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame | None:
    """Return the tile grid (``_rows`` by ``_columns``) for each key skewed on either side, or None if there is no skew.

    Each side is split by its own row count, so a large side joined to only a few rows is not replicated.
    """
    tagged_keys = left.select(key, F.lit("_rows").alias("_side")).union(
        right.select(key, F.lit("_columns"))
    )
    salt_counts = [
        F.greatest(F.ceil(F.count_if(F.col("_side") == side) / ROWS_PER_TILE), F.lit(1))
        .cast("int")
        .alias(side)
        for side in ("_rows", "_columns")
    ]
    skewed_keys = broadcast_if_small(
        tagged_keys.groupBy(key)
        .agg(*salt_counts)
        .filter(F.greatest("_rows", "_columns") > 1)
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def _replicate_to_tiles(
    df: DataFrame,
    key: str,
    tiles: DataFrame,
    row_id: str,
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Hash each row to one ``salt_col`` value and replicate it for every ``replica_col`` value (the other side's salt)."""
    n_salts, n_replicas = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, replica_col)
    )
    salted = df.join(tiles, key, "left").withColumn(
        salt_col, F.pmod(F.hash(row_id), n_salts)
    )
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
    ).drop("_rows", "_columns")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    keep: Column,
    skewed_keys: DataFrame | None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join on ``key`` and return the row pairs that satisfy the ``keep`` predicate.

    Skewed keys are salted on both sides, and each combination of salts (a tile) is a separate join key.
    Every pair is still compared exactly once, but no task has to process all the pairs of a skewed key.
    ``skewed_keys`` comes from :func:`plan_skew_tiles` or, for similarly distributed sides, :func:`find_skewed_keys`.
    """
    join_keys = [key]
    if skewed_keys is not None:
        if "_parts" in skewed_keys.columns:
            skewed_keys = skewed_keys.withColumn(
                "_rows", F.col("_parts")
            ).withColumnRenamed("_parts", "_columns")
        left = _replicate_to_tiles(left, key, skewed_keys, ids[0], "_row", "_column")
        right = _replicate_to_tiles(right, key, skewed_keys, ids[1], "_column", "_row")
        join_keys += ["_row", "_column"]
    # Use a fixed partition count: AQE coalesces by input size, but the cost here depends on the number of pairs.
    n_partitions = n_partitions or shuffle_partitions(left.sparkSession)
    left = left.repartition(n_partitions, *join_keys)
    right = right.repartition(n_partitions, *join_keys)
    return left.hint("merge").join(right, join_keys).filter(keep).drop(*join_keys)
