"""Helpers that control partitioning and avoid repeated expression evaluation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(df: DataFrame, rows_per_task: int) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs."""
    max_partitions = shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max_partitions <= cores:
        return max_partitions
    return min(max_partitions, max(cores, math.ceil(df.count() / rows_per_task)))


def partitions_to_avoid_spill(
    spark: SparkSession, total_size: int | None, size_per_task: int
) -> int:
    """Return the shuffle partition count, increased as needed so each task can sort without spilling."""
    return max(shuffle_partitions(spark), math.ceil((total_size or 0) / size_per_task))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    An input that already has enough partitions is returned unchanged, so large tables are not
    shuffled.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions == cores and 0 < len(df.inputFiles()) < cores:
        # Count non-empty partitions: Spark creates a split per core even for a single row group, which only one task reads.
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if n_partitions >= cores else df.repartition(cores)


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It does not do
    so for generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def expand_ranges(
    df: DataFrame,
    start_col: str,
    end_col: str,
    name: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    Long ranges are chunked and repartitioned first, so even one huge range is expanded in parallel.
    """
    passthrough_cols = [
        column for column in df.columns if column not in (start_col, end_col)
    ]
    chunk_starts = F.sequence(
        F.col(start_col).cast("bigint"),
        F.greatest(start_col, end_col),
        F.lit(rows_per_range),
    )
    chunks = df.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_start", F.explode(chunk_starts)
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *passthrough_cols, "_start"
    )
    chunk_end = F.least(F.col("_start") + (rows_per_range - 1), F.col(end_col))
    return repartitioned.select(
        *passthrough_cols, F.explode(F.sequence("_start", chunk_end)).alias(name)
    )
