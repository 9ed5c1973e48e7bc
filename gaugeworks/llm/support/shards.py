"""Deterministic range partitioning that produces the same sorted shards on every cluster and in every run.

``repartitionByRange`` samples bounds that depend on the input partitioning, and it balances row counts.
This module samples rows by hash, weighted by their size, so the shards are balanced by bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeworks.functions.draws import uniform
from gaugeworks.llm.support.blocks import ROW_OVERHEAD_BYTES
from gaugeworks.operators.ordering import with_running_sums
from gaugeworks.plans.workspace import store

MAX_SHARDS = 100_000

_SAMPLES_PER_SHARD = 64


def _compute_shard_bounds(rows: DataFrame, shard_bytes: int) -> list[str]:
    """Return the lower-bound ``key`` of every shard except the first, as JSON strings in shard order."""
    bytes_per_sample = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    sampled_rows = rows.filter(
        uniform("key", seed="shards") * bytes_per_sample < F.col("size")
    )
    sample = store(
        sampled_rows.groupBy("key").agg(
            F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("size")
        ),
        "shard-sample",
    )
    total_bytes = sample.agg(F.sum("size")).first()[0] or 0
    n_shards = min(-(-total_bytes // shard_bytes), MAX_SHARDS)
    if n_shards <= 1:
        return []
    cumulative = with_running_sums(sample, ["key"], so_far="size")
    shard = F.expr(f"(so_far - size) div {-(-total_bytes // n_shards)}").alias("shard")
    return [
        bound
        for _, bound in sorted(
            cumulative.groupBy(shard).agg(F.to_json(F.min("key"))).collect()
        )[1:]
    ]


def shard_by_range(
    df: DataFrame, order_by: list[Column], size: Column, shard_bytes: int
) -> DataFrame:
    """Range-partition and sort by ``order_by``, so partition ``n`` holds the ``n``-th shard of about ``shard_bytes``.

    One bound per shard is collected to the driver; beyond ``MAX_SHARDS``, shards grow in size rather
    than in number. Nulls sort first, and rows with equal sort keys go to the same shard.
    """
    key = F.struct(*[column.alias(f"by_{n}") for n, column in enumerate(order_by)])
    row_sizes = df.select(
        key.alias("key"),
        (F.coalesce(size, F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
    )
    json_bounds = _compute_shard_bounds(row_sizes, shard_bytes)
    bounds = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), ArrayType(row_sizes.schema["key"].dataType)
    )
    steps = F.lit(
        [1 << power for power in range(len(json_bounds).bit_length(), -1, -1)]
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return df.repartitionById(
        len(json_bounds) + 1, F.aggregate(steps, F.lit(0), bisect)
    ).sortWithinPartitions(*order_by)
