"""Global row numbers and running totals, computed without moving the data to a single partition.

The data is range-partitioned by the sort order. Each task accumulates within its partition, then adds
an offset: the total of all preceding partitions. The partitioned data is checkpointed because the
range boundaries come from sampling, and both passes must see the same boundaries.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import freeze

SortOrder = Sequence[ColumnOrName]


def _lookup_by_range(values: Mapping[int, float], data_type: str) -> Column:
    literals = [
        f"cast('{values.get(index, 0)!r}' as {data_type})"
        for index in range(max(values, default=0) + 1)
    ]
    return F.expr(f"array({', '.join(literals)})[_range]")


def _compute_range_offsets(
    partition_stats: Sequence[Row], column: str
) -> dict[int, float]:
    offsets = itertools.accumulate(
        (row[column] or 0 for row in partition_stats), initial=0
    )
    return {row["_range"]: offset for row, offset in zip(partition_stats, offsets)}


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Sort and add a 1-based row number. End ``order`` with a unique key to break ties deterministically."""
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = freeze(df.orderBy(*order).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("n"), F.min("_serial").alias("first"))
        .collect()
    )
    row_offsets = _compute_range_offsets(partition_stats, "n")
    id_offsets = {
        row["_range"]: row_offsets[row["_range"]] + 1 - row["first"]
        for row in partition_stats
    }
    return sorted_df.withColumn(
        name, F.col("_serial") + _lookup_by_range(id_offsets, "bigint")
    ).drop(*helper_cols)


def with_row_number_per_key(
    df: DataFrame, key: str, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Like :func:`with_row_number`, but restart for each key. Unlike a window, this spreads a skewed key across tasks."""
    numbered_df = with_row_number(df, [key, *order], name)
    first_row_numbers = broadcast_if_small(
        numbered_df.groupBy(F.col(key).alias("_key")).agg(F.min(name).alias("_first"))
    )
    joined_df = numbered_df.join(
        first_row_numbers, F.col(key).eqNullSafe(F.col("_key"))
    )
    return joined_df.select(
        *df.columns, (F.col(name) - F.col("_first") + 1).alias(name)
    )


def with_running_sums(df: DataFrame, order: SortOrder, **columns: str) -> DataFrame:
    """Add a running sum, including the current row, for each integer or float column given as ``name=column``."""
    sorted_df = freeze(df.orderBy(*order).withColumn("_range", F.spark_partition_id()))
    totals_df = sorted_df.groupBy("_range").agg(
        *[F.sum(column).alias(name) for name, column in columns.items()]
    )
    partition_stats = sorted(totals_df.collect())
    dtypes = dict(totals_df.dtypes)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(columns, 0)
        for batch in filter(len, batches):
            for name in columns:
                sums = pc.cumulative_sum_checked(
                    batch[name].fill_null(0), running_totals[name]
                )
                batch, running_totals[name] = (
                    batch.set_column(batch.schema.get_field_index(name), name, sums),
                    sums[-1],
                )
            yield batch

    # A window over each partition would shuffle the sorted rows again.
    increments_df = sorted_df.withColumns(
        {name: F.col(column).try_cast(dtypes[name]) for name, column in columns.items()}
    )
    global_sums = {
        name: F.col(name)
        + _lookup_by_range(_compute_range_offsets(partition_stats, name), dtypes[name])
        for name in columns
    }
    return (
        increments_df.mapInArrow(accumulate_partition, increments_df.schema)
        .withColumns(global_sums)
        .drop("_range")
    )


def top_k(df: DataFrame, order: SortOrder, k: int, name: str = "position") -> DataFrame:
    """Return the first ``k`` rows in sort order, numbered from 1. Each task emits only its local top ``k``."""
    sortable_row = F.struct(
        F.monotonically_increasing_id().alias("_serial"), "*"
    ).alias("row")
    top_rows = (
        df.orderBy(*order)
        .limit(k)
        .select(sortable_row)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    numbered_df = top_rows.select(F.posexplode("rows").alias("index", "row"))
    return numbered_df.select("row.*", (F.col("index") + 1).alias(name)).drop("_serial")
