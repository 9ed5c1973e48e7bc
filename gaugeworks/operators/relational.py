"""Filters, unions and schema checks with the null handling that the jobs rely on."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import matches_text
from gaugeworks.sources.files import Schema, as_struct


def filter_equals(
    df: DataFrame, column: str, value: object, negate: bool = False
) -> DataFrame:
    """Keep rows where ``column`` equals ``value`` (null-safe). With ``negate``, keep all other rows, including nulls."""
    is_equal = F.col(column).eqNullSafe(value)
    return df.filter(~is_equal if negate else is_equal)


def filter_range(
    df: DataFrame,
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Keep rows where ``column`` is within the given bounds. Null and NaN are always excluded."""
    value = F.col(column)
    in_range = value.isNotNull() & ~F.isnan(value)
    if low is not None:
        in_range &= (value >= low) if inclusive else (value > low)
    if high is not None:
        in_range &= (value <= high) if inclusive else (value < high)
    return df.filter(in_range)


def filter_text(
    df: DataFrame, column: str, pattern: str, mode: str = "contains"
) -> DataFrame:
    """Keep rows where ``column`` matches ``pattern``; see :func:`~gaugeworks.functions.text.matches_text`."""
    return df.filter(matches_text(column, pattern, mode))


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. A missing column or an unsafe cast raises an error."""
    target_schema = as_struct(schema)
    missing_cols = [name for name in target_schema.names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the records lack the declared columns {missing_cols}")
    return df.to(target_schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_tagged(tag: str, **dfs: DataFrame) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``tag`` column with the name of each row's source DataFrame."""
    return union_all(df.select(F.lit(name).alias(tag), "*") for name, df in dfs.items())


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames.

    SQL's ``INTERSECT`` joins first and deduplicates afterwards. Aggregating the union deduplicates
    before the only shuffle, which matters when the input is heavily skewed towards one value.
    """
    tagged_df = union_all(
        [left.withColumn("_side", F.lit(1)), right.withColumn("_side", F.lit(2))]
    )
    return (
        tagged_df.groupBy(*left.columns)
        .agg(F.bit_or("_side").alias("_side"))
        .filter("_side = 3")
        .drop("_side")
    )
