"""Skew-tolerant outer joins, and lookups by exact key or by prefix."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column
from gaugeworks.operators.relational import union_all
from gaugeworks.plans.skew import (
    broadcast_within_limit,
    estimate_row_bytes,
    allow_skew_split,
)

# Maps each join type to the values of the ``matched`` column included in its result.
JOIN_TYPES = {
    "inner": ["both"],
    "left": ["both", "left"],
    "right": ["both", "right"],
    "full": ["both", "left", "right"],
}


def _get_unmatched_rows(
    df: DataFrame, other: DataFrame, other_keys: list[str], condition: list[Column]
) -> DataFrame:
    unmatched = df.join(
        allow_skew_split(other.select(*other_keys).distinct()), condition, "left_anti"
    )
    return unmatched.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in other.schema}
    )


def equi_join(
    left: DataFrame, right: DataFrame, on: Mapping[str, str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``right`` or ``full`` join of DataFrames with disjoint column names.

    ``on`` maps left join keys to right join keys. The added ``matched`` column shows whether a row comes
    from ``both`` sides or only the ``left`` or ``right``. Spark cannot split a hot key on the nullable
    side of an outer join, so the result is built as the union of an inner join and anti joins.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {list(JOIN_TYPES)}, not {how!r}")
    condition = [
        F.col(left_key) == F.col(right_key) for left_key, right_key in on.items()
    ]
    rows_by_side = {
        "both": left.join(right, condition),
        "left": _get_unmatched_rows(left, right, list(on.values()), condition),
        "right": _get_unmatched_rows(right, left, list(on), condition),
    }
    return union_all(
        rows_by_side[side].withColumn("matched", F.lit(side))
        for side in JOIN_TYPES[how]
    )


def _profile_lookup_table(
    table: DataFrame, key: str, value: str
) -> tuple[object, int | None, list[int]]:
    """Return an example duplicate key (or None), the estimated size in bytes, and the sorted distinct key lengths."""
    size_bytes = F.sum(estimate_row_bytes(table.select(key, value))).alias("size")
    key_stats = (
        table.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("n"), size_bytes)
    )
    key_lengths = F.sort_array(F.collect_set(F.length(key)))
    return key_stats.agg(
        F.min(F.when(F.col("n") > 1, F.col(key))), F.sum("size"), key_lengths
    ).first()


def _as_lookup(
    table: DataFrame, key: str, value: str, size_bytes: int | None
) -> DataFrame:
    """Project the table to ``(_key, _hit)`` and broadcast it if it is small enough."""
    return broadcast_within_limit(
        table.select(F.col(key).alias("_key"), F.struct(value).alias("_hit")),
        size_bytes,
    )


def _prepare_lookup(
    table: DataFrame, key: str, value: str
) -> tuple[DataFrame, list[int]]:
    """Validate that the keys are unique, then return the lookup DataFrame and its key lengths."""
    duplicate_key, size_bytes, key_lengths = _profile_lookup_table(table, key, value)
    if duplicate_key is not None:
        raise ValueError(
            f"the lookup table has repeated values of {key}, such as {duplicate_key!r}"
        )
    return _as_lookup(table, key, value, size_bytes), key_lengths


def _value_or_default(default: object, hit: Column, value: str) -> Column:
    return F.when(hit.isNotNull(), hit[value]).otherwise(F.lit(default)).alias(value)


def _with_prefix_matches(
    df: DataFrame,
    lookup: DataFrame,
    key_lengths: list[int],
    get_prefix: Callable[[int], Column],
) -> DataFrame:
    """Add a ``_hits`` array of matches, ordered from the shortest prefix to the longest.

    A ``startswith`` condition would compare every row with every key. One equi-join per key length
    finds the same matches, and with a broadcast table all of them run in a single pass.
    """
    with_hits = df.withColumn(
        "_hits",
        F.array().cast(f"array<{lookup.schema['_hit'].dataType.simpleString()}>"),
    )
    for length in key_lengths:
        joined = with_hits.join(lookup, get_prefix(length) == F.col("_key"), "left")
        hits = F.when(F.col("_hit").isNull(), F.col("_hits")).otherwise(
            F.concat("_hits", F.array("_hit"))
        )
        with_hits = joined.select(*df.columns, hits.alias("_hits"))
    return with_hits


def broadcast_lookup(
    df: DataFrame,
    code: ColumnOrName,
    table: DataFrame,
    key: str,
    value: str,
    default: object = "Unknown",
) -> DataFrame:
    """Add the ``value`` of the lookup row whose ``key`` equals ``code``, or ``default`` if there is no match.

    A matched null value stays null. Raises ``ValueError`` if the table has duplicate keys, and
    falls back to a shuffle join if it is too large to broadcast.
    """
    lookup, _ = _prepare_lookup(table, key, value)
    joined = df.join(lookup, as_column(code) == F.col("_key"), "left")
    return joined.select(*df.columns, _value_or_default(default, F.col("_hit"), value))


def shortest_prefix_lookup(
    df: DataFrame,
    code: ColumnOrName,
    table: DataFrame,
    key: str,
    value: str,
    default: object = "Unknown",
) -> DataFrame:
    """Like :func:`broadcast_lookup`, but match the shortest non-empty key that is a prefix of ``code``."""
    lookup, key_lengths = _prepare_lookup(table.filter(F.col(key) != ""), key, value)
    with_hits = _with_prefix_matches(
        df, lookup, key_lengths, lambda length: F.substring(code, 1, length)
    )
    return with_hits.select(
        *df.columns, _value_or_default(default, F.get("_hits", 0), value)
    )


def prefix_join(
    df: DataFrame, code: ColumnOrName, table: DataFrame, key: str, value: str
) -> DataFrame:
    """Left-join to ``table`` where ``code`` starts with ``key`` followed by a space. Duplicate keys are allowed."""
    duplicate_key, size_bytes, key_lengths = _profile_lookup_table(table, key, value)

    def get_prefix_before_space(length: int) -> Column:
        return F.when(
            F.substring(code, length + 1, 1) == " ", F.substring(code, 1, length)
        )

    def join_on_prefix(
        unique_table: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        with_hits = _with_prefix_matches(
            df,
            _as_lookup(unique_table, key, value_col, size_bytes),
            key_lengths,
            get_prefix_before_space,
        )
        return with_hits.select(
            *df.columns, F.explode_outer(F.col("_hits")[value_col]).alias(output_col)
        )

    if duplicate_key is None:
        return join_on_prefix(table, value, value)
    with_join_key = join_on_prefix(table.select(key).distinct(), key, "_key")
    joined = with_join_key.join(
        _as_lookup(table, key, value, size_bytes), "_key", "left"
    )
    return joined.select(*df.columns, F.col("_hit")[value].alias(value))
