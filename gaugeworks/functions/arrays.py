"""Functions that group and zip arrays within a row, avoiding an explode and a shuffle.

Functions on sorted arrays reference the array once per element, so they take a column name
rather than an expression, which would be re-evaluated on every access.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName

KeyFunc = Callable[[Column], Column]


def _identity(item: Column) -> Column:
    return item


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _is_run_start(items: Column, index: Column, key: KeyFunc) -> Column:
    return (index == 0) | ~key(F.get(items, index)).eqNullSafe(
        key(F.get(items, index - 1))
    )


def _map_runs(
    items: Column, key: KeyFunc, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each run of consecutive equal keys."""
    indices = F.when(
        F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1)
    ).otherwise(F.array())

    def transform_runs(run_starts: Column) -> Column:
        def transform_run(start: Column, run_index: Column) -> Column:
            return func(
                start,
                F.coalesce(F.get(run_starts, run_index + 1), F.size(items)) - start,
            )

        return F.transform(run_starts, transform_run)

    return bind(
        F.filter(indices, lambda index: _is_run_start(items, index, key)),
        transform_runs,
    )


def group_sorted_by_key(sorted_col: str, key: KeyFunc = _identity) -> Column:
    """Split a sorted array into one subarray per distinct key."""
    items = F.col(sorted_col)

    def slice_run(start: Column, length: Column) -> Column:
        # Inside a lambda function, slice() would copy the whole array for every group.
        return F.transform(
            F.sequence(start, start + length - 1), lambda index: items[index]
        )

    return _map_runs(items, key, slice_run)


def deduplicate_sorted(sorted_col: str, key: KeyFunc) -> Column:
    """Deduplicate a sorted array, keeping the first element for each key."""
    items = F.col(sorted_col)
    return F.filter(items, lambda _, index: _is_run_start(items, index, key))


def value_counts(sorted_col: str) -> Column:
    """Count each distinct value in a sorted array, returning an array of ``(value, n)`` structs."""
    items = F.col(sorted_col)
    return _map_runs(
        items,
        _identity,
        lambda start, length: F.struct(items[start].alias("value"), length.alias("n")),
    )


def zip_shortest(
    keys: ColumnOrName,
    values: ColumnOrName,
    combine: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Zip two arrays into an array of ``(key, value)`` structs, truncating to the shorter one.

    If ``combine`` is given, each element is ``combine(key, value)`` instead, and no structs are built.
    """
    length = F.greatest(F.least(F.size(keys), F.size(values)), F.lit(0))
    keys = F.slice(keys, 1, length)
    values = F.slice(values, 1, length)
    return (
        F.zip_with(keys, values, combine)
        if combine
        else F.arrays_zip(keys.alias("key"), values.alias("value"))
    )


def zip_explode(keys: ColumnOrName, values: ColumnOrName) -> Column:
    """Explode the result of :func:`zip_shortest` into one row per pair."""
    return F.inline(zip_shortest(keys, values))


def row_to_map(*col_names: str) -> Column:
    """Build a map from each column name to its value cast to string."""
    return F.create_map(
        *[
            expr
            for name in col_names
            for expr in (F.lit(name), F.col(name).cast("string"))
        ]
    )
