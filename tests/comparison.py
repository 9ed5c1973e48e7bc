"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import contextlib
import io
import math
import threading
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.sources.tables import SCHEMAS

_STDOUT_LOCK = threading.Lock()


def run_sql(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _leaves(value: object) -> list:
    return (
        [leaf for item in value for leaf in _leaves(item)]
        if isinstance(value, list | tuple)
        else [value]
    )


def _sort_key(row: tuple) -> tuple:
    values = _leaves(row)
    exact_key = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_key, [
        float(f"{value:.9g}")
        for value in values
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right, tolerance), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, tables_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(tables_dir, query)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with _STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Return the sorted lines of the text part files in a Spark output directory."""
    files = Path(str(output_dir).removeprefix("file:")).glob("part-*")
    return sorted(line for file in files for line in file.read_text().split("\n")[:-1])
