"""Schema inference and column profiling for CSV exports that have a header but no schema.

Spark's built-in inference treats ``1e3``, ``NaN`` and padded digits as numeric. Here a column is
``whole`` if all its values are plain 64-bit integers, ``decimal`` if all are plain decimals,
and ``text`` otherwise or if it has no values. Inference scans every record, without sampling.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import parse_plain_decimal
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.sources.delimited import csv_fields
from gaugeworks.sources.files import Paths, from_rows, read_csv

COLUMN_PROFILE_SCHEMA = """
    position int, column_name string, column_type string, n_values bigint, n_null bigint,
    min_value double, max_value double, mean_value double"""

_SQL_TYPES = {"whole": "bigint", "decimal": "double", "text": "string"}


def split_header_and_records(lines_df: DataFrame) -> tuple[str, DataFrame] | None:
    """Split ``(line_id, line)`` rows into a header and records, or return None if no line is valid CSV.

    The header is the first valid line. Repeated headers, empty or malformed lines, and lines with
    a different field count are dropped.
    """
    with_width_df = evaluate_once(
        lines_df.filter(F.col("line") != ""), "width", F.array_size(csv_fields("line"))
    )
    header = with_width_df.dropna(subset=["width"]).orderBy("line_id").first()
    if header is None:
        return None
    return header.line, with_width_df.filter(
        (F.col("width") == header.width) & (F.col("line") != header.line)
    ).drop("width")


@dataclass(frozen=True)
class CsvExport:
    """A loaded CSV export: the data in ``table`` and the column profiles in ``columns``."""

    table: DataFrame
    columns: DataFrame


def _profile_columns(raw_df: DataFrame, column_names: list[str]) -> list[tuple]:
    """Profile all columns in a single pass, returning one ``COLUMN_PROFILE_SCHEMA`` row per column."""
    value = F.col("value")
    number = parse_plain_decimal("value")
    integer = F.when(
        ~value.contains(".") & number.isNotNull(), value.try_cast("bigint")
    )
    grouped = raw_df.select(
        F.posexplode(F.array("*")).alias("position", "value")
    ).groupBy("position")
    counts = [F.count("*"), F.count(value), F.count(number), F.count(integer)]
    stats = {
        row[0]: row[1:]
        for row in grouped.agg(
            *counts, F.min(number), F.max(number), F.avg(number)
        ).collect()
    }
    profiles = []
    for position, name in enumerate(column_names):
        n_records, n_values, n_numbers, n_integers, *min_max_mean = stats.get(
            position, (0, 0, 0, 0)
        )
        col_type = (
            "text"
            if not 0 < n_values == n_numbers
            else "whole" if n_integers == n_values else "decimal"
        )
        numeric_stats = [None] * 3 if col_type == "text" else min_max_mean
        profiles.append(
            (position, name, col_type, n_values, n_records - n_values, *numeric_stats)
        )
    return profiles


def load_export(spark: SparkSession, paths: Paths, as_text: bool = False) -> CsvExport:
    """Load CSV files that share a header, casting columns to their inferred types unless ``as_text`` is set.

    Empty values become null. In the table, empty or duplicate column names are disambiguated by
    position; the column profiles keep the original names.
    """
    raw_df = read_csv(spark, paths, infer=False, multi_line=True)
    header = read_csv(spark, paths, header=False, infer=False, multi_line=True).first()
    profiles = _profile_columns(raw_df, [name or "" for name in header])
    positional_df = raw_df.toDF(*map(str, range(len(profiles))))
    typed_df = positional_df.select(
        [F.col(str(i)).cast(_SQL_TYPES[col_type]) for i, _, col_type, *_ in profiles]
    )
    return CsvExport(
        raw_df if as_text else typed_df.toDF(*raw_df.columns),
        from_rows(spark, profiles, COLUMN_PROFILE_SCHEMA),
    )
