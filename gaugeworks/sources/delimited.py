"""Parse lines of delimited text into typed columns."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.arrays import bind
from gaugeworks.functions.text import split_on_whitespace
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.sources.files import Paths, Schema, as_struct, read_text

# One RFC 4180 field and its trailing comma. Possessive quantifiers avoid a stack overflow on long lines.
_CSV_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'


def _raw_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null unless it is exactly one RFC 4180 record."""

    def unquote_if_valid(parts: Column) -> Column:
        return F.when(
            F.octet_length(F.concat_ws(",", parts)) == F.octet_length(line),
            F.transform(parts, _unquote),
        )

    return bind(_raw_csv_fields(F.col(line)), unquote_if_valid)


def extract_fields(
    df: DataFrame, n_fields: int, fields: Mapping[str, int], separator: str | None = ","
) -> DataFrame:
    """Extract the named fields of each ``line`` as string columns and add a ``well_formed`` flag.

    A well-formed line has exactly ``n_fields`` fields; any other line yields nulls. A comma
    separator follows RFC 4180 quoting rules, which Spark's lenient CSV parser does not enforce.
    ``None`` splits on runs of whitespace. Values are unquoted but never trimmed.
    """
    line, parts = F.col("line"), F.col("_parts")
    well_formed = F.size(parts).eqNullSafe(n_fields)
    values = {name: F.get(parts, index) for name, index in fields.items()}
    if separator == ",":
        split_expr = _raw_csv_fields(line)
        well_formed &= F.octet_length(F.concat_ws(",", parts)) == F.octet_length(line)
        values = {name: _unquote(value) for name, value in values.items()}
    else:
        split_expr = (
            split_on_whitespace(line)
            if separator is None
            else F.split(line, re.escape(separator))
        )
    flagged_df = evaluate_once(df, "_parts", split_expr).withColumn(
        "well_formed", well_formed
    )
    field_cols = {
        name: F.when(F.col("well_formed"), value) for name, value in values.items()
    }
    return flagged_df.withColumns(field_cols).drop("_parts")


def parse_delimited(
    df: DataFrame,
    schema: Schema,
    separator: str | None = ",",
    header: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Replace ``line`` with the typed columns of ``schema``; empty fields become null.

    All lines equal to ``header`` are dropped. A wrong field count or a value that cannot be cast
    fails the job, or yields nulls if ``strict`` is False.
    """
    fields = as_struct(schema).fields
    records_df = df if header is None else df.filter(F.col("line") != header)
    split_df = extract_fields(
        records_df, len(fields), {f"_text{i}": i for i in range(len(fields))}, separator
    )
    is_valid, typed_cols = F.col("well_formed"), []
    for index, field in enumerate(fields):
        raw_value = F.nullif(f"_text{index}", F.lit(""))
        is_valid &= raw_value.isNull() | raw_value.try_cast(field.dataType).isNotNull()
        typed_cols.append(raw_value.try_cast(field.dataType).alias(field.name))
    if strict:
        error_message = F.format_string(
            f"not a record of {len(fields)} readable fields: %s", "line"
        )
        split_df = split_df.filter(F.assert_true(is_valid, error_message).isNull())
    return split_df.select(
        *[name for name in df.columns if name != "line"], *typed_cols
    )


def read_edge_list(
    spark: SparkSession, paths: Paths, canonical: bool = False
) -> DataFrame:
    """Read ``source target`` lines as ``(src, dst)`` edges, skipping blank lines and ``#`` comments.

    Extra fields are ignored, and a line that does not start with two IDs fails the job.
    ``canonical`` orients every edge from the lower ID to the higher.
    """
    lines_df = read_text(spark, paths).filter(~F.col("line").rlike(r"\A\s*(#|\z)"))
    endpoints_df = lines_df.select(
        F.concat_ws(" ", F.slice(split_on_whitespace("line"), 1, 2)).alias("line")
    )
    edges_df = parse_delimited(endpoints_df, "src bigint, dst bigint", separator=None)
    if canonical:
        return edges_df.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
    return edges_df


def read_ratings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read ratings from ``user::movie::rating::time`` lines, where the time is in epoch seconds."""
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
    ratings_df = parse_delimited(read_text(spark, paths), schema, separator="::")
    return ratings_df.withColumn("rated_at", F.timestamp_seconds("rated_at"))
