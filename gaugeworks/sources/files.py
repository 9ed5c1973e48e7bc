"""File I/O for text, CSV, JSON, XML and Parquet. Writers never overwrite existing data."""

import itertools
from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from gaugeworks.functions.json_text import STRICT_JSON_OPTIONS, parse_json_object
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.reporting import log_metrics

Paths = str | Sequence[str]
Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from local tuples via Arrow, so reading it does not start a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files into a ``line`` column, accepting LF, CR and CRLF line endings."""
    return spark.read.text(_as_path_list(paths)).withColumnRenamed("value", "line")


def read_numbered_lines(
    spark: SparkSession, paths: Paths, id_col: str = "id"
) -> DataFrame:
    """Like :func:`read_text`, but add a unique ID per line that is stable across task retries."""
    return read_text(spark, paths).select(
        F.monotonically_increasing_id().alias(id_col), "line"
    )


def read_whole_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per file, with its ``file_name``, a ``file_id`` hashed from that name, and its ``content``."""
    path = F.col("_metadata.file_path")
    files_df = spark.read.text(_as_path_list(paths), wholetext=True)
    return files_df.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        F.col("value").alias("content"),
    )


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: Schema | None = None,
    header: bool = True,
    infer: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read RFC 4180 CSV files, failing the job on any record that does not match the schema.

    Without a schema, types are inferred in an extra pass, or left as strings if ``infer`` is False.
    With ``multi_line``, quoted values may contain line breaks, and each file is read by a single task.
    """
    reader = spark.read.options(
        header=header,
        escape='"',
        mode="FAILFAST",
        inferSchema=infer,
        multiLine=multi_line,
    )
    return reader.csv(_as_path_list(paths), schema=schema)


def infer_json_schema(spark: SparkSession, paths: Paths) -> StructType:
    """Infer the nested schema of JSON Lines files from a full scan, treating keys as case-sensitive."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    return (
        session.read.options(**STRICT_JSON_OPTIONS, mode="DROPMALFORMED")
        .json(_as_path_list(paths))
        .schema
    )


def with_distinct_names(data_type: DataType) -> DataType:
    """Resolve case-insensitive field name collisions for SQL and Parquet: if ``k`` exists, ``K`` becomes ``K_``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_distinct_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = {}
    for name in sorted(data_type.names, reverse=True):
        used_names = {other.lower() for other in renamed.values()}
        renamed[name] = next(
            name + "_" * n
            for n in itertools.count()
            if (name + "_" * n).lower() not in used_names
        )
    return StructType(
        [
            StructField(renamed[field.name], with_distinct_names(field.dataType))
            for field in data_type
        ]
    )


def read_json(
    spark: SparkSession, paths: Paths, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the schema if omitted. A non-blank line that is not a single object yields nulls."""
    struct = infer_json_schema(spark, paths) if schema is None else as_struct(schema)
    lines_df = read_text(spark, paths).where(F.col("line").rlike(r"\S"))
    record = parse_json_object("line", struct).cast(with_distinct_names(struct))
    return evaluate_once(lines_df, "record", record).select("record.*")


def _wrap_repeated_fields(data_type: DataType, repeated: Collection[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_wrap_repeated_fields(data_type.elementType, repeated))
    if not isinstance(data_type, StructType):
        return data_type

    def wrap_field(field: StructField) -> StructField:
        field_type = _wrap_repeated_fields(field.dataType, repeated)
        needs_array = field.name in repeated and not isinstance(field_type, ArrayType)
        return StructField(
            field.name, ArrayType(field_type) if needs_array else field_type
        )

    return StructType([wrap_field(field) for field in data_type])


def read_xml(
    spark: SparkSession,
    paths: Paths,
    row_tag: str,
    schema: Schema | None = None,
    repeated: Collection[str] = (),
) -> DataFrame:
    """Read one row per ``row_tag`` element, with attributes in ``_name`` fields and untrimmed text in ``_VALUE``.

    Without a schema, an all-string schema is inferred in an extra pass and logged. A child element
    that never repeats is inferred as a single value, unless its tag is listed in ``repeated``.
    Spark's reader treats whitespace-only text as missing.
    """
    raw_text_options = {
        "ignoreSurroundingSpaces": False,
        "ignoreNamespace": True,
        "inferSchema": False,
    }
    reader = spark.read.format("xml").options(rowTag=row_tag, **raw_text_options)
    if schema is None:
        schema = _wrap_repeated_fields(
            reader.load(_as_path_list(paths)).schema, repeated
        )
        log_metrics("xml_schema", row_tag=row_tag, schema=schema.simpleString())
    return reader.schema(schema).load(_as_path_list(paths))


def read_merged_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned Parquet directory, merging the schemas of all partitions.

    Directory names such as ``key=1`` become partition columns; columns missing from a partition are null.
    """
    return spark.read.option("mergeSchema", True).parquet(path)


def write_parquet(df: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read back the full dataset at ``path``."""
    df.write.mode("append" if append else "errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(
    df: DataFrame, path: str, line: Column, single_file: bool = False
) -> None:
    """Write one ``line`` per row.

    ``single_file`` shuffles the formatted lines into one partition, so use it only for small results.
    """
    lines_df = df.select(line.cast("string"))
    (lines_df.repartition(1) if single_file else lines_df).write.text(path)
