"""Parse labeled vectors from text in the sparse LIBSVM format or one of four dense layouts."""

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugeworks.functions.numbers import PLAIN_DECIMAL_PATTERN, is_finite
from gaugeworks.functions.vectors import is_valid_vector
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import Paths, read_numbered_lines, read_text

_LIBSVM_LINE = (
    rf"\A *+{PLAIN_DECIMAL_PATTERN}(?: ++[0-9]++:{PLAIN_DECIMAL_PATTERN})*+ *+\z"
)

# Maps each dense layout to a regex that captures the label and values, and to the value separator.
DENSE_LAYOUTS = {
    "unlabelled": (r"\A()\s*(.*\S)\s*\z", r"\s+"),
    "spaces": (r"\A\s*(\S+)\s+(.*\S)\s*\z", r"\s+"),
    "comma": (r"\A([^,]+),\s*(.*\S)\s*\z", r"\s+"),
    "brackets": (r"\A\s*\(([^,]+),\s*\[(.+)\]\)\s*\z", ","),
}


def parse_libsvm(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace ``label index:value ...`` lines with ``label``, ``slots``, ``values`` and ``valid`` columns.

    Indices must be 1-based, strictly increasing 32-bit integers; ``slots`` holds them 0-based. Invalid
    lines are flagged and their parsed columns are null, so one bad line cannot fail a large load.
    """
    line = F.when(F.col(column).rlike(_LIBSVM_LINE), F.col(column))
    lines_df = evaluate_once(df, "_line", line).drop(column)
    indices = F.regexp_extract_all("_line", F.lit(" ([0-9]+):"), 1).try_cast(
        "array<int>"
    )
    indices_df = evaluate_once(lines_df, "_indices", indices)
    increasing = F.filter(
        "_indices",
        lambda index, i: index > F.coalesce(F.get("_indices", i - 1), F.lit(0)),
    )
    valid = F.col("valid")
    return evaluate_once(
        indices_df,
        "valid",
        F.col("_line").isNotNull() & (F.size(increasing) == F.size("_indices")),
    ).select(
        *[name for name in df.columns if name != column],
        F.when(
            valid, F.substring_index(F.ltrim("_line"), " ", 1).try_cast("double")
        ).alias("label"),
        F.when(valid, F.transform("_indices", lambda index: index - 1)).alias("slots"),
        F.when(
            valid,
            F.regexp_extract_all("_line", F.lit(":([^ ]+)"), 1).try_cast(
                "array<double>"
            ),
        ).alias("values"),
        valid,
    )


def read_libsvm(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read LIBSVM files and parse them with :func:`parse_libsvm`."""
    return parse_libsvm(read_text(spark, paths))


def highest_index() -> Column:
    """Return an aggregate expression for the vector dimension of parsed LIBSVM rows, 0 if they have no entries."""
    return F.coalesce(F.max(F.array_max("slots")) + 1, F.lit(0))


def write_sparse_vectors(df: DataFrame, n_features: int, path: str) -> DataFrame:
    """Write ``slots`` and ``values`` to Parquet and read them back as sparse ``features`` vectors.

    No built-in function creates a sparse vector, but Parquet stores one as a plain struct. Writing
    that struct and reading it back as ``VectorUDT`` avoids a Python call per row.
    """
    vector_struct = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(n_features).alias("size"),
        F.col("slots").alias("indices"),
        "values",
    )
    other_fields = [
        field for field in df.schema if field.name not in ("slots", "values")
    ]
    df.select(
        *[field.name for field in other_fields], vector_struct.alias("features")
    ).write.parquet(path)
    return df.sparkSession.read.schema(
        StructType([*other_fields, StructField("features", VectorUDT())])
    ).parquet(path)


def parse_labeled_vectors(lines_df: DataFrame, layout: str) -> DataFrame:
    """Replace each dense ``line`` with ``label`` and ``features`` columns; unparseable parts become null.

    The layouts are ``spaces`` (``y x0 x1``), ``comma`` (``y,x0 x1``), ``brackets`` (``(y,[x0,x1])``)
    and ``unlabelled`` (``x0 x1``).
    """
    if layout not in DENSE_LAYOUTS:
        raise ValueError(
            f"layout must be one of {sorted(DENSE_LAYOUTS)}, not {layout!r}"
        )
    pattern, separator = DENSE_LAYOUTS[layout]
    label, values = (
        F.nullif(F.regexp_extract("line", pattern, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_cols = {
        "label": label.try_cast("double"),
        "features": F.split(values, separator).try_cast("array<double>"),
    }
    return lines_df.withColumns(parsed_cols).drop("line")


def is_readable(layout: str, n_features: int) -> Column:
    """Check that a :func:`parse_labeled_vectors` row has ``n_features`` finite values and a finite label if needed."""
    return is_valid_vector("features", n_features) & (
        is_finite("label") | F.lit(layout == "unlabelled")
    )


@dataclass(frozen=True)
class VectorDataset:
    """A dataset of ``id``, ``label`` and ``features`` (sparse vectors or arrays of length ``width``)."""

    rows: DataFrame
    width: int

    def dense(self) -> DataFrame:
        """Return the rows with ``features`` as dense arrays."""
        if isinstance(self.rows.schema["features"].dataType, VectorUDT):
            return self.rows.withColumn("features", vector_to_array(F.col("features")))
        return self.rows


def read_vectors(
    spark: SparkSession, paths: Paths, layout: str, n_features: int | None = None
) -> VectorDataset:
    """Read vectors in ``libsvm`` or a dense layout, dropping invalid lines and logging their count.

    ``n_features`` defaults to the highest sparse index or the most common dense vector length.
    """
    lines_df = read_numbered_lines(spark, paths)
    if layout == "libsvm":
        parsed_df = freeze(parse_libsvm(lines_df))
        n_features = n_features or parsed_df.agg(highest_index()).first()[0]
        is_valid = F.col("valid") & F.forall("slots", lambda index: index < n_features)
        valid_df = write_sparse_vectors(
            parsed_df.filter(is_valid).drop("valid"),
            n_features,
            scratch_path(spark, "vectors"),
        )
    else:
        parsed_df = freeze(parse_labeled_vectors(lines_df, layout))
        n_features = (
            n_features
            or parsed_df.agg(
                F.mode(F.array_size("features"), deterministic=True)
            ).first()[0]
            or 0
        )
        is_valid = is_readable(layout, n_features)
        valid_df = parsed_df.filter(is_valid)
    n_valid, n_lines = parsed_df.agg(F.count_if(is_valid), F.count("*")).first()
    log_metrics(
        "vector_lines", n_usable=n_valid, n_unusable=n_lines - n_valid, width=n_features
    )
    return VectorDataset(valid_df, n_features)
