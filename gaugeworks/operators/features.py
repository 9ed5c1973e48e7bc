"""Feature transforms that must first be fitted to the data.

Stateless row-wise transforms are in :mod:`gaugeworks.functions.vectors`.
"""

import math
import re
from collections.abc import Sequence

from pyspark.ml.feature import RFormula, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeworks.functions import ColumnOrName, as_column
from gaugeworks.functions.numbers import double_array
from gaugeworks.operators.aggregates import count_by
from gaugeworks.operators.ordering import top_k, with_row_number
from gaugeworks.operators.statistics import chi_square_independence, vector_summary
from gaugeworks.plans.skew import broadcast_if_small


def binarize(column: ColumnOrName, threshold: float = 0.5) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0."""
    return (as_column(column) > threshold).cast("int")


def bucketize(column: ColumnOrName, splits: Sequence[float]) -> Column:
    """Return the bucket index: the number of distinct splits less than or equal to the value."""
    return sum(
        ((as_column(column) >= split).cast("int") for split in sorted(set(splits))),
        F.lit(0),
    )


def compute_quantile_splits(
    df: DataFrame, column: str, buckets: int = 3, relative_error: float = 0.0005
) -> list[float]:
    """Compute equal-frequency splits for :func:`bucketize` using a mergeable quantile sketch."""
    return df.approxQuantile(
        column, [i / buckets for i in range(1, buckets)], relative_error
    )


def index_strings(df: DataFrame, column: str, index_column: str) -> DataFrame:
    """Build a lookup table that indexes non-null values from 0 by descending frequency, then by value.

    Join it on ``column`` to index rows, or on ``index_column`` to restore the strings. It is
    broadcast only if it is small, so high-cardinality columns are supported.
    """
    ranked = with_row_number(
        count_by(df.dropna(subset=[column]), column), [F.desc("n"), column]
    )
    return broadcast_if_small(
        ranked.select(column, (F.col("position") - 1).cast("int").alias(index_column))
    )


def index_to_string(df: DataFrame, labels: DataFrame, output_column: str) -> DataFrame:
    """Look up each row's index in a table from :func:`index_strings` and add its label as ``output_column``."""
    label_column, index_column = labels.columns
    return df.join(
        labels.withColumnRenamed(label_column, output_column), index_column, "left"
    )


def one_hot(index: ColumnOrName, n_categories: int, drop_last: bool = True) -> Column:
    """One-hot encode a category index. Dropping the last category avoids collinearity with an intercept."""
    zeros = F.array_repeat(F.lit(0), n_categories - drop_last)
    return F.transform(zeros, lambda _, i: (i == as_column(index)).cast("int"))


def formula_columns(df: DataFrame, formula: str) -> list[str]:
    """Return the columns referenced by a formula, where a dot means all columns."""
    tokens = set(re.findall(r"[\w.]+", formula))
    return [name for name in df.columns if name in tokens or "." in tokens]


def r_formula(df: DataFrame, formula: str, features: str, label: str) -> DataFrame:
    """Add feature and label columns from a formula such as ``y ~ a + b + a:b``, one-hot encoding string columns.

    Spark's encoder rejects empty strings and constant columns, so strings get a temporary
    order-preserving prefix and constant string columns are removed from the formula.
    """
    string_columns = [
        name
        for name, dtype in df.select(*formula_columns(df, formula)).dtypes
        if dtype == "string"
    ]
    prefixed = df.withColumns(
        {name: F.concat(F.lit("="), name) for name in string_columns}
    )
    if string_columns:
        has_multiple_values = df.agg(
            *[(F.min(name) < F.max(name)).alias(name) for name in string_columns]
        ).first()
        formula += "".join(
            f" - {name}" for name in string_columns if not has_multiple_values[name]
        )
    encoded = (
        RFormula(formula=formula, featuresCol=features, labelCol=label)
        .fit(prefixed)
        .transform(prefixed)
    )
    restored_columns = {name: F.substr(name, F.lit(2)) for name in string_columns}
    return encoded.withColumns(
        {**restored_columns, features: vector_to_array(F.col(features))}
    )


def assemble_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate numeric and vector columns into a single feature vector."""
    parts = [
        (
            F.col(name)
            if isinstance(df.schema[name].dataType, ArrayType)
            else F.array(name)
        )
        for name in columns
    ]
    return F.concat(*[part.cast("array<double>") for part in parts])


def index_vector(
    df: DataFrame, vector: str, max_categories: int = 10
) -> tuple[DataFrame, dict[int, dict[float, int]]]:
    """Encode low-cardinality features as category indices, with zero first and other values ascending.

    Returns the indexed DataFrame and a value-to-index map for each categorical feature.
    """
    if df.isEmpty():
        return df, {}
    # Adding zero turns -0.0 into 0.0, which the indexer would otherwise count as two values.
    vectors = df.withColumn(
        "_vector", array_to_vector(F.transform(vector, lambda value: value + 0.0))
    )
    model = VectorIndexer(
        inputCol="_vector", outputCol="_indexed", maxCategories=max_categories
    ).fit(vectors)
    indexed = model.transform(vectors).withColumn(
        vector, vector_to_array(F.col("_indexed"))
    )
    return indexed.drop("_vector", "_indexed"), dict(sorted(model.categoryMaps.items()))


def compute_feature_statistics(df: DataFrame, vector: str) -> list[Row]:
    """Compute the per-feature statistics used by the scalers in a single pass."""
    return sorted(vector_summary(df, vector).collect())


def _rescale(
    vector: str, offsets: Sequence[float], scales: Sequence[float], flat: float = 0.0
) -> Column:
    """Compute ``(x - offset) / scale`` per feature, or ``flat`` where the scale is zero."""
    offset = double_array(offsets)
    scale = double_array(scales)
    return F.transform(
        vector,
        lambda x, i: F.when(scale[i] > 0, (x - offset[i]) / scale[i]).otherwise(flat),
    )


def standard_scale(
    vector: str, statistics: Sequence[Row], centre: bool = False
) -> Column:
    """Divide each feature by its sample standard deviation, first subtracting its mean if ``centre`` is set."""
    offsets = [feature.mean if centre else 0.0 for feature in statistics]
    return _rescale(
        vector, offsets, [math.sqrt(feature.variance) for feature in statistics]
    )


def min_max_scale(vector: str, statistics: Sequence[Row]) -> Column:
    """Rescale each feature to [0, 1]. Constant features map to 0.5."""
    ranges = [feature.maximum - feature.minimum for feature in statistics]
    return _rescale(
        vector, [feature.minimum for feature in statistics], ranges, flat=0.5
    )


def max_abs_scale(vector: str, statistics: Sequence[Row]) -> Column:
    """Divide each feature by its maximum absolute value, preserving sparsity."""
    return _rescale(
        vector,
        [0.0] * len(statistics),
        [max(feature.maximum, -feature.minimum) for feature in statistics],
    )


def chi_square_select(
    df: DataFrame,
    vector: str,
    n_features: int,
    label: str,
    n_selected: int,
    bin_width: float = 1.0,
) -> DataFrame:
    """Rank binned features by chi-square statistic against the label and flag the top ``n_selected`` as ``selected``."""
    values = df.select(label, F.posexplode(vector).alias("slot", "value"))
    tests = chi_square_independence(
        values.withColumn("bin", F.floor(F.col("value") / bin_width)),
        "slot",
        "bin",
        label,
    )
    ranked = top_k(
        tests.select("slot", "statistic", "dof"),
        [F.round("statistic", 9).desc(), "slot"],
        n_features,
    )
    return ranked.withColumn("selected", F.col("position") <= n_selected)
