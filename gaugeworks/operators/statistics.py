"""Summary statistics, correlations and hypothesis tests over DataFrames."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.functions.distributions import chi_square_sf, kolmogorov_sf
from gaugeworks.functions.numbers import is_finite
from gaugeworks.operators.aggregates import count_by
from gaugeworks.operators.matrix import (
    compute_moments,
    upper_triangle_to_df,
    normalize_gram_matrix,
)
from gaugeworks.operators.ordering import with_running_sums
from gaugeworks.plans.skew import broadcast_if_small, allow_skew_split
from gaugeworks.plans.workspace import freeze


def vector_summary(df: DataFrame, vector: ColumnOrName) -> DataFrame:
    """Compute the count, mean, sample variance (0 for one row), non-zero count, min and max per ``slot``."""
    values = df.select(F.posexplode(vector).alias("slot", "value"))
    return values.groupBy("slot").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
        F.count_if(F.col("value") != 0).alias("n_nonzero"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )


def correlation_matrix(df: DataFrame, vector: ColumnOrName, width: int) -> DataFrame:
    """Compute the Pearson ``correlation`` for every ``slot_a < slot_b``; null where a slot is constant."""
    return upper_triangle_to_df(
        df.sparkSession,
        correlation=normalize_gram_matrix(compute_moments(df, vector, width).scatter),
    )


def correlation(
    df: DataFrame, series_col: str, vector_col: str, width: int
) -> DataFrame:
    """Compute :func:`correlation_matrix` with an extra column, such as a label, as slot -1."""
    pairs = correlation_matrix(df, F.concat(F.array(series_col), vector_col), width + 1)
    return pairs.withColumns({name: F.col(name) - 1 for name in ("slot_a", "slot_b")})


def _with_p_value(results: DataFrame) -> DataFrame:
    with_defaults = results.withColumns(
        {
            "n": F.coalesce("n", F.lit(0)),
            "statistic": F.when(F.col("dof") > 0, F.col("statistic")).otherwise(0.0),
            "dof": F.col("dof").cast("int"),
        }
    )
    return with_defaults.withColumn("p_value", chi_square_sf("statistic", "dof"))


def _degrees_of_freedom(count: Column) -> Column:
    return F.greatest(count - 1, F.lit(0))


def chi_square_fit(df: DataFrame, column: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test for uniformity on a column's non-null values, returning one row."""
    counts = count_by(df.dropna(subset=[column]), column, name="observed")
    statistic = F.var_pop("observed") * F.count("*") / F.avg("observed")
    return _with_p_value(
        counts.agg(
            F.sum("observed").alias("n"),
            statistic.alias("statistic"),
            _degrees_of_freedom(F.count("*")).alias("dof"),
        )
    )


def chi_square_independence(
    df: DataFrame, group_col: str, col_a: str, col_b: str
) -> DataFrame:
    """Run Pearson's chi-square independence test on two columns per value of ``group_col``, skipping nulls.

    Only non-empty cells of the contingency table are built. Each empty cell adds its expected count
    to the statistic; these sum to the total minus the expected counts of the non-empty cells.
    """
    joined = cells = freeze(
        count_by(
            df.dropna(subset=[col_a, col_b]), group_col, col_a, col_b, name="observed"
        )
    )
    for name, keys in {
        "row_total": [group_col, col_a],
        "column_total": [group_col, col_b],
        "total": [group_col],
    }.items():
        joined = joined.join(
            allow_skew_split(cells.groupBy(*keys).agg(F.sum("observed").alias(name))),
            keys,
        )
    margin_product = F.col("row_total").cast("decimal(18,0)") * F.col(
        "column_total"
    ).cast("decimal(18,0)")
    expected = margin_product.cast("double") / F.col("total")
    n = F.sum("observed")
    empty_cells_expected = (
        n.cast("decimal(18,0)") * n.cast("decimal(18,0)") - F.sum(margin_product)
    ).cast("double") / n
    statistic = (
        F.sum(F.pow(F.col("observed") - expected, 2) / expected) + empty_cells_expected
    )
    n_rows, n_columns = (
        F.round(F.sum(F.col("observed") / F.col(total)))
        for total in ("row_total", "column_total")
    )
    return _with_p_value(
        joined.groupBy(group_col).agg(
            n.alias("n"),
            statistic.alias("statistic"),
            (_degrees_of_freedom(n_rows) * _degrees_of_freedom(n_columns)).alias("dof"),
        )
    )


def ks_test(
    df: DataFrame,
    series_col: str,
    value_col: str,
    cdfs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Run a two-sided Kolmogorov-Smirnov test of each series against each named CDF.

    Each CDF maps a column of values to a column of probabilities. The statistic is exact; the
    p-value comes from the asymptotic distribution.
    """
    counts = count_by(
        df.filter(is_finite(value_col)), series_col, value_col, name="jump"
    )
    cumulative_counts = with_running_sums(
        counts, [series_col, value_col], reached="jump"
    )
    series_stats = cumulative_counts.groupBy(series_col).agg(
        F.sum("jump").alias("n"), F.min(F.col("reached") - F.col("jump")).alias("start")
    )
    expected = [
        F.struct(F.lit(name).alias("distribution"), cdf(F.col(value_col)).alias("p"))
        for name, cdf in cdfs.items()
    ]
    with_expected = cumulative_counts.join(
        broadcast_if_small(series_stats), series_col
    ).select("*", F.inline(F.array(*expected)))
    ecdf_after = (F.col("reached") - F.col("start")) / F.col("n")
    ecdf_before = (F.col("reached") - F.col("jump") - F.col("start")) / F.col("n")
    results = with_expected.groupBy(series_col, "distribution", "n").agg(
        F.max(F.greatest(ecdf_after - F.col("p"), F.col("p") - ecdf_before)).alias(
            "statistic"
        )
    )
    return results.withColumn(
        "p_value", kolmogorov_sf(F.sqrt("n") * F.col("statistic"))
    )


def kernel_density(
    df: DataFrame, column: str, points: Sequence[float], bandwidth: float = 3.0
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of the finite values at each point ``x`` in a single pass."""

    def estimate_density(x: float) -> Column:
        z = (F.col(column) - x) / bandwidth
        density = F.avg(F.exp(-0.5 * z * z)) / (bandwidth * math.sqrt(math.tau))
        return F.struct(F.lit(x).alias("x"), density.alias("density"))

    return (
        df.filter(is_finite(column))
        .agg(F.array(*map(estimate_density, points)).alias("curve"))
        .select(F.inline("curve"))
    )
