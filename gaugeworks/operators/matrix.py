"""Tall matrices, held as one ``array<double>`` per row: similarities, PCA and SVD.

The rows never leave their partitions. Each task multiplies its Arrow batches with NumPy, Spark adds
up the per-task results, and only a matrix of ``width`` by ``width`` numbers is collected. Every
row must be complete in the sense of :func:`~gaugeworks.functions.vectors.is_complete`.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.functions.draws import Seed, uniform
from gaugeworks.functions.numbers import double_array
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.sources.files import from_rows

# A square matrix of this width takes 128 MiB in each task, and again on the driver when collected.
MAX_WIDTH = 4096


def sum_over_rows(
    df: DataFrame,
    vector_col: ColumnOrName,
    aggregate_block: Callable[[np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Apply ``aggregate_block`` to each block of matrix rows and sum the results."""
    if width > MAX_WIDTH:
        raise ValueError(
            f"rows of {width} numbers are too wide to summarise densely; select or hash down to {MAX_WIDTH}"
        )
    zero_value = np.asarray(aggregate_block(np.zeros((0, width))), dtype=float)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.column(0).flatten().to_numpy().reshape(-1, width) for batch in batches
        )
        partial_sum = sum(map(aggregate_block, blocks), zero_value)
        yield pa.record_batch(
            {"cell": np.arange(zero_value.size), "value": partial_sum.ravel()}
        )

    vectors = df.select(vector_col).toDF("vector")
    cell_sums = (
        vectors.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros(zero_value.size)
    collected_sums = cell_sums.toArrow()
    totals[collected_sums[0].to_numpy()] = collected_sums[1].to_numpy()
    return totals.reshape(zero_value.shape)


def gram(df: DataFrame, vector_col: ColumnOrName, width: int) -> np.ndarray:
    """Compute the Gram matrix: the dot products of all pairs of columns."""
    return sum_over_rows(df, vector_col, lambda block: block.T @ block, width)


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and scatter matrix (the dot products of the centered columns)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray


def compute_moments(df: DataFrame, vector_col: ColumnOrName, width: int) -> Moments:
    """Compute the first and second moments in a single pass.

    The first row is subtracted from every row, so large offsets cause no precision loss and a
    constant column has a scatter of exactly zero.
    """
    first_row = df.select(vector_col).first()
    if first_row is None:
        return Moments(0, np.zeros(width), np.zeros((width, width)))
    origin = np.array(first_row[0])

    def compute_shifted_gram(block: np.ndarray) -> np.ndarray:
        shifted = np.column_stack([block - origin, np.ones(len(block))])
        return shifted.T @ shifted

    sums = sum_over_rows(df, vector_col, compute_shifted_gram, width)
    n = sums[-1, -1]
    shifted_mean = sums[-1, :-1] / sums[-1, -1]
    return Moments(
        int(n),
        origin + shifted_mean,
        sums[:-1, :-1] - n * np.outer(shifted_mean, shifted_mean),
    )


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return the element-wise reciprocal, or 0 where a value is not positive."""
    return np.divide(1, values, out=np.zeros(len(values)), where=values > 0)


def normalize_gram_matrix(gram_matrix: np.ndarray) -> np.ndarray:
    """Divide each dot product by both column norms, returning NaN where either norm is zero."""
    norms = np.sqrt(np.maximum(np.diag(gram_matrix), 0))
    norm_products = np.outer(norms, norms)
    return np.divide(
        gram_matrix,
        norm_products,
        out=np.full(gram_matrix.shape, np.nan),
        where=norm_products > 0,
    )


def upper_triangle_to_df(spark: SparkSession, **matrices: np.ndarray) -> DataFrame:
    """Return one row per ``slot_a < slot_b`` pair, with a column for each symmetric matrix. NaN becomes null."""
    width = len(next(iter(matrices.values())))
    rows = [
        (
            i,
            j,
            *[
                None if np.isnan(matrix[i, j]) else matrix[i, j]
                for matrix in matrices.values()
            ],
        )
        for i, j in itertools.combinations(range(width), 2)
    ]
    return from_rows(
        spark,
        rows,
        ", ".join(
            ["slot_a int", "slot_b int", *[f"{name} double" for name in matrices]]
        ),
    )


def column_cosine(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Compute the exact ``cosine`` similarity of every pair of columns, or 0 if either is all zeros."""
    return upper_triangle_to_df(
        df.sparkSession,
        cosine=np.nan_to_num(normalize_gram_matrix(gram(df, vector_col, width))),
    )


def column_cosine_sampled(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    width: int,
    threshold: float = 0.1,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the exact ``cosine`` similarity and a sampled ``estimate`` for every pair of columns.

    With columns scaled to unit norm, an entry ``u`` is sampled with probability ``min(1, rate * |u|)``
    and then divided by that probability. The estimate is unbiased, with a standard deviation of about
    ``1 / rate`` (a fifth of ``threshold``) regardless of the row count.
    """
    gram_matrix = gram(df, vector_col, width)
    inv_norms = double_array(safe_reciprocal(np.sqrt(np.diag(gram_matrix))))
    rate = 5 / threshold

    def sample_entry(entry: Column, i: Column) -> Column:
        probability = F.least(F.abs(entry) * inv_norms[i] * rate, F.lit(1.0))
        return F.when(
            uniform(key_col, i, seed=seed) < probability,
            entry * inv_norms[i] / probability,
        ).otherwise(0.0)

    sampled = evaluate_once(df, "_sample", F.transform(vector_col, sample_entry))
    rows_with_nonzero_pairs = sampled.filter(F.size(F.array_remove("_sample", 0.0)) > 1)
    exact = np.nan_to_num(normalize_gram_matrix(gram_matrix))
    estimate = gram(rows_with_nonzero_pairs, "_sample", width)
    mae = float(np.abs(exact - estimate)[np.triu_indices(width, 1)].mean())
    return upper_triangle_to_df(
        df.sparkSession, cosine=exact, estimate=estimate
    ).withColumn("mean_abs_error", F.lit(mae))


def _leading_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues and unit eigenvectors (as rows), each with its largest-magnitude entry positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_vectors = eigenvectors.T[::-1][:k]
    max_abs_entries = top_vectors[
        np.arange(len(top_vectors)), np.abs(top_vectors).argmax(axis=1)
    ]
    return eigenvalues[::-1][:k], top_vectors * np.sign(max_abs_entries)[:, None]


def pca(df: DataFrame, vector_col: str, width: int, k: int) -> np.ndarray:
    """Return the top ``k`` principal components as rows, or an empty array for fewer than two points.

    Apply them with :func:`~gaugeworks.functions.vectors.project`.
    """
    moments = compute_moments(df, vector_col, width)
    return _leading_eigenpairs(moments.scatter, k if moments.n > 1 else 0)[1]


def svd(
    df: DataFrame, vector_col: str, width: int, k: int, cutoff: float = 1e-6
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest singular values and their right singular vectors as rows.

    Values below ``cutoff`` times the largest are dropped. The left singular vectors are not collected;
    compute them by projecting the rows onto ``vectors / values[:, None]``.
    """
    eigenvalues, vectors = _leading_eigenpairs(gram(df, vector_col, width), k)
    values = np.sqrt(np.maximum(eigenvalues, 0))
    meets_cutoff = (values > 0) & (values >= cutoff * values[0])
    return values[meets_cutoff], vectors[meets_cutoff]


def solve_normal_equations(gram_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``gram_matrix @ w = rhs``, tolerating poorly scaled and linearly dependent columns."""
    inv_norms = safe_reciprocal(np.sqrt(np.maximum(np.diag(gram_matrix), 0)))
    return (
        inv_norms
        * np.linalg.lstsq(
            gram_matrix * np.outer(inv_norms, inv_norms), rhs * inv_norms, rcond=None
        )[0]
    )
