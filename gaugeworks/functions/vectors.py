"""Arithmetic on dense vectors held as ``array<double>``. Slots count from 0.

Sums over a narrow vector are spelled out slot by slot, because whole-stage code generation compiles
that form but not lambda functions. Wide vectors use lambda functions, as their code would be too
long for the JVM to optimise. Functions that may spell out slots take the name of a column.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.functions.numbers import double_array, sql_double

MAX_UNROLLED_WIDTH = 16


def _element_exprs(vector: str, width: int) -> list[str]:
    return [f"get(`{vector}`, {index})" for index in range(width)]


def _array_from_exprs(exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(exprs)})")


def is_valid_vector(vector: ColumnOrName, width: int) -> Column:
    """Check that the vector has exactly ``width`` elements, all finite."""
    # array_contains returns null rather than false if the array has a null element and no NaN.
    no_nan_or_null = F.array_contains(vector, math.nan).eqNullSafe(False)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return no_nan_or_null & (F.size(vector) == width) & is_bounded


def dot(vector: str, weights: Sequence[float], intercept: float = 0.0) -> Column:
    """Compute the dot product with constant weights and add an intercept."""
    if len(weights) > MAX_UNROLLED_WIDTH:
        return array_sum(elementwise_product(vector, weights)) + float(intercept)
    terms = [
        f"{expr} * {sql_double(weight)}"
        for expr, weight in zip(_element_exprs(vector, len(weights)), weights)
    ]
    return F.expr(" + ".join([*terms, sql_double(intercept)]))


def project(vector: str, directions: Iterable[Sequence[float]]) -> Column:
    """Project a vector onto constant directions, returning one dot product per direction."""
    return F.array(*[dot(vector, direction) for direction in directions]).cast(
        "array<double>"
    )


def dot_product(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two vector columns."""
    if width > MAX_UNROLLED_WIDTH:
        return array_sum(F.zip_with(left, right, lambda a, b: a * b))
    return F.expr(
        " + ".join(
            f"{a} * {b}"
            for a, b in zip(_element_exprs(left, width), _element_exprs(right, width))
        )
    )


def squared_distance(left: str, right: str, width: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    if width > MAX_UNROLLED_WIDTH:
        return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))
    diffs = [
        f"({a} - {b})"
        for a, b in zip(_element_exprs(left, width), _element_exprs(right, width))
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def sparse_entries(vector: ColumnOrName) -> Column:
    """Return the stored entries of a Spark sparse vector as ``(slot, value)`` structs."""
    vector_struct = F.unwrap_udt(vector)
    return F.arrays_zip(
        vector_struct["indices"].alias("slot"), vector_struct["values"].alias("value")
    )


def elementwise_product(vector: ColumnOrName, weights: Sequence[float]) -> Column:
    """Multiply each element by its corresponding weight."""
    return F.zip_with(
        vector, double_array(weights), lambda value, weight: value * weight
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _norm(vector: ColumnOrName, p: float) -> Column:
    if p == math.inf:
        return F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.pow(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + F.pow(F.abs(value), p)
        ),
        1 / p,
    )


def normalize(vector: ColumnOrName, p: float = 2.0) -> Column:
    """Scale a vector to unit p-norm; ``p`` may be infinite. Zero vectors are unchanged."""
    if p < 1:
        raise ValueError(f"p must be at least 1, not {p}")
    norms = F.array_repeat(_norm(vector, p), F.size(vector))
    return F.zip_with(
        vector,
        norms,
        lambda value, norm: F.when(norm > 0, value / norm).otherwise(value),
    )


def dct(vector: str, width: int, inverse: bool = False) -> Column:
    """Apply the orthonormal discrete cosine transform (DCT-II) or its inverse."""
    basis = [
        [
            math.sqrt((2 if k else 1) / width)
            * math.cos(math.pi * (j + 0.5) * k / width)
            for j in range(width)
        ]
        for k in range(width)
    ]
    return project(vector, zip(*basis) if inverse else basis)


def slice_vector(
    vector: str,
    indices: Sequence[int] = (),
    names: Sequence[str] = (),
    feature_names: Sequence[str] = (),
) -> Column:
    """Select elements by ``indices``, then by ``names``, which are resolved against ``feature_names``."""
    return _array_from_exprs(
        f"`{vector}`[{index}]"
        for index in [*indices, *map(list(feature_names).index, names)]
    )


def polynomial_expand(vector: str, width: int, degree: int = 3) -> Column:
    """Generate all monomials of degree 1 to ``degree``; (x, y) with degree 2 gives x, xx, y, xy, yy."""
    monomials: list[list[str]] = [[]]
    for expr in _element_exprs(vector, width):
        monomials = [
            factors + [expr] * power
            for power in range(degree + 1)
            for factors in monomials
            if len(factors) + power <= degree
        ]
    return _array_from_exprs(" * ".join(factors) for factors in monomials[1:])


def interact(**widths: int) -> Column:
    """Compute interaction terms: all products of one element per named vector. The last vector varies fastest."""
    exprs_per_vector = [
        _element_exprs(vector, width) for vector, width in widths.items()
    ]
    return _array_from_exprs(
        " * ".join(factors) for factors in itertools.product(*exprs_per_vector)
    )
