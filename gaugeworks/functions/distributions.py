"""Cumulative distribution functions (CDFs) and tail probabilities.

Functions applied to whole tables use native column arithmetic. Tail probabilities of test statistics
are needed for only a few rows, so they call Apache Commons Math, which is on every executor's classpath.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column
from gaugeworks.functions.numbers import clamp

# Beyond this, erfc is below the smallest normal double.
_ERFC_RANGE = 26.5
_ERFC_DEGREE = 26


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.try_reflect(
        java_class, F.lit(method_name), *[value.cast("double") for value in args]
    ).try_cast("double")


def _erfc_non_negative(z: Column) -> Column:
    """Approximate ``erfc(z)`` for ``z >= 0`` as ``t * exp(p(t) - z**2)``, with ``t = 2 / (2 + z)`` and Chebyshev interpolant ``p``."""

    def exact_exponent(t: float) -> float:
        return math.log(math.erfc(2 / t - 2) / t) + (2 / t - 2) ** 2

    interpolant = np.polynomial.Chebyshev.interpolate(
        np.vectorize(exact_exponent), _ERFC_DEGREE, [2 / (2 + _ERFC_RANGE), 1]
    )
    offset, scale = map(float, interpolant.mapparms())
    t, polynomial = 2 / (2 + z), F.lit(0.0)
    for coefficient in np.polynomial.chebyshev.cheb2poly(interpolant.coef)[::-1]:
        polynomial = polynomial * (offset + scale * t) + float(coefficient)
    return t * F.exp(polynomial - z * z)


def normal_cdf(
    value: ColumnOrName, mean: float = 0.0, deviation: float = 1.0
) -> Column:
    """Return the normal CDF at ``value``, accurate to 12 digits even in the extreme tail."""
    centred = as_column(value) - mean
    tail_probability = (
        _erfc_non_negative(F.abs(centred) / (deviation * math.sqrt(2))) / 2
    )
    return F.abs((centred > 0).cast("double") - tail_probability)


def uniform_cdf(value: ColumnOrName, low: float, high: float) -> Column:
    """Return the CDF of the uniform distribution on ``[low, high]`` at ``value``."""
    return clamp((as_column(value) - low) / (high - low), 0.0, 1.0)


def chi_square_sf(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square survival function (upper tail), or 1 if there are no degrees of freedom."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    return F.when(
        dof > 0,
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    ).otherwise(1.0)


def student_t_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    t, dof = as_column(t), as_column(dof)
    return F.when(
        t.isNotNull(),
        _call_special_function(
            "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
        ),
    )


def kolmogorov_sf(value: ColumnOrName) -> Column:
    """Return the survival function (upper tail) of the limiting Kolmogorov distribution.

    Below 0.15 the result is 1 to double precision; otherwise 32 series terms give double precision.
    """
    value = as_column(value)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(32)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * F.exp(-2 * k * k * value * value),
    )
    return F.when(value < 0.15, 1.0).otherwise(clamp(series, 0.0, 1.0))
