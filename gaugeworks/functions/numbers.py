"""Numeric helpers that return well-defined results for invalid input instead of failing the job."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column

PLAIN_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above positive infinity."""
    column = as_column(column)
    return column.isNotNull() & (column > -math.inf) & (column < math.inf)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), as_column(column))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double; whitespace, exponents, ``NaN`` and other input yield null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    column = as_column(column)
    return F.when(column < low, low).when(column > high, high).otherwise(column)


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> Column:
    """An ``array<double>`` literal, sent to the JVM in one call however long it is."""
    return F.expr(f"array({', '.join(map(sql_double, values))})").cast("array<double>")
