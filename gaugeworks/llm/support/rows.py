"""Pass input columns through an operator in a single struct to avoid name collisions with internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def wrap_rows(df: DataFrame, **extra_cols: ColumnOrName) -> DataFrame:
    """Nest all input columns in the struct ``row`` and add ``extra_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[as_column(value).alias(name) for name, value in extra_cols.items()]
    )


def unwrap_rows(df: DataFrame, result_cols: dict[str, ColumnOrName]) -> DataFrame:
    """Expand the struct ``row`` into columns and add ``result_cols``, overwriting columns of the same name."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(name, as_column(value))
    return df.select(row.alias("row")).select("row.*")
