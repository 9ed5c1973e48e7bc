"""Aggregations over order line items."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.operators.aggregates import product
from gaugeworks.sources.tables import read_table


def product_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the product of the line item quantities for each order."""
    return product(read_table(spark, tables, "lineitem"), "l_quantity", "l_orderkey")


PRODUCT_BY_KEY_SQL = """
SELECT l_orderkey, count(*) FILTER (isfinite(l_quantity)) AS n_factors,
       product(l_quantity) FILTER (isfinite(l_quantity)) AS product
FROM lineitem GROUP BY l_orderkey"""
