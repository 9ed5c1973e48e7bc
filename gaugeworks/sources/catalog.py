"""Helpers for Spark SQL catalog tables and temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import Schema, as_struct


def catalog_table(
    spark: SparkSession, name: str, schema: Schema, location: str | None = None
) -> DataFrame:
    """Return the named catalog table, creating an empty one if it does not exist.

    A new table is stored at ``location``, or in the warehouse directory if no location is given.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, location, "parquet", as_struct(schema))
    return spark.table(name)


def load_into_table(
    spark: SparkSession, name: str, path: str, file_format: str, **options: str
) -> DataFrame:
    """Append the records at ``path`` to a catalog table, log its row count and return the table."""
    spark.read.load(
        path, file_format, spark.table(name).schema, **options
    ).write.insertInto(name)
    table_df = spark.table(name)
    log_metrics("catalog_table", table=name, n_rows=table_df.count())
    return table_df


def sql_query(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame] | None = None,
    shared: bool = False,
) -> DataFrame:
    """Run SQL against the given views, catalog tables, or files referenced as ``parquet.`path```.

    If ``shared`` is set, each view is also visible to the application's other sessions as ``global_temp.<name>``.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
        if shared:
            df.createOrReplaceGlobalTempView(name)
    return spark.sql(statement)
