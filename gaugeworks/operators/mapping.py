"""Apply user-defined Python functions to a DataFrame. Rows are transferred in Arrow batches, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeworks.sources.files import Schema, as_struct

Record = dict[str, object]


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | Mapping[str, pa.Array]],
    schema: Schema,
) -> DataFrame:
    """Apply ``function`` to each Arrow batch, selecting its output columns by name and casting them to ``schema``.

    This is the fast, vectorized variant: each call to the function processes thousands of rows.
    """
    arrow_schema = to_arrow_schema(as_struct(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in map(function, batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], arrow_schema.names
            ).cast(arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def map_records(
    df: DataFrame, function: Callable[[Record], Record], schema: Schema
) -> DataFrame:
    """Transform each row with a function that takes and returns a dictionary. Nulls are represented as None."""
    arrow_schema = to_arrow_schema(as_struct(schema))
    return map_batches(
        df,
        lambda batch: pa.RecordBatch.from_pylist(
            [*map(function, batch.to_pylist())], arrow_schema
        ),
        schema,
    )


def map_values(
    df: DataFrame,
    function: Callable,
    input_cols: Sequence[str],
    output_col: str,
    return_type: str,
    batched: bool = False,
) -> DataFrame:
    """Add a column computed by a UDF over ``input_cols``. It takes and returns scalars, or Arrow arrays if ``batched``."""

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    udf = (
        F.arrow_udf(apply_to_arrays, return_type)
        if batched
        else F.udf(function, return_type, useArrow=True)
    )
    return df.withColumn(output_col, udf(*input_cols))
