"""Tests that results are unchanged when tasks fail partway through and are retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators import aggregates, ordering, sampling
from gaugeworks.operators.graph.links import laid_out
from tests.comparison import assert_rows_equal

OPERATIONS = {
    "audit": lambda df: aggregates.compute_audit_counts(
        df, F.lit(True), n_even=F.col("id") % 2 == 0
    ),
    "positions": lambda df: ordering.with_row_number(df, ["line", "id"]),
    "sample": lambda df: sampling.sample_fraction(df, "id", 0.5, replace=True),
    "exact sample": lambda df: sampling.sample_n(df, "id", 20),
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is part of the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", OPERATIONS)
def test_task_retry_does_not_change_results(spark, name):
    lines = spark.range(0, 100, numPartitions=2).withColumn("line", F.hex("id"))
    assert_rows_equal(
        OPERATIONS[name](fail_first_attempt(lines)), OPERATIONS[name](lines)
    )


def test_graph_iteration_recovers_from_edge_cache_eviction(spark, frame):
    with laid_out(frame("src bigint, dst bigint", (1, 1), (1, 2), (2, 3))) as graph:
        message_counts = graph.gather(graph.looped_vertices(), n=F.count("*"))
        spark.catalog.clearCache()
        assert_rows_equal(
            graph.gather(message_counts, n=F.sum("n")), [(1, 1), (2, 1), (3, 1)]
        )
