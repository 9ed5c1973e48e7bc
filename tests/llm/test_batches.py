"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from gaugeworks.llm.support.blocks import BATCH_BYTES, limit_arrow_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_batch_size_without_dropping_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes], "n_rows": [len(batch)]})

    limit_arrow_batches(spark)
    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "rpad(string(id), 4000, 'x') AS text"
    )
    sizes_df = texts_df.mapInArrow(measure_batches, "n_bytes bigint, n_rows bigint")
    max_batch_bytes, n_rows = sizes_df.agg(F.max("n_bytes"), F.sum("n_rows")).first()
    assert max_batch_bytes < 1.1 * BATCH_BYTES and n_rows == 3000


def test_preserves_user_configured_batch_size(spark, settings):
    settings({ARROW_BATCH_BYTES_KEY: "12345678"})
    limit_arrow_batches(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345678"
