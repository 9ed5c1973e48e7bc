"""Split a task's rows into size-limited batches to bound the memory usage of the operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.support.arrays import lengths_to_offsets, runs

ROW_OVERHEAD_BYTES = 32
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a size.

    By default a batch holds thousands of full texts, and several copies of it are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    text: str | None = "text",
    key: str | None = None,
) -> Batches:
    """Regroup rows into batches of about ``target_bytes``, counting ``text`` plus a fixed overhead per row.

    Batch boundaries depend only on the rows, not on the input batching. Rows are never split, and
    consecutive rows with the same value in the numeric column ``key`` stay in the same batch.
    """
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch[text]).fill_null(0).to_numpy()
            if text
            else np.zeros(len(batch), int)
        )
        offsets = lengths_to_offsets(lengths + ROW_OVERHEAD_BYTES)
        splits = runs(batch[key].to_numpy())[0] if key else np.arange(len(batch))
        if key and pending and pending[-1][key][-1] == batch[key][0]:
            splits = splits[1:]
        start, split_offsets = 0, offsets[splits]
        while (
            index := np.searchsorted(
                split_offsets, offsets[start] + target_bytes - pending_bytes
            )
        ) < len(splits):
            yield pa.concat_batches(
                [*pending, batch.slice(start, splits[index] - start)]
            )
            pending = []
            pending_bytes = 0
            start = splits[index]
        pending.append(batch.take(np.arange(start, len(batch))))
        pending_bytes += offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def pack_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows into blocks, returning one row per block with a unique ``block`` id and the compressed ``rows``.

    Each block is shuffled as a single record, well under half the size of its ``text``.
    """

    def compress(batches: Batches) -> Batches:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block_id, rows in enumerate(
            rebatch_by_size(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            yield pa.record_batch(
                {"block": [block_id], "rows": [sink.getvalue().to_pybytes()]}
            )

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(compress, "block bigint, rows binary")


def unpack_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialise one compressed block into a record batch."""
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
