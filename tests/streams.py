"""Streaming test helpers for supplying micro-batches and forcing a batch replay."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.files import from_rows
from gaugeworks.streaming.runs import StreamRun
from gaugeworks.streaming.sources import stream_files


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: str):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir(parents=True)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, str(self.folder), self.schema, maxFilesPerTrigger=1
        )

    def put(self, *rows: tuple) -> DataFrame:
        """Write the rows as one micro-batch and return the streaming DataFrame."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            from_rows(self.spark, rows, self.schema).toArrow(), self.folder / file_name
        )
        return self.stream()


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
