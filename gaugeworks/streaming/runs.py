"""Run streaming queries with checkpoint recovery and exactly-once output."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.plans.workspace import cached, scratch_path
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.storage import Storage
from gaugeworks.sources.versions import VersionedFolder

Transform = Callable[[DataFrame], DataFrame]
BatchCallback = Callable[[dict[str, DataFrame]], bool]


def _identity(batch: DataFrame) -> DataFrame:
    return batch


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint path, output path and trigger of a streaming job. The two paths must stay paired.

    With a trigger ``interval`` such as ``"20 seconds"``, the job runs until it is stopped. Without one it
    processes the available data and exits; the next run resumes from the checkpoint.

    ``max_delay`` is the watermark delay, such as ``"1 hour"``: a window is finalised once a row that far
    past its end has been seen, and late rows no longer update it. Without it, all late rows are counted.
    """

    checkpoint: str
    output: str
    interval: str | None = None
    max_delay: str | None = None

    @classmethod
    def under(cls, base_path: str) -> "StreamRun":
        """Create a run with its checkpoint and output directories under ``base_path``."""
        return cls(f"{base_path}/checkpoint", f"{base_path}/output")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "StreamRun":
        """Create a run with no prior state in the shared scratch directory."""
        return cls.under(scratch_path(spark, "stream"))

    def _check_folders(self, spark: SparkSession) -> None:
        """Reject a new checkpoint with existing output, since batch IDs would collide and input would be skipped."""
        has_started = Storage(spark, self.checkpoint).is_folder(
            f"{self.checkpoint}/offsets"
        )
        if not has_started and VersionedFolder(spark, self.output).latest():
            raise ValueError(
                f"{self.output} holds the batches of a run with another checkpoint than {self.checkpoint}"
            )

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        stop_event: Event | None = None,
    ) -> None:
        """Call ``process_batch(batch, batch_id)`` for every batch. The last one may be replayed after a failure."""
        self._check_folders(stream.sparkSession)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
        try:
            while not query.awaitTermination(0.2) and not (
                stop_event and stop_event.is_set()
            ):
                continue
        finally:
            query.stop()

    def deliver_all(
        self,
        stream: DataFrame,
        outputs: Mapping[str, Transform],
        mode: str = "append",
        on_batch: BatchCallback | None = None,
        shared: Transform = _identity,
    ) -> dict[str, DataFrame]:
        """Apply the named transforms to each batch and write the results as Parquet, atomically and exactly once.

        Every transform receives ``shared(batch)``, which is computed once per batch.

        When the stream ends, return the rows written to each output by this and earlier runs, or only
        the last batch in ``complete`` mode. ``on_batch`` receives each batch's committed outputs and can
        stop the stream by returning true.
        """
        spark = stream.sparkSession
        schemas = {}
        stop_event = Event()
        batches = VersionedFolder(spark, self.output)

        def write_outputs(batch: DataFrame, version_path: str) -> None:
            shared_df = shared(batch)
            with cached(shared_df) if len(outputs) > 1 else nullcontext():
                for name, transform in outputs.items():
                    output_df = transform(shared_df)
                    output_df.write.parquet(f"{version_path}/{name}")
                    schemas[name] = output_df.schema

        def read_outputs(*version_paths: str) -> dict[str, DataFrame]:
            return {
                name: spark.read.load(
                    [f"{path}/{name}" for path in version_paths],
                    "parquet",
                    schemas.get(name),
                )
                for name in outputs
            }

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batches.find(batch_id):
                # A replayed batch must still be evaluated so that Spark commits its state store updates.
                batch.write.format("noop").mode("append").save()
            else:
                batches.commit(
                    batch_id, lambda version_path: write_outputs(batch, version_path)
                )
            if on_batch and on_batch(read_outputs(batches.find(batch_id))):
                stop_event.set()

        self.each_batch(stream, commit_batch, mode, stop_event)
        if not batches.latest():
            empty_df = shared(from_rows(spark, [], stream.schema))
            return {name: transform(empty_df) for name, transform in outputs.items()}
        return (
            read_outputs(batches.latest())
            if mode == "complete"
            else read_outputs(*batches.versions().values())
        )

    def deliver(
        self,
        stream: DataFrame,
        transform: Transform = _identity,
        mode: str = "append",
        on_batch: BatchCallback | None = None,
    ) -> DataFrame:
        """Run :meth:`deliver_all` with a single output named ``rows``."""
        return self.deliver_all(stream, {"rows": transform}, mode, on_batch)["rows"]


def read_batches(
    spark: SparkSession,
    output_path: str,
    name: str = "rows",
    numbers: range | None = None,
) -> DataFrame:
    """Read a run's committed output, with each row's batch ID in ``batch``. Safe to call while the job runs.

    To read a long run incrementally, pass the unread batch IDs as ``numbers``; other batches are not listed.
    """
    batches = VersionedFolder(spark, output_path)
    version_paths = (
        batches.versions().values()
        if numbers is None
        else filter(None, map(batches.find, numbers))
    )
    paths = [f"{version_path}/{name}" for version_path in version_paths]
    if not paths:
        raise FileNotFoundError(f"no batch has been saved in {output_path}")
    batch_id = F.regexp_extract("_metadata.file_path", "/([0-9]+)(?:/[^/]+){3}$", 1)
    return spark.read.parquet(*paths).withColumn("batch", batch_id.cast("bigint"))
