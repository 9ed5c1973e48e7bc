"""Streaming ingestion: decode Avro messages, and upsert into a table that keeps the latest row per key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.plans.workspace import freeze
from gaugeworks.sources.avro import decode_avro
from gaugeworks.sources.versions import PartitionedTable
from gaugeworks.streaming.runs import StreamRun, Transform


def stream_avro_ingest(
    messages: DataFrame, run: StreamRun, schema: str | Mapping
) -> dict[str, DataFrame]:
    """Write the fields of each Avro ``payload`` to ``decoded``, and undecodable messages to ``rejected``.

    Both outputs keep the other message columns, so a rejected message can be traced by its offset.
    """
    metadata_cols = [name for name in messages.columns if name != "payload"]
    is_rejected = F.col("record").isNull()
    decoded = decode_avro(messages, "payload", schema).withColumn(
        "payload", F.when(is_rejected, F.col("payload"))
    )
    outputs = {
        "decoded": lambda batch: batch.filter(~is_rejected).select(
            *metadata_cols, "record.*"
        ),
        "rejected": lambda batch: batch.filter(is_rejected).select(
            *metadata_cols, "payload"
        ),
    }
    return run.deliver_all(decoded, outputs)


@dataclass(frozen=True)
class UpsertConfig:
    """Settings for an upsert that keeps the row with the highest ``version`` for each value of ``keys``.

    Version ties are broken by the later batch, then by the highest values of the ``ties`` columns.
    The table is partitioned by ``part``, an integer expression over the key columns. Rows with a
    null partition value are dropped and passed to ``on_unplaced``.
    """

    keys: Sequence[str]
    version: str
    part: Column
    ties: Sequence[str] = ()
    on_unplaced: Callable[[DataFrame], None] | None = None


def read_latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by :func:`stream_upsert`. Safe to call while the job runs."""
    paths = PartitionedTable(spark, output_path).folders()
    if not paths:
        raise FileNotFoundError(f"no row has been saved in {output_path}")
    return spark.read.parquet(*paths)


def _merge_batch(
    table: PartitionedTable, batch: DataFrame, batch_id: int, config: UpsertConfig
) -> None:
    """Upsert a batch, rewriting the affected partitions as version ``batch_id``."""
    incoming_df = freeze(batch)
    affected_partitions, n_rejected = incoming_df.agg(
        F.collect_set(config.part), F.count_if(config.part.isNull())
    ).first()
    if n_rejected and config.on_unplaced:
        config.on_unplaced(incoming_df.filter(config.part.isNull()))
    valid_df = incoming_df.filter(config.part.isNotNull())
    existing_df = table.read(batch.schema, affected_partitions)
    candidates = valid_df.withColumn("_is_new", F.lit(True)).unionByName(
        existing_df.withColumn("_is_new", F.lit(False))
    )
    latest_row = F.max_by(
        F.struct(*batch.columns), F.struct(config.version, "_is_new", *config.ties)
    )
    merged_df = (
        candidates.groupBy(*config.keys)
        .agg(latest_row.alias("row"))
        .select("row.*")
        .withColumn("part", config.part)
    )
    table.versions.commit(
        batch_id,
        lambda version_path: table.write(version_path, merged_df, affected_partitions),
    )


def stream_upsert(
    stream: DataFrame, run: StreamRun, transform: Transform, config: UpsertConfig
) -> DataFrame:
    """Transform each batch and upsert it into the table at ``run.output``. Return the table when the stream ends.

    Each batch reads only the affected partitions and rewrites them as a new version. Its cost therefore
    does not grow with the table, a failed batch changes nothing, and a replayed batch is skipped.
    """
    table = PartitionedTable(stream.sparkSession, run.output)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.versions.find(batch_id):
            _merge_batch(table, transform(batch), batch_id, config)

    run.each_batch(stream, upsert_batch)
    return table.read(transform(stream).schema)
