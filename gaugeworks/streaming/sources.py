"""Streaming sources. Text streams have the columns ``line`` and ``sent_at``."""

from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.draws import uniform
from gaugeworks.functions.text import decode_utf8
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.sources.files import Schema
from gaugeworks.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

SUBSCRIPTION_MODES = ("subscribe", "subscribePattern", "assign")

# Split a large backlog across several batches, and a high-volume topic partition across several tasks.
KAFKA_LIMITS = {
    "maxOffsetsPerTrigger": 1_000_000_000,
    "maxRecordsPerPartition": 1_000_000,
}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream records from existing and new files in a directory, regardless of file age."""
    return spark.readStream.load(
        path, file_format, schema, **NO_FILE_AGE_LIMIT_OPTIONS | options
    )


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from the text files in a directory, using the file modification time as ``sent_at``."""
    files = stream_files(spark, path, "value string", "text")
    return files.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
    )


def stream_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream one row per file, with ``file_id`` (its modification time), ``file_name`` and ``content``."""
    files = stream_files(spark, path, "value string", "text", wholetext=True)
    metadata_cols = [
        F.unix_micros("_metadata.file_modification_time"),
        F.col("_metadata.file_path"),
    ]
    return files.select(*metadata_cols, "value").toDF("file_id", "file_name", "content")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a socket, timestamped on arrival. A socket cannot be replayed after a failure."""
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().toDF("line", "sent_at")


def kafka_options(
    servers: str, topics: str, subscription: str = "subscribe"
) -> dict[str, str]:
    """Build Kafka reader options. A new job starts from the earliest offsets."""
    if subscription not in SUBSCRIPTION_MODES:
        raise ValueError(
            f"subscription must be one of {SUBSCRIPTION_MODES}, not {subscription!r}"
        )
    return {
        "kafka.bootstrap.servers": servers,
        subscription: topics,
        "startingOffsets": "earliest",
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema used by the streaming jobs."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    subscription: str = "subscribe",
    **options: object,
) -> DataFrame:
    """Stream messages from Kafka topics. Requires the ``spark-sql-kafka`` connector on the classpath."""
    reader_options = (
        KAFKA_LIMITS | kafka_options(servers, topics, subscription) | options
    )
    return as_messages(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def message_lines(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into ``line``, dropping null payloads and invalid UTF-8."""
    return (
        messages.withColumn("line", decode_utf8("payload"))
        .filter(F.col("line").isNotNull())
        .drop("payload")
    )


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from ``socket://host:port``, ``kafka://servers/topics`` or a directory."""
    uri = urlsplit(source)
    if uri.scheme == "socket":
        return stream_socket(spark, uri.hostname, uri.port)
    if uri.scheme == "kafka":
        return message_lines(
            stream_kafka(spark, uri.netloc, uri.path.lstrip("/"))
        ).select("line", "sent_at")
    return stream_text_files(spark, source)


def replay(df: DataFrame, key: str, deliveries: int) -> Iterator[DataFrame]:
    """Replay a static table as a stream, for example to warm-start an online model from historical data.

    Rows are hashed by ``key`` into ``deliveries`` buckets. The same stream is yielded after each
    bucket is written; process the available data before advancing the iterator.
    """
    staging_path = scratch_path(df.sparkSession, "replay")
    bucket = F.floor(uniform(key, seed="delivery") * deliveries)
    for bucket_id in range(deliveries):
        df.filter(bucket == bucket_id).write.mode("append").parquet(staging_path)
        yield stream_files(df.sparkSession, staging_path, df.schema)
