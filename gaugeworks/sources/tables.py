"""Parquet input tables for the jobs, stored as ``<folder>/<name>.parquet``.

A table may be a single file or a directory, optionally partitioned. Schemas are explicit, so opening a
table reads no data, and timestamps stored without a time zone are read as UTC in any session.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.storage import Storage, escape_glob

BYTES_PER_BATCH = 64 << 30
# By default, a file stream ignores files over a week older than the newest it has seen, which would skip backfills.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500000d"}

SCHEMAS = {
    "airport_lines": "line_id bigint, line string",
    "documents": "doc_id bigint, text string",
    "followers": "follower_id bigint, followed_id bigint, weight double",
    "house_listings": """
        mls bigint, town string, price double, bedrooms int, bathrooms int, size_sq_ft int,
        price_sq_ft double, status string, listed string, days_listed int, sold boolean""",
    "labeled_points": """
        point_id bigint, label int, category int, target double, features array<double>, sparse_line string""",
    "labels": "doc_id bigint, quality int",
    "lineitem": "l_orderkey bigint, l_quantity double",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "page_views": """
        view_id bigint, viewed_at timestamp, url string, status int, zip_code int, user_id bigint,
        treated boolean, dwell_seconds double""",
    "people": "person_id bigint, username string, full_name string, age int, profile string",
    "pm_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "postcode_districts": "postcode string, latitude double, longitude double, town string, region string",
    "ring_points": "point_id bigint, x double, y double",
    "survey_lines": "line_id bigint, survey string, line string",
    "topic_messages": """
        message_id bigint, topic string, partition_no int, message_offset bigint, sent_at timestamp,
        message_key string, payload binary""",
    "web_log_lines": "line_id bigint, log_format string, log_day date, file_name string, line string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the full table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream, processing existing files first and then new files as they arrive."""
    path = f"{folder}/{name}.parquet"
    storage = Storage(spark, path)
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    pattern = (
        escape_glob(path)
        if storage.is_folder(path)
        else escape_glob(f"{folder}/{name}") + ".{parquet}"
    )
    if not storage.glob(pattern):
        raise FileNotFoundError(f"there is no table {name} in {folder}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS, **rate_limit)
        .parquet(pattern)
    )
