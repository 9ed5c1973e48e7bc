"""Jobs that process Avro and plain-text messages from broker topics."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.text import (
    ngrams,
    regex_tokenize,
    remove_stop_words,
    terms,
    tokenize,
)
from gaugeworks.jobs.support import NON_BLANK_SQL
from gaugeworks.operators.aggregates import sum_numeric_tokens
from gaugeworks.operators.term_weights import hashing_tf, tf_idf
from gaugeworks.plans.shaping import evaluate_once, spread
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.avro import decode_avro
from gaugeworks.sources.tables import read_table, stream_table
from gaugeworks.streaming import ingest
from gaugeworks.streaming.counts import stream_batch_count_by
from gaugeworks.streaming.runs import StreamRun
from gaugeworks.streaming.sources import message_lines

# Avro schemas for the "names" and "accounts" topics.
NAME_AVRO_SCHEMA = {
    "type": "record",
    "name": "name",
    "fields": [
        {"name": "firstname", "type": "string"},
        {"name": "secondname", "type": "string"},
        {"name": "age", "type": "int"},
    ],
}
_ADDRESS_AVRO_SCHEMA = {
    "type": "record",
    "name": "address",
    "fields": [{"name": "city", "type": "string"}, {"name": "zip", "type": "int"}],
}
ACCOUNT_AVRO_SCHEMA = {
    "type": "record",
    "name": "account",
    "fields": [
        {"name": "holder", "type": "string"},
        {"name": "email", "type": ["null", "string"]},
        {
            "name": "tier",
            "type": {
                "type": "enum",
                "name": "tier",
                "symbols": ["FREE", "PLUS", "PRO"],
            },
        },
        {"name": "tags", "type": {"type": "array", "items": "string"}},
        {"name": "scores", "type": {"type": "map", "values": "double"}},
        {"name": "address", "type": _ADDRESS_AVRO_SCHEMA},
        {
            "name": "fingerprint",
            "type": {"type": "fixed", "name": "fingerprint", "size": 4},
        },
        {"name": "avatar", "type": "bytes"},
    ],
}

STOP_WORDS = ("the", "a", "an", "and", "of", "to", "hello")


def _read_topic(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    return (
        read_table(spark, tables, "topic_messages")
        .filter(F.col("topic") == topic)
        .select("message_id", "payload")
    )


def ingest_names(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Decode a stream of Avro name records, quarantining malformed messages in the run's output."""
    outputs = ingest.stream_avro_ingest(messages, run, NAME_AVRO_SCHEMA)
    log_metrics(
        "name_records", n_rejected=outputs["rejected"].count(), saved_in=run.output
    )
    return outputs["decoded"].withColumnsRenamed(
        {"firstname": "first_name", "secondname": "second_name"}
    )


def stream_avro_ingest(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Stream the ``names`` topic and decode its Avro records into typed rows."""
    messages = stream_table(spark, tables, "topic_messages").filter(
        F.col("topic") == "names"
    )
    raw_records = messages.select(
        "message_id", "topic", "partition_no", "message_offset", "payload"
    )
    return ingest_names(raw_records, run or StreamRun.fresh(spark)).select(
        "message_id", "first_name", "second_name", "age"
    )


def stream_message_counts(
    spark: SparkSession, tables: str, run: StreamRun | None = None, seconds: int = 2
) -> DataFrame:
    """Count messages per topic and time interval without reading the payloads."""
    messages = stream_table(spark, tables, "topic_messages")
    run = run or StreamRun.fresh(spark)
    return stream_batch_count_by(
        messages, run, "sent_at", ["topic"], seconds, n_messages=F.lit(True)
    )


def avro_nested_decode(
    spark: SparkSession, tables: str, schema: str | Mapping = ACCOUNT_AVRO_SCHEMA
) -> DataFrame:
    """Decode and flatten valid account records, converting maps to arrays sorted by key and bytes to hex."""
    decoded = decode_avro(
        _read_topic(spark, tables, "accounts"), "payload", schema
    ).dropna(subset=["record"])
    scores = F.sort_array(F.map_entries("scores"))
    return decoded.select("message_id", "record.*").select(
        "message_id",
        "holder",
        "email",
        "tier",
        "tags",
        scores["key"].alias("score_keys"),
        scores["value"].alias("score_values"),
        "address.*",
        *[F.lower(F.hex(name)).alias(name) for name in ("fingerprint", "avatar")],
    )


def number_token_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact sum of the integer tokens in the ``lines`` topic."""
    return sum_numeric_tokens(message_lines(_read_topic(spark, tables, "lines")))


def text_token_features(
    spark: SparkSession, tables: str, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Extract tokens, regex word tokens, tokens without stop words, and bigrams from each line.

    For a standard stop word list, use :func:`~gaugeworks.operators.term_weights.english_stop_words`.
    """
    lines = evaluate_once(
        message_lines(_read_topic(spark, tables, "lines")), "tokens", tokenize("line")
    )
    return lines.select(
        "message_id",
        "tokens",
        F.size("tokens").alias("n_tokens"),
        regex_tokenize("line", r"\w+", gaps=False).alias("word_runs"),
        remove_stop_words("tokens", stop_words).alias("kept"),
        ngrams("tokens", 2).alias("bigrams"),
    )


def hashed_tf_idf(
    spark: SparkSession, tables: str, n_buckets: int = 20, min_doc_freq: int = 2
) -> DataFrame:
    """Weight the terms in each line by the TF-IDF of their hash bucket."""
    lines = message_lines(_read_topic(spark, tables, "lines"))
    return hashing_tf(spread(lines), "message_id", terms("line"), n_buckets).select(
        "message_id",
        "term",
        F.col("tf").alias("term_count"),
        "bucket",
        "bucket_count",
        tf_idf("bucket_count", lines.count(), min_doc_freq).alias("tf_idf"),
    )


LINES_SQL = """lines AS (
    SELECT * FROM (SELECT message_id, sent_at, try(decode(payload)) AS line FROM topic_messages WHERE topic = 'lines')
    WHERE line IS NOT NULL)"""

STREAM_MESSAGE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 2 SECOND, sent_at) AS interval_start, topic, count(*) AS n_messages
FROM topic_messages GROUP BY ALL"""

NUMBER_TOKEN_SUM_SQL = f"""
WITH {LINES_SQL},
numbers AS (
    SELECT CASE WHEN regexp_full_match(token, '-?[0-9]{{1,18}}') THEN token::BIGINT END AS number
    FROM (SELECT unnest(regexp_extract_all(line, {NON_BLANK_SQL})) AS token FROM lines))
SELECT count(number) AS n_numbers, coalesce(sum(number), 0)::DECIMAL(38, 0) AS total,
       count(*) - count(number) AS n_other
FROM numbers"""

TEXT_TOKEN_FEATURES_SQL = rf"""
WITH {LINES_SQL},
split AS (
    SELECT message_id, lower(line) AS lowered, rtrim(regexp_replace(lowered, '[\t\n\v\f\r]', ' ', 'g'), ' ') AS trimmed,
           CASE WHEN line <> '' AND trimmed = '' THEN [] ELSE string_split(trimmed, ' ') END AS tokens
    FROM lines)
SELECT message_id, tokens, len(tokens)::INT AS n_tokens, regexp_extract_all(lowered, '\w+') AS word_runs,
       list_filter(tokens, lambda token: token NOT IN {STOP_WORDS}) AS kept,
       list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS bigrams
FROM split"""
