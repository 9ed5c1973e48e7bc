"""Streaming word count jobs over text messages. If ``run`` is omitted, a job starts with no prior state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs.messages import LINES_SQL
from gaugeworks.jobs.support import WORDS_OF_LINE_SQL
from gaugeworks.operators.aggregates import explode_words
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.tables import stream_table
from gaugeworks.streaming import words
from gaugeworks.streaming.counts import sum_batch_counts, stream_running_count
from gaugeworks.streaming.runs import StreamRun
from gaugeworks.streaming.sources import message_lines

# Default initial state for the seeded job and default blocklist for the recoverable job.
INITIAL_COUNTS = (("hello", 1), ("world", 1))
BLOCKED_WORDS = ("a", "b", "c")

WORD_COUNT_QUERY = """
SELECT window.start AS interval_start, word, count(*) AS n FROM words GROUP BY window(sent_at, '2 seconds'), word"""


def _read_line_stream(spark: SparkSession, tables: str) -> DataFrame:
    return message_lines(
        stream_table(spark, tables, "topic_messages").filter(F.col("topic") == "lines")
    )


def stream_interval_word_count(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Count words per one-second interval."""
    return words.stream_batch_word_count(
        _read_line_stream(spark, tables), run or StreamRun.fresh(spark)
    )


def stream_running_word_count(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute cumulative word counts since the start of the stream."""
    return stream_running_count(
        explode_words(_read_line_stream(spark, tables)),
        run or StreamRun.fresh(spark),
        "word",
    )


def stream_seeded_word_count(
    spark: SparkSession,
    tables: str,
    run: StreamRun | None = None,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """Emit the running count for each word occurrence, starting from the ``(word, n)`` rows in ``initial_counts``."""
    initial_counts = (
        from_rows(spark, INITIAL_COUNTS, "word string, n bigint")
        if initial_counts is None
        else initial_counts
    )
    return words.stream_seeded_count(
        _read_line_stream(spark, tables), run or StreamRun.fresh(spark), initial_counts
    )


def stream_windowed_word_count(
    spark: SparkSession,
    tables: str,
    run: StreamRun | None = None,
    length: int = 10,
    slide: int | None = 5,
) -> DataFrame:
    """Count words in sliding windows of ``length`` seconds, or tumbling windows if ``slide`` is None."""
    return words.stream_window_word_count(
        _read_line_stream(spark, tables), run or StreamRun.fresh(spark), length, slide
    )


def stream_tumbling_word_count(
    spark: SparkSession, tables: str, run: StreamRun | None = None, length: int = 10
) -> DataFrame:
    """Count words in tumbling windows of ``length`` seconds, so each occurrence is counted once."""
    return stream_windowed_word_count(spark, tables, run, length, slide=None)


def stream_word_view_query(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Count words per two-second interval by running SQL on a view of each micro-batch."""
    return sum_batch_counts(
        words.stream_batch_sql(
            _read_line_stream(spark, tables),
            run or StreamRun.fresh(spark),
            WORD_COUNT_QUERY,
        ),
        "n",
    )


def stream_recoverable_word_count(
    spark: SparkSession,
    tables: str,
    run: StreamRun | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Count words per second, excluding ``blocked_words``, and report the number of dropped occurrences."""
    return words.stream_blocklist_count(
        _read_line_stream(spark, tables), run or StreamRun.fresh(spark), blocked_words
    )


def stream_union_grep(
    spark: SparkSession,
    tables: str,
    run: StreamRun | None = None,
    search_term: str = "the",
) -> DataFrame:
    """Count lines containing ``search_term`` per second over a union of two sources: partition 0 and the rest."""
    is_first_partition = F.col("partition_no") == 0
    sources = [
        _read_line_stream(spark, tables).filter(predicate)
        for predicate in (is_first_partition, ~is_first_partition)
    ]
    return words.stream_union_grep(sources, run or StreamRun.fresh(spark), search_term)


_WORDS_SQL = f"WITH {LINES_SQL}, words AS (SELECT sent_at, unnest({WORDS_OF_LINE_SQL}) AS word FROM lines)"

STREAM_INTERVAL_WORD_COUNT_SQL = f"""{_WORDS_SQL}
SELECT date_trunc('second', sent_at) AS interval_start, word, count(*) AS n FROM words GROUP BY ALL"""

STREAM_RUNNING_WORD_COUNT_SQL = (
    f"{_WORDS_SQL} SELECT word, count(*) AS n FROM words GROUP BY word"
)

STREAM_SEEDED_WORD_COUNT_SQL = f"""{_WORDS_SQL}
SELECT word, row_number() OVER (PARTITION BY word) + (word IN ('hello', 'world'))::INT AS running_count FROM words"""

STREAM_WINDOWED_WORD_COUNT_SQL = f"""{_WORDS_SQL}
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS n
FROM (SELECT word, time_bucket(INTERVAL 5 SECOND, sent_at) - to_seconds(unnest([0, 5])) AS window_start FROM words)
GROUP BY window_start, word"""

STREAM_TUMBLING_WORD_COUNT_SQL = f"""{_WORDS_SQL}
SELECT time_bucket(INTERVAL 10 SECOND, sent_at) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
       word, count(*) AS n
FROM words GROUP BY ALL"""

STREAM_WORD_VIEW_QUERY_SQL = f"""{_WORDS_SQL}
SELECT time_bucket(INTERVAL 2 SECOND, sent_at) AS interval_start, word, count(*) AS n FROM words GROUP BY ALL"""

STREAM_RECOVERABLE_WORD_COUNT_SQL = f"""{_WORDS_SQL}
SELECT date_trunc('second', sent_at) AS interval_start, word, count(*) AS n,
       (SELECT count(*) FROM words WHERE word IN ('a', 'b', 'c')) AS dropped_total
FROM words WHERE word NOT IN ('a', 'b', 'c') GROUP BY 1, 2"""

STREAM_UNION_GREP_SQL = f"""
WITH {LINES_SQL}
SELECT date_trunc('second', sent_at) AS interval_start, count(*) AS n_lines,
       count(*) FILTER (contains(line, 'the')) AS n_matching
FROM lines GROUP BY 1"""
