"""Word counts and text search over streams with ``line`` and ``sent_at`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.aggregates import count_by, explode_words
from gaugeworks.operators.relational import union_all
from gaugeworks.plans.shaping import expand_ranges
from gaugeworks.sources.catalog import sql_query
from gaugeworks.streaming.counts import (
    Windows,
    sum_batch_counts,
    interval_counts,
    stream_batch_count_by,
    stream_window_count,
)
from gaugeworks.streaming.runs import StreamRun


def _words_per_second(lines: DataFrame) -> DataFrame:
    return interval_counts(explode_words(lines), "sent_at", ["word"], n=F.lit(True))


def stream_batch_word_count(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Compute the count ``n`` of each word per second, writing partial counts for each batch."""
    return sum_batch_counts(
        run.deliver(lines.select("sent_at", "line"), _words_per_second), "n"
    )


def stream_window_word_count(
    lines: DataFrame, run: StreamRun, length: int, slide: int | None = None
) -> DataFrame:
    """Compute the count ``n`` of each word per window of ``length`` seconds. Omit ``slide`` for tumbling windows."""
    return stream_window_count(
        explode_words(lines),
        run,
        Windows("sent_at", length, slide),
        "word",
        n=F.lit(True),
    )


def stream_batch_sql(lines: DataFrame, run: StreamRun, statement: str) -> DataFrame:
    """Run SQL on each batch, exposed as the view ``words(sent_at, word)``, and return the union of the results."""

    def run_query(batch: DataFrame) -> DataFrame:
        return sql_query(batch.sparkSession, statement, {"words": explode_words(batch)})

    return run.deliver(lines.select("sent_at", "line"), run_query)


def stream_union_grep(
    streams: Sequence[DataFrame], run: StreamRun, substring: str = "the"
) -> DataFrame:
    """Union the streams and count, per second, all lines (``n_lines``) and ``substring`` matches (``n_matching``)."""
    is_match = F.col("line").contains(substring)
    return stream_batch_count_by(
        union_all(streams), run, "sent_at", [], n_lines=F.lit(True), n_matching=is_match
    )


def stream_blocklist_count(
    lines: DataFrame, run: StreamRun, blocklist: Sequence[str]
) -> DataFrame:
    """Like :func:`stream_batch_word_count`, but drop blocklisted words and report their count as ``dropped_total``.

    Each batch's dropped counts are committed together with its word counts, so the total survives a restart.
    """
    is_blocked = F.col("word").isin(list(blocklist))
    outputs = {
        "counts": lambda counts: counts.filter(~is_blocked),
        "dropped": lambda counts: counts.filter(is_blocked),
    }
    results = run.deliver_all(
        lines.select("sent_at", "line"), outputs, shared=_words_per_second
    )
    dropped_total = results["dropped"].agg(F.sum("n")).first()[0] or 0
    return sum_batch_counts(results["counts"], "n").withColumn(
        "dropped_total", F.lit(dropped_total).cast("bigint")
    )


def stream_seeded_count(
    lines: DataFrame, run: StreamRun, initial_counts: DataFrame
) -> DataFrame:
    """Emit one row per word occurrence with its ``running_count``, seeded from a table of ``(word, n)``.

    To avoid skew, a frequent word is never processed row by row in a single task. Its cumulative total and
    its count in the batch determine the range of counts to emit, and large ranges are expanded in chunks.
    """
    occurrences = explode_words(lines.select("line"))
    totals = count_by(occurrences, "word", name="total")
    initial_totals = initial_counts.groupBy("word").agg(F.sum("n").alias("start"))

    def expand_running_counts(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy("word").agg(
            F.max("total").alias("total"), F.count_if(F.isnull("total")).alias("added")
        )
        last = F.coalesce("start", F.lit(0)) + F.col("total")
        first = last - F.col("added") + 1
        ranges = counts.join(initial_totals, "word", "left").select(
            "word", first.alias("first"), last.alias("last")
        )
        return expand_ranges(ranges, "first", "last", "running_count")

    return run.deliver(
        totals.unionByName(occurrences, allowMissingColumns=True),
        expand_running_counts,
        mode="update",
    )
