"""Clickstream metrics over page views with ``viewed_at``, ``url``, ``status``, ``zip_code`` and ``user_id``."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.sources.delimited import parse_delimited
from gaugeworks.streaming.counts import (
    Windows,
    stream_batch_count_by,
    stream_window_count,
    stream_window_distinct,
)
from gaugeworks.streaming.runs import StreamRun

PAGE_WINDOWS = Windows("viewed_at", length=10, slide=2)
ERROR_WINDOWS = Windows("viewed_at", length=30, slide=2)
USER_WINDOWS = Windows("viewed_at", length=15, slide=2)


def parse_page_views(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines of URL, status, zip code and user ID. Malformed fields become null."""
    views = parse_delimited(
        lines,
        "url string, status int, zip_code int, user_id bigint",
        "\t",
        strict=False,
    )
    return views.withColumnRenamed("sent_at", "viewed_at")


def page_counts(views: DataFrame, run: StreamRun) -> DataFrame:
    """Count page views per URL per second."""
    return stream_batch_count_by(views, run, "viewed_at", ["url"], n_views=F.lit(True))


def sliding_page_counts(
    views: DataFrame, run: StreamRun, windows: Windows = PAGE_WINDOWS
) -> DataFrame:
    """Count page views per URL in each window."""
    return stream_window_count(views, run, windows, "url", n_views=F.lit(True))


def error_rate(
    views: DataFrame,
    run: StreamRun,
    windows: Windows = ERROR_WINDOWS,
    alert_above: float = 0.05,
) -> DataFrame:
    """Compute the fraction of non-200 responses per window and zip code, with an ``alert`` flag.

    The comparison uses decimal arithmetic, so a rate exactly at the threshold does not trigger an alert.
    """

    def add_error_rate(counts: DataFrame) -> DataFrame:
        errors = F.col("n_errors")
        total = F.col("n_views")
        alert = errors > total * F.lit(Decimal(str(alert_above)))
        return counts.withColumns({"error_rate": errors / total, "alert": alert})

    views_with_status = views.dropna(subset=["status"])
    return stream_window_count(
        views_with_status,
        run,
        windows,
        "zip_code",
        add_error_rate,
        n_views=F.lit(True),
        n_errors=F.col("status") != 200,
    )


def active_users(
    views: DataFrame, run: StreamRun, windows: Windows = USER_WINDOWS
) -> DataFrame:
    """Compute the exact number of distinct users in each window."""
    return stream_window_distinct(views, run, windows, "user_id", "n_users")


def stream_enrich(
    stream: DataFrame, run: StreamRun, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Enrich a stream by inner-joining it with a static lookup table.

    Joining per micro-batch lets Spark broadcast a small table and split skewed partitions for a large one.
    """
    return run.deliver(stream, lambda batch: batch.join(lookup_df, join_key))
