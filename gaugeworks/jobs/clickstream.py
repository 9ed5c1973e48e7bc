"""Clickstream jobs. Streaming jobs start with no prior state unless a ``run`` is provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.times import interval_start
from gaugeworks.operators import mining
from gaugeworks.sources.tables import read_table, stream_table
from gaugeworks.streaming import clicks, experiments
from gaugeworks.streaming.runs import StreamRun

_SECONDS_PER_VISIT = 600


def _read_page_view_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "page_views")


def stream_page_counts(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Count views per URL in 1-second tumbling windows."""
    return clicks.page_counts(
        _read_page_view_stream(spark, tables), run or StreamRun.fresh(spark)
    )


def stream_sliding_page_counts(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Count views per URL in 10-second windows that slide every 2 seconds."""
    return clicks.sliding_page_counts(
        _read_page_view_stream(spark, tables), run or StreamRun.fresh(spark)
    )


def stream_error_rate_by_zip(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute the error rate per zip code in 30-second sliding windows, flagging rates above 5%."""
    return clicks.error_rate(
        _read_page_view_stream(spark, tables), run or StreamRun.fresh(spark)
    )


def stream_active_users(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Count distinct users in 15-second windows that slide every 2 seconds."""
    return clicks.active_users(
        _read_page_view_stream(spark, tables), run or StreamRun.fresh(spark)
    )


def stream_known_users(
    spark: SparkSession, tables: str, run: StreamRun | None = None
) -> DataFrame:
    """Return page views by registered users, enriched with each user's full name."""
    people = read_table(spark, tables, "people").select(
        F.col("person_id").alias("user_id"), "full_name"
    )
    views = _read_page_view_stream(spark, tables).select(
        "view_id", "viewed_at", "user_id"
    )
    enriched_views = clicks.stream_enrich(
        views, run or StreamRun.fresh(spark), people, "user_id"
    )
    return enriched_views.select(*views.columns, "full_name")


def stream_ab_test(
    spark: SparkSession,
    tables: str,
    run: StreamRun | None = None,
    end_at_stop: bool = False,
) -> DataFrame:
    """Test every 5 seconds whether the treatment increases dwell time, and report when the experiment could stop."""
    views = _read_page_view_stream(spark, tables)
    run = run or StreamRun.fresh(spark)
    return experiments.stream_ab_test(
        views, run, "viewed_at", "treated", "dwell_seconds", end_at_stop=end_at_stop
    )


def sequential_patterns(
    spark: SparkSession, tables: str, min_support: float = 0.5, max_urls: int = 5
) -> DataFrame:
    """Mine frequent URL sequences across users, with views in 10-minute buckets, formatted like ``[a,b][a]``."""
    views = read_table(spark, tables, "page_views").withColumn(
        "visit", interval_start("viewed_at", _SECONDS_PER_VISIT)
    )
    patterns = mining.sequential_patterns(
        views, "user_id", "visit", "url", min_support, max_urls
    )
    formatted_itemsets = F.transform(
        "sequence", lambda urls: F.format_string("[%s]", F.array_join(urls, ","))
    )
    return patterns.select(
        F.array_join(formatted_itemsets, "").alias("pattern"),
        F.size(F.flatten("sequence")).alias("n_urls"),
        F.col("freq").alias("n_users"),
    )


def _sliding_windows_sql(length: int) -> str:
    return f"""
WITH ends AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, viewed_at) + to_seconds(unnest(range(2, {length} + 2, 2))) AS window_end
    FROM page_views),
windows AS (
    SELECT *, window_end - INTERVAL {length} SECOND AS window_start FROM ends WHERE window_start <= viewed_at)"""


STREAM_PAGE_COUNTS_SQL = """
SELECT date_trunc('second', viewed_at) AS interval_start, url, count(*) AS n_views FROM page_views GROUP BY ALL"""

STREAM_SLIDING_PAGE_COUNTS_SQL = f"""{_sliding_windows_sql(10)}
SELECT window_start, window_end, url, count(*) AS n_views FROM windows GROUP BY ALL"""

STREAM_ERROR_RATE_BY_ZIP_SQL = f"""{_sliding_windows_sql(30)}
SELECT window_start, window_end, zip_code, count(*) AS n_views, count(*) FILTER (status <> 200) AS n_errors,
       n_errors / n_views AS error_rate, 20 * n_errors > n_views AS alert
FROM windows WHERE status IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_ACTIVE_USERS_SQL = f"""{_sliding_windows_sql(15)}
SELECT window_start, window_end, count(DISTINCT user_id) AS n_users
FROM windows WHERE user_id IS NOT NULL GROUP BY ALL"""

STREAM_KNOWN_USERS_SQL = """
SELECT view_id, viewed_at, user_id, full_name FROM page_views JOIN people ON person_id = user_id"""
