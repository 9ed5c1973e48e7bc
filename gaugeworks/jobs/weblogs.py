"""Reports on web server logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.draws import Seed
from gaugeworks.functions.text import matches_text
from gaugeworks.operators import weblogs
from gaugeworks.operators.relational import intersect_distinct, union_all
from gaugeworks.operators.sampling import sample_fraction
from gaugeworks.plans.workspace import freeze, scratch_path
from gaugeworks.sources.files import write_text
from gaugeworks.sources.tables import read_table

DAYS = (date(2024, 7, 1), date(2024, 8, 1))


def _read_logs(spark: SparkSession, tables: str, log_format: str) -> DataFrame:
    return read_table(spark, tables, "web_log_lines").filter(
        F.col("log_format") == log_format
    )


def _read_daily_logs(
    spark: SparkSession, tables: str, days: Sequence[date]
) -> list[DataFrame]:
    return [
        _read_logs(spark, tables, "tsv")
        .filter(F.col("log_day") == day)
        .select("line_id", "log_day", "line")
        for day in days
    ]


def sample_logs(
    logs: Sequence[DataFrame], output: str, fraction: float = 0.1, seed: Seed = 0
) -> DataFrame:
    """Sample non-header log lines with replacement, also writing each line to ``output`` once per draw."""
    requests = weblogs.drop_headers(union_all(logs))
    sample_df = freeze(
        sample_fraction(requests, "line_id", fraction, replace=True, seed=seed)
    )
    exploded_df = sample_df.select(
        F.explode(F.array_repeat("line", F.col("times_drawn"))).alias("line")
    )
    write_text(exploded_df, output, F.col("line"))
    return sample_df


def find_common_hosts(
    left_df: DataFrame, right_df: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Return the distinct hosts present in both logs and write them to ``output``, one per line."""
    common_hosts = freeze(
        intersect_distinct(
            weblogs.extract_hosts(left_df), weblogs.extract_hosts(right_df)
        )
    )
    write_text(common_hosts, output, F.col("host"), single_file)
    return common_hosts


def weblog_union_sample(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    days: Sequence[date] = DAYS,
    seed: Seed = 0,
) -> DataFrame:
    """Union the logs for the given days and return a 10% sample."""
    return sample_logs(
        _read_daily_logs(spark, tables, days),
        output or scratch_path(spark, "log-sample"),
        seed=seed,
    )


def weblog_same_hosts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    days: tuple[date, date] = DAYS,
    single_file: bool = False,
) -> DataFrame:
    """Return the hosts that made requests on both of the given days."""
    return find_common_hosts(
        *_read_daily_logs(spark, tables, days),
        output or scratch_path(spark, "same-hosts"),
        single_file,
    )


def access_log_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate request counts and total bytes by client IP, user and request."""
    return weblogs.access_log_stats(_read_logs(spark, tables, "combined"))


def log_file_line_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return each log file's line count, first line, and counts of substring, prefix and LIKE matches."""
    lines = read_table(spark, tables, "web_log_lines")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.min_by("line", "line_id").alias("first_line"),
        F.count_if(matches_text("line", "bytes")).alias("n_containing"),
        F.count_if(matches_text("line", "host", "starts_with")).alias("n_starting"),
        F.count_if(matches_text("line", "%GET%.html%", "like")).alias("n_like"),
    )


WEBLOG_SAME_HOSTS_SQL = f"""
SELECT split_part(line, chr(9), 1) AS host
FROM web_log_lines
WHERE log_format = 'tsv' AND contains(line, chr(9)) AND line <> '{weblogs.TSV_HEADER}'
  AND log_day IN (DATE '2024-07-01', DATE '2024-08-01')
GROUP BY host HAVING count(DISTINCT log_day) = 2"""

ACCESS_LOG_STATS_SQL = f"""
WITH parsed AS (
    SELECT regexp_extract(line, '^{weblogs.COMBINED_LINE}', ['ip', 'id', 'who', 'at', 'what', 'status', 'size']) AS g,
           g['ip'] <> '' AND g['who'] <> '"-"' AS known
    FROM web_log_lines WHERE log_format = 'combined')
SELECT if(known, g.ip, NULL) AS ip, if(known, g.who, NULL) AS user_name, if(known, g.what, NULL) AS request,
       count(*) AS n_requests,
       sum(if(regexp_full_match(g.size, '[0-9]{{1,18}}'), try_cast(g.size AS BIGINT), 0))::BIGINT AS total_bytes
FROM parsed GROUP BY 1, 2, 3"""

LOG_FILE_LINE_SEARCH_SQL = """
SELECT file_name, count(*) AS n_lines, arg_min(line, line_id) AS first_line,
       count(*) FILTER (contains(line, 'bytes')) AS n_containing,
       count(*) FILTER (starts_with(line, 'host')) AS n_starting,
       count(*) FILTER (line LIKE '%GET%.html%') AS n_like
FROM web_log_lines GROUP BY file_name"""
