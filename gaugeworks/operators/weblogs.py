"""Parsing and aggregation of web server logs with one raw ``line`` per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.relational import filter_text
from gaugeworks.plans.shaping import evaluate_once

# The header line of a tab-separated log file.
TSV_HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"

# The combined log format: client, identity, user, time, request, status, bytes, referrer, agent.
COMBINED_LINE = r'([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) "([^"]+)" "([^"]+)"'
ANONYMOUS_USER = '"-"'


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines from tab-separated logs, wherever they appear."""
    return lines.filter(F.col("line") != TSV_HEADER)


def extract_hosts(lines: DataFrame) -> DataFrame:
    """Extract the ``host`` of each request from tab-separated logs."""
    requests = filter_text(drop_headers(lines), "line", "\t")
    return requests.select(F.substring_index("line", "\t", 1).alias("host"))


def access_log_stats(lines: DataFrame) -> DataFrame:
    """Aggregate request counts and bytes by client, user and request from combined-format logs.

    Malformed lines and anonymous requests are grouped under one all-null key, so the request
    counts add up to the number of lines.
    """
    # Extract all four capture groups in one match, delimited by newlines, which none of them can contain.
    delimited_groups = F.regexp_replace(
        "line", rf"(?d)\A(?:{COMBINED_LINE})?(?s:.*)", "$1\n$3\n$5\n$7"
    )
    parsed = evaluate_once(lines, "groups", F.split(delimited_groups, "\n"))
    ip, user, request, size = (F.get("groups", index) for index in range(4))
    is_identified = (ip != "") & (user != ANONYMOUS_USER)
    keys = {"ip": ip, "user_name": user, "request": request}
    n_bytes = F.when(size.rlike(r"\A\d{1,18}\z"), size.try_cast("bigint")).otherwise(0)
    return parsed.groupBy(
        *[F.when(is_identified, value).alias(name) for name, value in keys.items()]
    ).agg(F.count("*").alias("n_requests"), F.sum(n_bytes).alias("total_bytes"))
