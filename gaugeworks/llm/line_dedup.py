"""Remove boilerplate lines that appear on too large a fraction of a host's pages.

The threshold is relative to each host, so footers are removed from small and large sites alike,
while a sentence that many sites each quote once is kept everywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName, as_column
from gaugeworks.functions.arrays import bind
from gaugeworks.functions.text import WHITESPACE
from gaugeworks.llm.support.rows import unwrap_rows, wrap_rows
from gaugeworks.plans.skew import broadcast_if_small


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if it has none. Useful for pages without a host column."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_hashes() -> Column:
    """Hash each line after trimming surrounding whitespace. Blank lines map to null."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``(host, line)`` pairs to drop. Both counts use partial aggregation, which avoids hot keys."""
    host_counts = (
        pages.groupBy("host")
        .agg(F.count("*").alias("host_pages"))
        .filter(F.col("host_pages") >= min_pages)
    )
    lines = pages.select(
        "host", F.explode(F.array_distinct(_line_hashes())).alias("line")
    ).dropna(subset=["line"])
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats = frequent_lines.join(broadcast_if_small(host_counts), "host")
    return line_stats.filter(F.col("pages") / F.col("host_pages") > max_ratio).select(
        "host", "line"
    )


def remove_boilerplate(
    docs: DataFrame,
    host: ColumnOrName = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    text: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` of them.

    Lines are split on LF and compared after trimming whitespace; blank lines are kept. A line counts
    once per page, and all its occurrences are removed. ``n_lines`` is the original line count and
    ``n_dropped_lines`` the number removed; both overwrite existing columns of the same name.

    Every row is returned and counts as a page, including duplicates and rows without text. Null text
    stays null, and pages with a null host are treated as one host. A line at exactly ``max_ratio``
    is kept. Only line hashes are shuffled, unless the table of lines to drop is too large to
    broadcast, in which case the texts are shuffled too.
    """
    host_key = F.struct(as_column(host).alias("name"))
    pages = wrap_rows(
        docs,
        host=host_key,
        text=text,
        content=F.xxhash64(text),
        size=F.octet_length(text),
    )
    page_key = ["host", "content", "size"]
    lines = pages.select(
        *page_key, F.posexplode(_line_hashes()).alias("number", "line")
    )
    boilerplate = lines.join(
        broadcast_if_small(_find_boilerplate_lines(pages, max_ratio, min_pages)),
        ["host", "line"],
    )
    lines_to_drop = broadcast_if_small(
        boilerplate.groupBy(page_key).agg(F.collect_set("number").alias("dropped"))
    )

    def rebuild_text(page_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(page_lines) - 1), "dropped"
        )
        return F.concat_ws(
            "\n", F.transform(kept_indices, lambda index: page_lines[index])
        )

    output_columns = {
        text: F.when(F.isnull("dropped"), F.col("text")).otherwise(
            bind(F.split("text", "\n"), rebuild_text)
        ),
        "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast(
            "bigint"
        ),
        "n_dropped_lines": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    return unwrap_rows(pages.join(lines_to_drop, page_key, "left"), output_columns)
