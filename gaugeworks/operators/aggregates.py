"""Counts, means and summary statistics. All of them use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import finite_or_null, is_finite
from gaugeworks.functions.text import split_on_whitespace, split_words
from gaugeworks.operators.ordering import with_row_number, with_row_number_per_key
from gaugeworks.sources.files import from_rows


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count rows per key, including null keys. With no keys, count the whole table."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def explode_words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Explode each ``line`` into one row per ``word``.

    With ``drop_empty``, split on any whitespace and omit empty words.
    """
    words = split_on_whitespace("line") if drop_empty else split_words("line")
    return lines.withColumn("word", F.explode(words)).drop("line")


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return the count ``n`` of each ``word`` in the ``line`` column."""
    return count_by(explode_words(lines, drop_empty), "word")


def sorted_word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Return word counts with a ``position`` by descending frequency, breaking ties in code point order."""
    return with_row_number(word_count(lines, drop_empty), [F.desc("n"), "word"])


def sum_numeric_tokens(lines: DataFrame) -> DataFrame:
    """Return one row with the count and exact sum of the integer tokens in ``line``, and the count of other tokens."""
    tokens = lines.select(F.explode(split_on_whitespace("line")).alias("token"))
    number = F.when(
        F.col("token").rlike(r"\A-?[0-9]{1,18}\z"), F.col("token").try_cast("bigint")
    )
    return tokens.select(number.alias("number")).agg(
        F.count("number").alias("n_numbers"),
        F.coalesce(F.sum(F.col("number").cast("decimal(38,0)")), F.lit(0)).alias(
            "total"
        ),
        (F.count("*") - F.count("number")).alias("n_other"),
    )


def product(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Return the count of finite values per key and their ``product``, which is null if there are none.

    Depending on row order, a partial product can overflow or underflow even if the final result is
    in range. Groups at risk fall back to a sum of logarithms.
    """
    value = finite_or_null(F.col(column).cast("double"))
    raw_product = F.product(value)
    log_abs = F.log(F.abs(value))
    sign = 1 - 2 * F.count_if(value < 0).bitwiseAND(1)
    is_in_range = F.sum(F.abs(log_abs)) < 700
    result = (
        F.when(F.bool_or(value == 0), 0.0)
        .when(is_in_range, raw_product)
        .otherwise(sign * F.exp(F.sum(log_abs)))
    )
    return df.groupBy(*keys).agg(
        F.count(value).alias("n_factors"), result.alias("product")
    )


def group_avg(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Return ``n_rows`` per key, along with the ``total`` and ``mean`` of the finite values."""
    value = finite_or_null(column)
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.sum(value).alias("total"),
        F.avg(value).alias("mean"),
    )


def group_avg_sorted(
    df: DataFrame, column: str, key: str, by_mean: bool = True
) -> DataFrame:
    """Return :func:`group_avg` with a ``position`` by ascending mean or key, nulls first.

    Means are compared at six decimal places so that floating-point summation order cannot affect ties.
    """
    return with_row_number(
        group_avg(df, column, key), [F.round("mean", 6), key] if by_mean else [key]
    )


def group_collect(
    df: DataFrame,
    key: str,
    column: str,
    page_size: int = 100_000,
    row_id: str | None = None,
) -> DataFrame:
    """Collect each key's sorted values, including duplicates, into ``(key, page, values)`` rows.

    Values are split into zero-indexed pages of at most ``page_size``. The sort is partitioned by
    value as well as by key, so no task holds more than a page of any key. Pass ``row_id`` to also
    spread the duplicates of a heavily skewed value across partitions.
    """
    sort_keys = [column] if row_id is None else [column, row_id]
    numbered = with_row_number_per_key(
        df.select(key, *sort_keys).dropna(subset=[column]), key, sort_keys, "_place"
    )
    page = F.expr(f"(_place - 1) div {int(page_size)}").alias("page")
    return numbered.groupBy(key, page).agg(
        F.sort_array(F.collect_list(column)).alias("values")
    )


def merge_pages(pages: DataFrame, key: str) -> DataFrame:
    """Merge the pages from :func:`group_collect` into one ``values`` array per key, which must fit in one row."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "values")))
    return pages.groupBy(key).agg(F.flatten(sorted_pages["values"]).alias("values"))


def bucket_of(column: str, width: int, mode: str) -> Column:
    """Round a number to a multiple of ``width``, either toward zero (``trunc``) or to the nearest (``round``)."""
    index_by_mode = {
        "trunc": F.col(column) / width,
        "round": F.floor(F.col(column) / width + 0.5),
    }
    if mode not in index_by_mode:
        raise ValueError(f"mode must be one of {list(index_by_mode)}, not {mode!r}")
    return F.try_multiply(index_by_mode[mode].try_cast("bigint"), F.lit(width))


def compute_histogram(
    df: DataFrame, column: str, width: int, modes: Sequence[str] = ("trunc",)
) -> DataFrame:
    """Return the count ``n`` and ``position`` of each bucket per :func:`bucket_of` mode, null bucket first."""
    buckets = [
        F.struct(
            F.lit(mode).alias("mode"), bucket_of(column, width, mode).alias("bucket")
        )
        for mode in modes
    ]
    counts = count_by(df.select(F.inline(F.array(*buckets))), "mode", "bucket")
    return with_row_number_per_key(counts, "mode", ["bucket"])


def compute_audit_counts(
    df: DataFrame, size_filter: Column, **conditions: Column
) -> DataFrame:
    """Return one row with a count per named condition and the total size of the lines matching ``size_filter``.

    Runs in a single pass and uses aggregates rather than accumulators, so task retries cannot double-count.
    """
    sizes = {"n_chars": F.length("line"), "n_bytes": F.octet_length("line")}
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        *[
            F.coalesce(F.sum(F.when(size_filter, size)), F.lit(0)).alias(name)
            for name, size in sizes.items()
        ],
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: count, exact distinct count, mean, stddev, min and max of finite values."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")
        )
        for name in columns
    ]
    unpivoted = df.select(F.inline(F.array(*structs))).filter(is_finite("value"))
    placeholders = from_rows(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value double",
    )
    return (
        unpivoted.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.count_distinct("value").alias("n_distinct"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
