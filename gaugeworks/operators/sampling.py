"""Random samples and splits that depend only on each row's unique ``key`` and the seed.

Each sampled row appears once, with the number of times it was drawn in ``times_drawn``.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.draws import Seed, normal, poisson, random_bits, uniform
from gaugeworks.functions.numbers import safe_divide
from gaugeworks.operators.ordering import with_row_number
from gaugeworks.operators.relational import union_tagged
from gaugeworks.plans.shaping import expand_ranges

Fractions = float | Mapping[object, float]


def _draw_count(key: str, fraction: float, replace: bool, seed: Seed) -> Column:
    if replace:
        return poisson(key, mean=fraction, seed=seed)
    return (uniform(key, seed=seed) < fraction).cast("int")


def _per_stratum(
    stratum: str, fractions: Fractions, build_expr: Callable[[float], Column]
) -> Column:
    """Apply ``build_expr`` to the sampling fraction of each row's stratum. Strata without a fraction get 0."""
    if not isinstance(fractions, Mapping):
        return build_expr(fractions)
    cases = [
        F.when(F.col(stratum).eqNullSafe(value), build_expr(fraction))
        for value, fraction in fractions.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def _exact_sample_size(fraction: float) -> Column:
    """Multiply ``_rows`` by ``fraction`` in decimal arithmetic, since doubles can overshoot an exact integer result."""
    return F.lit(Decimal(str(fraction))) * F.col("_rows")


def _sample_exact(
    df: DataFrame,
    key: str,
    strata: list[str],
    sample_size: Column,
    replace: bool,
    seed: Seed,
) -> DataFrame:
    """Draw ``sample_size`` rows from each stratum. The expression may reference the stratum's row count, ``_rows``.

    Rows are numbered by stratum, in random order within each. Sampling then only has to pick row
    numbers, so a stratum of any size is distributed across all tasks.
    """
    numbered_df = with_row_number(
        df, [*strata, random_bits(key, seed=seed), key], "_place"
    )
    stratum_ranges = numbered_df.groupBy(*strata).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    sample_size = sample_size if replace else F.least(sample_size, F.col("_rows"))
    draw_ranges = stratum_ranges.filter("_rows > 0").select(
        "_first",
        "_rows",
        F.lit(1).alias("_one"),
        sample_size.cast("bigint").alias("_size"),
    )
    draws = expand_ranges(draw_ranges, "_one", "_size", "_draw")
    offset = (
        F.pmod(random_bits("_first", "_draw", seed=seed), F.col("_rows"))
        if replace
        else F.col("_draw") - 1
    )
    draw_counts = draws.groupBy((F.col("_first") + offset).alias("_place")).agg(
        F.count("*").cast("int").alias("times_drawn")
    )
    # Force a sort-merge join: Spark estimates the draws' size from the few range rows and would broadcast them.
    return numbered_df.join(draw_counts.hint("merge"), "_place").drop("_place")


def sample_fraction(
    df: DataFrame,
    key: str,
    fraction: float = 0.1,
    replace: bool = False,
    seed: Seed = 0,
) -> DataFrame:
    """Sample each row independently, with an expected draw count of ``fraction``."""
    return df.withColumn(
        "times_drawn", _draw_count(key, fraction, replace, seed)
    ).filter("times_drawn > 0")


def sample_n(
    df: DataFrame, key: str, n: int, replace: bool = False, seed: Seed = 0
) -> DataFrame:
    """Take a sample of exactly ``n`` draws. Without replacement, ``n`` is capped at the row count."""
    return _sample_exact(df, key, [], F.lit(n), replace, seed)


def sample_stratified(
    df: DataFrame,
    key: str,
    stratum: str,
    fractions: Fractions,
    replace: bool = False,
    seed: Seed = 0,
) -> DataFrame:
    """Like :func:`sample_fraction`, with a single fraction or one per stratum. Null is its own stratum."""
    draw_count = _per_stratum(
        stratum, fractions, lambda fraction: _draw_count(key, fraction, replace, seed)
    )
    return df.withColumn("times_drawn", draw_count).filter("times_drawn > 0")


def sample_stratified_exact(
    df: DataFrame,
    key: str,
    stratum: str,
    fractions: Fractions,
    replace: bool = False,
    seed: Seed = 0,
) -> DataFrame:
    """Take exactly ``ceil(fraction * row count)`` draws from each stratum."""
    sample_size = _per_stratum(
        stratum, fractions, lambda fraction: F.ceil(_exact_sample_size(fraction))
    )
    return _sample_exact(df, key, [stratum], sample_size, replace, seed)


def stratum_shares(stratum: str, **samples: DataFrame) -> DataFrame:
    """Return each stratum's proportion of the draws in each named sample, as ``(sample, stratum, share)`` rows."""
    draws = union_tagged(
        "sample",
        **{name: df.select(stratum, "times_drawn") for name, df in samples.items()},
    )
    counts = draws.groupBy("sample", stratum).agg(F.sum("times_drawn").alias("n"))
    totals = counts.groupBy("sample").agg(F.sum("n").alias("total"))
    return counts.join(totals, "sample").select(
        "sample", stratum, safe_divide("n", "total").alias("share")
    )


def split_train_test(
    df: DataFrame, *keys: str, test_share: float, seed: Seed = 0, name: str = "held_out"
) -> DataFrame:
    """Add a boolean column that assigns each row to the test set with probability ``test_share``."""
    return df.withColumn(name, uniform(*keys, seed=f"{seed}/{name}") < test_share)


def random_normal_table(
    df: DataFrame, key: str, n_columns: int, seed: Seed = 0
) -> DataFrame:
    """Generate independent standard normal columns ``z0``, ``z1``, etc. for each key."""
    return df.select(
        key, *[normal(key, seed=f"{seed}/{i}").alias(f"z{i}") for i in range(n_columns)]
    )
