"""Frequent itemsets, association rules and sequential patterns.

The input has one row per owner and item. Infrequent items are filtered out before each owner's items
are collected into one row, so even an owner with a third of all rows yields a small basket. This does
not change the results: a pattern can only be frequent if each of its items is.
"""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.plans.shaping import shuffle_partitions, spread
from gaugeworks.plans.skew import broadcast_if_small, allow_skew_split
from gaugeworks.plans.workspace import freeze

LONG_SEQUENCE_STEPS = 10_000
# Maximum number of items to put in an isin filter or to broadcast.
MOST_LISTED_ITEMS = 1_000


def _filter_frequent_items(
    df: DataFrame, owner: str, item: str, min_support: float
) -> tuple[DataFrame, int]:
    """Return the distinct rows with a frequent item, and the minimum owner count of a frequent pattern.

    An item's row count is an upper bound on its owner count and can be computed without shuffling the rows.
    This prefilter usually leaves few items, so only their owners are counted and the rows are filtered map-side.
    """
    distinct_df = freeze(df.dropna(subset=[owner, item]).distinct())
    min_count = math.ceil(
        Decimal(str(min_support)) * distinct_df.select(owner).distinct().count()
    )
    # A hash can be used as a literal whatever the item's type. A collision only leaves extra rows to count.
    item_hash = F.xxhash64(item)
    candidates = (
        distinct_df.groupBy(item_hash.alias("digest"))
        .count()
        .filter(F.col("count") >= min_count)
        .take(MOST_LISTED_ITEMS + 1)
    )
    within_limit = len(candidates) <= MOST_LISTED_ITEMS
    if within_limit:
        distinct_df = distinct_df.filter(
            item_hash.isin([row.digest for row in candidates])
        )
    frequent_items = allow_skew_split(
        distinct_df.groupBy(item)
        .agg(F.count_distinct(owner).alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return (
        distinct_df.join(
            broadcast_if_small(frequent_items) if within_limit else frequent_items,
            item,
            "left_semi",
        ),
        min_count,
    )


def _min_count_to_support(min_count: int, transactions: DataFrame) -> float:
    """Return the ``minSupport`` that FPGrowth and PrefixSpan round up to exactly ``min_count`` transactions."""
    return max(min_count - 0.5, 0.0) / max(transactions.count(), min_count, 1)


def frequent_itemsets(
    df: DataFrame, owner: str, item: str, min_support: float
) -> DataFrame:
    """Return the itemsets shared by at least ``min_support`` of the owners, as sorted ``items`` and ``freq``."""
    filtered_df, min_count = _filter_frequent_items(
        df.select(owner, item), owner, item, min_support
    )
    baskets = freeze(
        filtered_df.groupBy(owner)
        .agg(F.collect_list(item).alias("items"))
        .select("items")
    )
    fp_growth = FPGrowth(
        minSupport=_min_count_to_support(min_count, baskets),
        numPartitions=shuffle_partitions(df.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.withColumn(
        "items", F.sort_array("items")
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Derive association rules with a single ``consequent`` from ``(items, freq)`` rows.

    ``min_confidence`` is inclusive and is compared in decimal arithmetic, so 12 out of 15 meets 0.8.
    """
    sorted_itemsets = freeze(
        itemsets.select(F.sort_array("items").alias("items"), "freq")
    )
    exploded_df = sorted_itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    candidates = exploded_df.select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        "freq",
    )
    rules = candidates.join(
        sorted_itemsets.toDF("antecedent", "antecedent_freq"), "antecedent"
    )
    confident_rules = rules.filter(
        F.col("freq") >= F.lit(Decimal(str(min_confidence))) * F.col("antecedent_freq")
    )
    return confident_rules.withColumn(
        "confidence", F.col("freq") / F.col("antecedent_freq")
    ).drop("antecedent_freq")


def drop_redundant_steps(steps: DataFrame, max_steps: int) -> DataFrame:
    """Prune ``(owner, step, items)`` rows while preserving each owner's patterns of up to ``max_steps`` itemsets.

    A greedy earliest match uses a step only if its itemset has not occurred since the previously
    matched step. Such steps are few regardless of sequence length, and each segment of a sequence
    can be pruned independently, so no task needs all of an owner's steps.
    """
    segmented_df = steps.repartitionByRange("owner", "step").withColumn(
        "stretch", F.spark_partition_id()
    )
    itemset_window = Window.partitionBy("owner", "stretch", "items").orderBy("step")
    preceding_window = (
        Window.partitionBy("owner", "stretch")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = segmented_df.repartition("owner", "stretch").withColumn(
        "last_seen", F.lag("step").over(itemset_window)
    )
    flagged_df = flagged_df.withColumn("needed", F.isnull("last_seen"))
    for _ in range(max_steps - 1):
        last_needed_step = F.max(F.when(F.col("needed"), F.col("step"))).over(
            preceding_window
        )
        flagged_df = flagged_df.withColumn(
            "needed", F.col("needed") | (last_needed_step >= F.col("last_seen"))
        )
    return flagged_df.filter("needed").select(steps.columns)


def _prune_long_sequences(steps: DataFrame, max_steps: int) -> DataFrame:
    skewed_owners = broadcast_if_small(
        steps.groupBy("owner").count().filter(F.col("count") > LONG_SEQUENCE_STEPS)
    )
    if skewed_owners.isEmpty():
        return steps
    pruned_steps = drop_redundant_steps(
        steps.join(skewed_owners, "owner", "left_semi"), max_steps
    )
    return steps.join(skewed_owners, "owner", "left_anti").union(pruned_steps)


def sequential_patterns(
    df: DataFrame,
    owner: str,
    step: str,
    item: str,
    min_support: float = 0.5,
    max_items: int = 5,
) -> DataFrame:
    """Return each ``sequence`` of itemsets shared by at least ``min_support`` of the owners, with its ``freq``.

    An owner's items with the same ``step`` form one itemset, and itemsets are ordered by ascending step. Very
    long sequences are first pruned with :func:`drop_redundant_steps`, which does not change the results.
    """
    filtered_df, min_count = _filter_frequent_items(
        df.select(owner, step, item), owner, item, min_support
    )
    itemsets = (
        filtered_df.groupBy(owner, step)
        .agg(F.sort_array(F.collect_list(item)))
        .toDF("owner", "step", "items")
    )
    steps = _prune_long_sequences(freeze(itemsets), max_items)
    ordered_itemsets = F.sort_array(F.collect_list(F.struct("step", "items")))["items"]
    # An owner's steps are spread across tasks, so partial aggregation would only wrap each one in a list.
    steps_by_owner = steps.repartition(shuffle_partitions(df.sparkSession), "owner")
    sequences = freeze(
        steps_by_owner.groupBy("owner")
        .agg(ordered_itemsets.alias("sequence"))
        .select("sequence")
    )
    prefix_span = PrefixSpan(
        minSupport=_min_count_to_support(min_count, sequences),
        maxPatternLength=max_items,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(spread(sequences))
    return patterns.withColumn(
        "sequence", F.transform("sequence", lambda items: F.sort_array(items))
    )
