"""Quality filters with thresholds learned per language and source, using only DataFrame operations.

Typical values vary by group: German words are longer than English ones, and a shell scripting
forum is full of symbols. Each metric is therefore summarised per group in a quantile sketch, built
per task and merged by Spark. A document fails a rule if it is an outlier within its own group.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.arrays import bind
from gaugeworks.functions.numbers import safe_divide
from gaugeworks.functions.text import split_on_whitespace
from gaugeworks.llm.support.rows import text_or_empty, wrap_rows
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.plans.workspace import store

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualityRule:
    """An upper bound on the ratio of two ``COUNT_COLUMNS``, plus a lower bound if ``two_sided``.

    A group's spread has a floor of ``least_spread``, so a uniform group does not reject every
    deviation, and a floor of ``noise / sqrt(denominator)``, because short texts have higher variance.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    noise: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return this rule's metric for each document."""
        return safe_divide(self.numerator, self.denominator)

    def is_broken(self, quartiles: Column, tolerance: float) -> Column:
        """Check whether the metric is more than ``tolerance`` spreads from the group median.

        The spread is the distance from the median to the nearer quartile, so outliers on one side cannot inflate it.
        """
        q1, median, q3 = (quartiles[i] for i in range(3))
        sampling_noise = safe_divide(F.lit(self.noise), F.sqrt(self.denominator))
        spread = F.greatest(
            F.least(q3 - median, median - q1), F.lit(self.least_spread), sampling_noise
        )
        deviation = self.value() - median
        return (F.abs(deviation) if self.two_sided else deviation) > tolerance * spread


QUALITY_RULES = (
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        least_spread=0.15,
        noise=1.5,
        two_sided=True,
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.0125, noise=0.125),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.04, noise=0.1
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", least_spread=0.0225, noise=0.5
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Rules and thresholds for evaluating document quality.

    Texts with fewer than ``min_words`` words, or more than ``max_repeat_percent`` of their words in
    repeated n-grams, always fail and are excluded from the sketches. A group with fewer than
    ``min_group_size`` remaining documents falls back to its parent group's sketch. Rows are coalesced
    to at most ``sketch_tasks`` partitions, which limits how many sketches one task has to merge.
    """

    rules: Sequence[QualityRule] = QUALITY_RULES
    tolerance: float = 8.0
    min_words: int = 10
    max_repeat_percent: int = 20
    min_group_size: int = 30
    sketch_accuracy: int = 10_000
    sketch_tasks: int = 1024


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text."""

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", *[words[start + i] for i in range(REPEAT_WINDOW)])

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda text, i: F.struct(text.alias("window"), i.alias("first"))
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), get_ngram)
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind(ngrams, count_from_ngrams)
    ).otherwise(0)


def with_quality_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS``. Words are split on ASCII whitespace; blank lines are ignored."""
    other_columns = [name for name in df.columns if name != "text"]
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    tokenized_df = df.withColumns(
        {"words": split_on_whitespace("text"), "lines": lines}
    )
    counts = (
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _count_repeated_words(F.col("words")),
        F.size("lines"),
    )
    return tokenized_df.select(
        *other_columns,
        *[
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts)
        ],
    )


def _with_quartiles(
    counts_df: DataFrame, groups: list[str], policy: QualityPolicy
) -> DataFrame:
    """Join each row to the ``quartiles`` of every metric from its most specific group that is large enough."""
    sketches = [
        F.percentile_approx(
            rule.value(), [0.25, 0.5, 0.75], policy.sketch_accuracy
        ).alias(rule.name)
        for rule in policy.rules
    ]
    group_values = F.array(*[F.col(name).cast("string") for name in groups]).cast(
        "array<string>"
    )
    scopes = {
        depth: F.slice(group_values, 1, depth) for depth in range(len(groups), -1, -1)
    }
    eligible_df = counts_df.filter(~F.col("base_failed")).coalesce(policy.sketch_tasks)
    exploded_df = eligible_df.withColumn("scope", F.explode(F.array(*scopes.values())))
    group_stats = exploded_df.groupBy("scope").agg(
        F.count("*").alias("size"), F.struct(*sketches).alias("quartiles")
    )
    is_corpus = F.size("scope") == 0
    valid_stats = broadcast_if_small(
        group_stats.filter((F.col("size") >= policy.min_group_size) | is_corpus).drop(
            "size"
        )
    )
    joined_df, quartile_columns = counts_df, []
    for depth in range(len(groups), 0, -1):
        quartile_columns.append(f"found_{depth}")
        joined_df = joined_df.join(
            valid_stats.toDF("scope", quartile_columns[-1]),
            scopes[depth] == F.col("scope"),
            "left",
        ).drop("scope")
    corpus_quartiles = valid_stats.filter(is_corpus).select("quartiles").scalar()
    return joined_df.select(
        *counts_df.columns,
        F.coalesce(*quartile_columns, corpus_quartiles).alias("quartiles"),
    )


def _apply_quality_rules(
    docs: DataFrame,
    key: Column,
    text: str,
    groups: Sequence[str],
    policy: QualityPolicy,
) -> DataFrame:
    group_columns = [f"group_{i}" for i in range(len(groups))]
    input_df = docs.select(key, text_or_empty(text), *groups).toDF(
        "key", "text", *group_columns
    )
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = store(with_quality_counts(input_df), "quality-counts")
    flagged_df = counts_df.withColumn(
        "base_failed", (F.col("n_words") < policy.min_words) | too_repetitive
    )
    violations = {
        rule.name: rule.is_broken(F.col("quartiles")[rule.name], policy.tolerance)
        for rule in policy.rules
    }
    is_kept = ~reduce(operator.or_, violations.values(), F.col("base_failed"))
    broken_rules = F.array_compact(
        F.array(
            *[F.when(is_violated, name) for name, is_violated in violations.items()]
        )
    )
    enriched_df = _with_quartiles(flagged_df, group_columns, policy)
    return enriched_df.select(
        "key",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        broken_rules.alias("broken_rules"),
    )


def evaluate_quality(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``COUNT_COLUMNS``, ``base_failed`` and ``kept`` flags, and ``broken_rules`` names.

    ``groups`` lists the grouping columns from coarsest to finest, and null forms its own group. The
    texts are read once and never shuffled; even a very large group needs only one sketch per task.

    Null or empty text has no words and fails, and long texts are not truncated. Every row is evaluated
    separately and counts toward the sketches, even with a null or duplicate id. A value exactly at
    a threshold passes. Other columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(
        docs, F.col(id_column), text, groups, policy
    ).withColumnRenamed("key", id_column)


def keep_good_documents(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return rows that pass :func:`evaluate_quality`, with all columns. Rows sharing an id are evaluated separately."""
    key = F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text, F.to_json(F.struct(*groups))).alias("content"),
    )
    rejected_keys = broadcast_if_small(
        _apply_quality_rules(docs, key, text, groups, policy)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return (
        wrap_rows(docs, key=key).join(rejected_keys, "key", "left_anti").select("row.*")
    )
