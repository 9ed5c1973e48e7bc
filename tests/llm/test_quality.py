"""Tests for quality counts against a Python reference, and for thresholds per language and source."""

import re
from collections import Counter

from gaugeworks.llm.quality import (
    QualityPolicy,
    evaluate_quality,
    keep_good_documents,
    with_quality_counts,
)
from gaugeworks.llm.queries import quality_verdicts
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.llm.plain import split_words


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def with_symbols(text):
    return text.replace(" ", " $")


def with_long_words(text):
    return re.sub(r"(\S+) (\S+) ", r"\1\2 ", text)


def test_counts_match_python_reference(spark, stored, sample):
    boundary_texts = [
        " ".join(["a b c d e", *map(str, range(n)), "a b c d e"]) for n in (39, 40)
    ]
    rows = (
        sample("documents")
        + edge_case_documents()
        + documents([*boundary_texts, "x x x x x", "x x x x x x"], 10**6)
    )
    result_df = quality_verdicts(spark, stored(rows))
    assert_rows_equal(
        result_df.drop("kept", "broken_rules"),
        [(row[0], *expected_quality_counts(row[1])) for row in rows],
    )
    assert (
        result_df.filter(
            "kept IS NULL OR kept != (NOT base_failed AND broken_rules = '')"
        ).count()
        == 0
    )
    assert "NestedLoop" not in physical_plan(result_df)


def test_predictions_agree_with_held_out_labels(spark, sample_dir, sample):
    predictions = dict(
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label, _ in sample("labels")
        if doc_id in predictions
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(cluttered):
    plain_text = generate_text("plain", 300)
    symbol_text = with_symbols(plain_text)
    long_word_text = with_long_words(plain_text)
    rows = documents([generate_text(n, 200) for n in range(80)], 100, "en", "news")
    rows += documents(
        [with_symbols(generate_text(n, 200)) for n in range(35)], 200, "en", None
    )
    rows += documents(
        [with_long_words(generate_text(n, 400)) for n in range(35)], 300, "de", "news"
    )
    cases = [
        (plain_text, "en", "news"),
        (symbol_text, "en", "news"),
        (symbol_text, "en", None),
        (symbol_text, "en", "tiny"),
    ]
    cases += [
        (long_word_text, "en", "news"),
        (long_word_text, "de", "tiny"),
        (plain_text, None, None),
    ]
    rows += [(doc_id, *case, 0) for doc_id, case in enumerate(cases)]
    results = evaluate_quality(cluttered(rows)).sort("doc_id").collect()
    assert [result.kept for result in results[:7]] == [
        True,
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    assert (results[1].broken_rules, results[4].broken_rules) == (
        ["symbols"],
        ["word_length"],
    )
    assert all(result.kept for result in results[7:])


def test_fewer_sketch_tasks_produce_same_results(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(8)
    assert_rows_equal(
        evaluate_quality(docs, policy=QualityPolicy(sketch_tasks=2)),
        evaluate_quality(docs),
    )


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(cluttered):
    valid_rows = (
        documents([generate_text(n, 100) for n in range(20)])
        + edge_case_documents()[-5:-1]
    )
    invalid_rows = [
        (0, with_symbols(generate_text("junk", 100)), "en", "a", 0),
        (None, "short", None, None, None),
    ]
    assert_rows_equal(
        keep_good_documents(
            cluttered(valid_rows + invalid_rows + documents([None, ""], 50))
        ),
        cluttered(valid_rows),
    )


def test_handles_tables_without_valid_documents(spark, stored):
    assert quality_verdicts(spark, stored([])).count() == 0
    assert_rows_equal(
        quality_verdicts(spark, stored(documents([None]))),
        [(0, 0, 0, 0, 0, 0, True, False, "")],
    )


def test_quality_counts_avoid_python_udfs_and_shuffles(frame):
    assert not re.search(
        "Python|Arrow|Exchange",
        physical_plan(with_quality_counts(frame("text string", "a").coalesce(1))),
    )
