"""Tests for the backoff automaton, using the smoothing formula applied to n-gram counts as the reference."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeworks.llm.language_model import score_documents
from gaugeworks.llm.queries import language_model_scores
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, edited, edge_case_documents, generate_text
from tests.llm.plain import ascii_lower, split_words


def expected_scores(rows, is_held_out, order, smoothing):
    tokenized_docs = [
        (row[0], [None, *split_words(ascii_lower(row[1])), None]) for row in rows
    ]

    def extract_ngrams(tokens):
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for ngram in extract_ngrams(tokens)
    ]
    counts = Counter(ngram[n:] for ngram in train_ngrams for n in range(len(ngram)))
    unigram_denominator = (
        len(train_ngrams) + sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_denominator
        return (counts[ngram] + smoothing * estimate_probability(ngram[1:])) / (
            counts[ngram[:-1]] + smoothing
        )

    for doc_id, tokens in tokenized_docs:
        ngrams = extract_ngrams(tokens)
        scores = [
            math.fsum(math.log10(estimate_probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        ]
        yield doc_id, is_held_out(doc_id), len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), len(train_ngrams), *scores


def test_query_matches_reference_on_sample(spark, sample_dir, sample):
    expected = expected_scores(
        sample("documents"),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
        3,
        500,
    )
    assert_rows_equal(language_model_scores(spark, sample_dir), expected)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_single_model_with_small_blocks_and_edge_cases(cluttered, order):
    rows = edge_case_documents() + documents(
        [edited(generate_text(n % 5, 300), n, 9) for n in range(40)]
    )
    scores_df = score_documents(
        cluttered(rows), F.col("doc_id") % 4 == 0, order, 2.0, block_bytes=5000
    )
    assert_rows_equal(
        scores_df,
        expected_scores(
            rows, lambda doc_id: doc_id is None or doc_id % 4 == 0, order, 2.0
        ),
    )


def test_word_order_affects_model_score_but_not_base_score(cluttered):
    text = generate_text("fluent", 200)
    rows = documents(
        [text, " ".join(text.split()[::-1]), *[edited(text, n, 20) for n in range(30)]]
    )
    original_doc, reversed_doc = (
        score_documents(cluttered(rows), F.col("doc_id") < 2)
        .filter("held_out")
        .sort("doc_id")
        .collect()
    )
    assert original_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert reversed_doc.score < original_doc.base_score < original_doc.score - 100


def test_handles_empty_training_set(spark, cluttered, stored):
    scores_df = score_documents(cluttered(documents(["a b", None])), F.lit(True))
    assert_rows_equal(
        scores_df, [(0, True, 3, 0, 0, 0.0, 0.0), (1, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert language_model_scores(spark, stored([])).count() == 0
