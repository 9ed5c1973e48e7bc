"""Check how often TF-IDF scans its term counts and which documents and terms it includes."""

import math

import pytest

from gaugeworks.jobs import documents
from gaugeworks.operators.term_weights import count_vectorize
from gaugeworks.plans.workspace import store
from tests.comparison import assert_rows_equal


def _to_document_records(*rows: tuple) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


@pytest.mark.parametrize("vocabulary", [None, ["a"]])
def test_term_counts_are_scanned_once_for_totals_and_once_for_weights(
    spark, make_tables, monkeypatch, vocabulary
):
    n_read = spark.sparkContext.accumulator(0)
    n_stored = []

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def spy_store(df, label):
        stored_df = store(df, label)
        n_stored.append(stored_df.count())
        return stored_df.mapInArrow(count_rows, stored_df.schema)

    monkeypatch.setattr(documents, "store", spy_store)
    tables_dir = make_tables(documents=_to_document_records((1, "a b"), (2, "a")))
    assert_rows_equal(
        documents.vocabulary_tf_idf(spark, tables_dir, vocabulary),
        [(1, "a", 0, 1, 0.0), (2, "a", 0, 1, 0.0)],
    )
    assert n_read.value == 2 * n_stored[0]


@pytest.mark.parametrize(("vocabulary", "index"), [(None, 0), (["", "a"], 1)])
def test_counts_non_null_texts_with_duplicate_or_null_ids(
    spark, make_tables, vocabulary, index
):
    docs = _to_document_records(
        (1, "a A"), (1, "a A"), (1, "a b"), (None, "a"), (2, ""), (3, " \n"), (4, None)
    )
    assert_rows_equal(
        documents.vocabulary_tf_idf(spark, make_tables(documents=docs), vocabulary),
        [
            (doc_id, "a", index, tf, tf * math.log(7 / 5))
            for doc_id, tf in ((1, 2), (1, 2), (1, 1), (None, 1))
        ],
    )


@pytest.mark.parametrize(
    ("texts", "vocabulary"),
    [([], None), ([None], ["a"]), (["a a"], None), (["a", "a"], [])],
)
def test_empty_corpus_or_vocabulary_returns_no_weights(
    spark, make_tables, texts, vocabulary
):
    assert_rows_equal(
        documents.vocabulary_tf_idf(
            spark,
            make_tables(documents=_to_document_records(*enumerate(texts))),
            vocabulary,
        ),
        [],
    )


def test_vocabulary_reaches_size_limit_with_more_terms_than_documents(
    spark, make_tables
):
    words = [f"{n:05}" for n in range(10_005)]
    text = " ".join(words * 2)
    actual = documents.vocabulary_tf_idf(
        spark,
        make_tables(documents=_to_document_records((1, text), (2, text), (3, ""))),
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, words[n], n, 2, 2 * math.log(4 / 3))
            for doc_id in (1, 2)
            for n in range(10_000)
        ],
    )


@pytest.mark.parametrize("vocabulary", [None, ["", "a"]])
def test_empty_string_is_a_regular_term_without_a_marker(frame, vocabulary):
    counts_df = frame(
        "id int, term string, tf int", (1, "", 3), (1, "a", 1), (2, "a", 1), (2, "b", 1)
    )
    actual = count_vectorize(counts_df, size=2, vocabulary=vocabulary)
    assert_rows_equal(
        actual.select("id", "term", "term_index", "n_texts"),
        [(1, "", 0, 1), (1, "a", 1, 2), (2, "a", 1, 2)],
    )
