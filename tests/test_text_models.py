"""Test text classifiers on the sample documents, and embeddings and LDA on a synthetic corpus with known topics."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from gaugeworks.jobs import documents
from gaugeworks.learning import text_models
from gaugeworks.learning.fitting import load_model, save_and_reload_model
from gaugeworks.learning.word_vectors import (
    WordVectors,
    count_words,
    learn_word_vectors,
)
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal
from tests.points import area_under_roc

TOPIC_WORDS = [
    "ash beech birch elm oak pine".split(),
    "bass carp cod eel pike trout".split(),
]


@pytest.fixture(scope="module")
def themed_texts() -> list[dict]:
    sample_words = random.Random(0).choices
    return [
        {"doc_id": n, "text": "The " + " ".join(sample_words(TOPIC_WORDS[n % 2], k=40))}
        for n in range(400)
    ]


def _training_auc(predictions: pd.DataFrame, records) -> float:
    assert sorted(predictions.doc_id) == sorted(
        row["doc_id"] for row in records("documents") if row["text"] is not None
    )
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    labelled = predictions.merge(
        pd.DataFrame(records("labels")).query("quality in (0, 1)")
    )
    return area_under_roc(labelled.probability, labelled.quality)


def test_cross_validation_selects_best_model(spark, tables, records, reports):
    actual = documents.text_classifier_cross_validated(spark, tables).toPandas()
    best = max(reports["cross_validation"], key=lambda trial: trial["cv_auc"])
    assert len(reports["cross_validation"]) == 6 and actual[
        list(best)
    ].drop_duplicates().to_dict("records") == [best]
    assert best["cv_auc"] >= 0.7 and _training_auc(actual, records) >= 0.75


def test_saved_model_scores_raw_text(spark, tables, records, frame, tmp_path):
    actual = documents.text_classifier_saved_model(
        spark, tables, str(tmp_path)
    ).toPandas()
    assert _training_auc(actual, records) >= 0.8
    assert len(load_model(spark, Pipeline, f"{tmp_path}/definition").getStages()) == 3
    docs_df = frame("id int, text string", (1, "The cat, the"), (2, " cat,\tTHE the"))
    first, second = text_models.classify_text(
        load_model(spark, PipelineModel, f"{tmp_path}/trained"), docs_df
    ).collect()
    assert first.probability == second.probability


def test_classifier_runs_after_tf_idf_in_same_session(spark, make_tables, frame):
    documents.vocabulary_tf_idf(
        spark, make_tables(documents=[{"doc_id": 1, "text": "a"}])
    )
    docs_df = frame("id int, text string, label int", (1, "a", 0), (2, "b", 1))
    model = text_models.train_text_classifier(
        text_models.text_classifier(max_iterations=3), docs_df
    )
    assert_rows_equal(
        text_models.classify_text(model, docs_df).select("id", "prediction"),
        [(1, 0), (2, 1)],
    )


def test_words_from_same_topic_are_nearest_neighbours(
    spark, make_tables, themed_texts, frame, tmp_path
):
    tables_dir = make_tables(
        documents=[*themed_texts, {"doc_id": -1, "text": ""}, {"doc_id": -2}]
    )
    result_df = documents.word_embeddings(
        spark, tables_dir, word="Oak", output=f"{tmp_path}/words"
    )
    rows_by_kind = dict(list(result_df.toPandas().groupby("kind")))
    assert set(rows_by_kind["neighbour"].word) == set(TOPIC_WORDS[0]) - {"oak"}
    word_vectors = rows_by_kind["word"].set_index("word").vector
    doc_vectors = rows_by_kind["document"].set_index("doc_id").vector
    np.testing.assert_allclose(
        doc_vectors[0],
        np.mean(
            [word_vectors[word] for word in themed_texts[0]["text"].lower().split()],
            axis=0,
        ),
        atol=1e-6,
    )
    assert len(doc_vectors) == 401 and not any(doc_vectors[-1])
    reloaded = load_model(spark, WordVectors, f"{tmp_path}/words")
    unseen_vectors_df = reloaded.text_means(
        frame("id int, text string", (1, "COD unheard"))
    )
    assert_rows_equal(
        unseen_vectors_df, [(1, [value / 2 for value in word_vectors["cod"]])]
    )


def test_rejects_out_of_vocabulary_query_word_before_training(
    spark, make_tables, themed_texts, monkeypatch
):
    monkeypatch.delattr(documents, "learn_word_vectors")
    with pytest.raises(ValueError, match="fewer than 5 times"):
        documents.word_embeddings(
            spark, make_tables(documents=themed_texts), word="unheard"
        )


def test_trains_vectors_for_large_vocabulary_without_broadcast(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    docs_df = spark.range(0, 130_000, 1, 8).selectExpr(
        "id", "format_string('a%d b%d', id, id) AS text"
    )
    vectors = learn_word_vectors(docs_df, count_words(docs_df, min_count=1), size=4)
    assert vectors.words.where("size(vector) = 4").count() == 260_000


@pytest.mark.parametrize(("optimizer", "prior"), [("online", None), ("em", 1.1)])
def test_lda_recovers_topics_and_scores_unseen_documents_after_reload(
    frame, themed_texts, tmp_path, optimizer, prior
):
    docs_df = frame(
        "id bigint, text string", *[tuple(row.values()) for row in themed_texts]
    )
    lda = text_models.train_lda(
        docs_df,
        ["the"],
        2,
        30,
        optimizer=optimizer,
        terms_per_topic=6,
        document_prior=prior,
    )
    terms = lda.terms.toPandas()
    assert (
        sorted(terms.groupby("topic").term.apply(sorted)) == TOPIC_WORDS
        and 6 < lda.perplexity < 8
    )
    unseen_df = frame("id bigint, text string", (1, "Oak, elm and pine. " * 9))
    reloaded = save_and_reload_model(docs_df.sparkSession, lda.model, str(tmp_path))
    assert_rows_equal(
        text_models.infer_topic_mixtures(reloaded, unseen_df),
        text_models.infer_topic_mixtures(lda.model, unseen_df),
    )
    assert (
        text_models.infer_topic_mixtures(reloaded, unseen_df)
        .first()
        .mixture[terms.set_index("term").topic["oak"]]
        > 0.9
    )
    bound = text_models.compute_likelihood_bound(reloaded, docs_df)
    assert bound < lda.log_likelihood and (
        optimizer == "em" or bound > 1.2 * lda.log_likelihood
    )


def test_lda_trains_on_every_document(frame):
    words = [first + second for first in "bcdfg" for second in "qxzjkw"]
    docs_df = frame(
        "id bigint, text string",
        *[(n, f"{word} " * 200) for n, word in enumerate(words)],
    )
    weights = (
        text_models.train_lda(docs_df, [], k=2, terms_per_topic=30)
        .terms.toPandas()
        .groupby("term")
        .weight.max()
    )
    assert len(weights) == 30 and weights.min() > 0.02


def test_topic_model_job(spark, make_tables, themed_texts):
    actual = documents.topic_model(
        spark, make_tables(documents=themed_texts)
    ).toPandas()
    assert actual.topic.nunique() == 20 and (actual.log_likelihood < 0).all()
    np.testing.assert_allclose(actual.groupby("doc_id").weight.sum(), [1.0] * 400)
