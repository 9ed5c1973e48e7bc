"""Check blockwise LDA fitting against the same EM updates on a single dense matrix."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA

from gaugeworks.learning import text_models, topic_fitting
from gaugeworks.learning.fitting import training_rows


def test_blockwise_em_matches_dense_reference(spark, frame, monkeypatch):
    monkeypatch.setattr(topic_fitting, "ENTRIES_PER_BLOCK", 10)
    words, counts = list("abcdefgh"), np.random.default_rng(1).poisson(1.5, (40, 8))
    docs_df = frame(
        "id int, text string",
        *enumerate(" ".join(np.repeat(words, row)) for row in counts),
        (-1, "42")
    )
    *_, vectorizer, model = text_models.train_lda(
        docs_df.repartition(3), [], k=3, iterations=2, seed=5
    ).model.stages
    counts = counts[:, [words.index(word) for word in vectorizer.vocabulary]]
    rng = spark._jvm.java.util.Random(5)
    responsibilities = np.ones((40, 3, 8))
    for doc_index, term_index in zip(*counts.nonzero()):
        responsibilities[doc_index, :, term_index] = [
            rng.nextDouble() for _ in range(3)
        ]
    for _ in range(3):
        responsibilities *= counts[:, None] / responsibilities.sum(
            axis=1, keepdims=True
        )
        topic_term = responsibilities.sum(axis=0)
        doc_topic = responsibilities.sum(axis=2) + 50 / 3
        responsibilities = (
            doc_topic[:, :, None]
            * (topic_term + 0.1)
            / (topic_term + 0.1).sum(axis=1, keepdims=True)
        )
    np.testing.assert_allclose(model.topicsMatrix().toArray(), topic_term.T)


def test_topics_match_spark_em_optimizer_for_same_seed(frame):
    docs_df = frame(
        "id int, text string",
        *[(n, "a b " * (n % 3) + "c " * (n % 5) + "d") for n in range(30)]
    )
    *preprocessing_stages, _ = text_models.train_lda(
        docs_df, [], k=2, iterations=0
    ).model.stages
    estimator = LDA(k=3, maxIter=2, optimizer="em", seed=-7)
    with training_rows(
        PipelineModel(preprocessing_stages).transform(docs_df), weight=700
    ) as train_df:
        actual = topic_fitting.fit_topics(estimator, train_df, 4)
        expected = estimator.fit(train_df)
        np.testing.assert_allclose(
            actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray()
        )


def test_rejects_priors_that_would_produce_negative_weights(frame):
    with pytest.raises(ValueError, match="above 1"):
        text_models.train_lda(
            frame("id int, text string", (1, "a b")), [], document_prior=0.5
        )
