"""Latent Dirichlet allocation by expectation maximisation (Asuncion et al., 2009).

Produces the same topics as Spark's ``em`` optimizer, which shuffles along a graph with one edge per
document-term pair. Here each document stays in one block with its topic counts, and an iteration
shuffles only one topic-term matrix per task.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugeworks.learning.batches import (
    rebatch_by_item_count,
    pack_int_columns,
    unpack_int_columns,
)
from gaugeworks.plans.shaping import partitions_for_rows
from gaugeworks.plans.workspace import freeze

ENTRIES_PER_BLOCK = 30_000

_TEXTS_PER_TASK = 100_000

WeightFunction = Callable[[np.ndarray, np.ndarray, bytes | None], np.ndarray]

# Each row holds either a block of documents with their topic counts, or one task's term counts for one topic.
_STATE = pa.schema(
    {
        "entries": pa.binary(),
        "lengths": pa.binary(),
        "in_texts": pa.binary(),
        "topic": pa.int32(),
        "in_terms": pa.list_(pa.float64()),
    }
)


def _pack_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_item_count(batches, "indices", size):
        entries = pack_int_columns(
            block["indices"].flatten().to_numpy(), block["values"].flatten().to_numpy()
        )
        row = {
            "entries": entries,
            "lengths": pack_int_columns(np.diff(block["indices"].offsets)),
        }
        yield pa.RecordBatch.from_pylist([row], _STATE)


class _RandomWeights:
    """Draws a random weight per topic and entry, emulating ``java.util.Random`` per partition to match Spark."""

    _MULTIPLIER, _INCREMENT, _MASK = 0x5DEECE66D, 11, 2**48 - 1

    def __init__(self, k: int, seed: int):
        self._k, self._seed, self._state = k, seed, None

    def __call__(self, terms: np.ndarray, *_: object) -> np.ndarray:
        if self._state is None:
            self._state = (
                (self._seed + TaskContext.get().partitionId()) ^ self._MULTIPLIER
            ) & self._MASK
        powers = np.full(
            2 * self._k * len(terms), self._MULTIPLIER, np.uint64
        ).cumprod()
        states = (
            powers * self._state + self._INCREMENT * (powers.cumsum() - powers + 1)
        ) & self._MASK
        self._state = int(states[-1])
        samples = ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53
        return samples.reshape(-1, self._k).T.copy()


def _infer_topic_weights(
    chances: np.ndarray,
    document_prior: float,
    terms: np.ndarray,
    lengths: np.ndarray,
    in_texts: bytes,
) -> np.ndarray:
    """Return P(term | topic) times the document's topic weight, for each topic and document-term entry."""
    doc_topic_weights = np.frombuffer(in_texts).reshape(len(chances), -1) + (
        document_prior - 1
    )
    return chances.take(terms, axis=1) * np.repeat(doc_topic_weights, lengths, axis=1)


def _compute_topic_assignments(
    shape: tuple[int, int], weigh: WeightFunction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step: distribute each document-term count across topics, then sum by document and by term."""
    topic_term_counts = np.zeros(shape)
    for block in (row for batch in batches for row in batch.to_pylist()):
        (terms, counts), (lengths,) = unpack_int_columns(
            block["entries"], 2
        ), unpack_int_columns(block["lengths"], 1)
        assignments = weigh(terms, lengths, block["in_texts"])
        assignments *= counts / assignments.sum(axis=0)
        for term_counts, topic_assignments in zip(topic_term_counts, assignments):
            term_counts += np.bincount(terms, topic_assignments, len(term_counts))
        topic_doc_counts = np.add.reduceat(
            assignments, np.cumsum(lengths) - lengths, axis=1
        )
        yield pa.RecordBatch.from_pylist(
            [{**block, "in_texts": topic_doc_counts.tobytes()}], _STATE
        )
    if topic_term_counts.any():
        yield pa.RecordBatch.from_pylist(
            [
                {"topic": topic, "in_terms": term_counts}
                for topic, term_counts in enumerate(topic_term_counts)
            ],
            _STATE,
        )


def _sum_topic_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    topic, total = None, 0
    for batch in batches:
        topic = batch["topic"][:1]
        total = total + batch["in_terms"].flatten().to_numpy().reshape(
            len(batch), -1
        ).sum(axis=0)
    yield pa.record_batch({"topic": topic, "in_terms": [total]})


def _collect_term_counts(state: DataFrame) -> np.ndarray:
    """Sum the expected topic-term counts across tasks and collect them to the driver."""
    partial_counts_df = state.select("topic", "in_terms").dropna()
    totals_df = partial_counts_df.groupBy("topic").applyInArrow(
        _sum_topic_counts, partial_counts_df.schema
    )
    return np.array([row.in_terms for row in sorted(totals_df.collect())])


def _build_lda_model(
    spark: SparkSession, learner: LDA, in_terms: np.ndarray, priors: tuple[float, float]
) -> LocalLDAModel:
    """Build a Spark LDA model for scoring and saving. Uses the JVM because PySpark has no constructor for it."""
    k, n_terms = in_terms.shape
    jvm_spark = spark._jvm.org.apache.spark
    gamma_shape = 100.0
    model_args = (
        DenseMatrix(n_terms, k, in_terms.ravel()),
        DenseVector([priors[0]] * k),
        float(priors[1]),
        gamma_shape,
    )
    mllib_model = callJavaFunc(
        spark.sparkContext, jvm_spark.mllib.clustering.LocalLDAModel, *model_args
    )
    model = LocalLDAModel(
        jvm_spark.ml.clustering.LocalLDAModel(
            learner.uid, n_terms, mllib_model, spark._jsparkSession
        )
    )
    for param, value in learner.extractParamMap().items():
        model.set(model.getParam(param.name), value)
    return model


def fit_topics(learner: LDA, texts: DataFrame, n_terms: int) -> LocalLDAModel:
    """Fit LDA with the parameters of ``learner`` on all documents, given as sparse term counts in ``features``.

    Random initialisation depends on partitioning and row order, so both must be fixed for a reproducible fit.
    """
    k = learner.getK()
    document_prior = (
        learner.getDocConcentration()[0]
        if learner.isSet("docConcentration")
        else 50 / k + 1
    )
    topic_prior = (
        learner.getTopicConcentration() if learner.isSet("topicConcentration") else 1.1
    )
    if min(k, document_prior, topic_prior) <= 1:
        raise ValueError(
            f"k and both priors must be above 1, not {k}, {document_prior} and {topic_prior}"
        )
    schema = from_arrow_schema(_STATE)
    counts_df = texts.select(F.unwrap_udt("features").alias("parts")).select(
        "parts.indices", "parts.values"
    )
    state = counts_df.where(F.size("indices") > 0).mapInArrow(
        partial(_pack_blocks, ENTRIES_PER_BLOCK), schema
    )
    weight_fn = _RandomWeights(k, learner.getSeed())
    n_partitions = partitions_for_rows(texts, _TEXTS_PER_TASK)
    for _ in range(learner.getMaxIter() + 1):
        assignments_df = state.where(F.isnull("topic")).mapInArrow(
            partial(_compute_topic_assignments, (k, n_terms), weight_fn), schema
        )
        state = freeze(assignments_df).coalesce(n_partitions)
        topic_term_counts = _collect_term_counts(state)
        smoothed = topic_term_counts + (topic_prior - 1)
        weight_fn = partial(
            _infer_topic_weights,
            smoothed / smoothed.sum(axis=1, keepdims=True),
            document_prior,
        )
    return _build_lda_model(
        texts.sparkSession, learner, topic_term_counts, (document_prior, topic_prior)
    )
