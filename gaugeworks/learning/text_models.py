"""Text classification and topic modelling. Input rows have a unique ``id`` and a non-null ``text``."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.learning.batches import rebatch_by_item_count
from gaugeworks.learning.classification import with_num_classes_metadata
from gaugeworks.learning.fitting import NoTrainingData, training_rows, copy_with_params
from gaugeworks.learning.topic_fitting import ENTRIES_PER_BLOCK, fit_topics
from gaugeworks.learning.tuning import cross_validate, build_param_grid
from gaugeworks.operators.aggregates import count_by
from gaugeworks.plans.workspace import freeze
from gaugeworks.sources.files import from_rows

# Topic inference for one document costs as much as this many rows do for a linear model.
_ROWS_PER_TEXT = 12


def _tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="terms")


def _make_hashing_tf(n_buckets: int) -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol=f"counts_{n_buckets}", numFeatures=n_buckets
    )


def text_classifier(
    n_buckets: int = 1000, penalty: float = 0.001, max_iterations: int = 100
) -> Pipeline:
    """Build an unfitted pipeline: lower-case tokenisation, hashed term frequencies and logistic regression."""
    hasher = _make_hashing_tf(n_buckets)
    estimator = LogisticRegression(
        featuresCol=hasher.getOutputCol(), regParam=penalty, maxIter=max_iterations
    )
    return Pipeline(stages=[_tokenizer(), hasher, estimator])


def train_text_classifier(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a :func:`text_classifier` on labels 0 and 1. Only the term counts are cached, not the raw text."""
    *feature_stages, estimator = pipeline.getStages()
    counts_df = PipelineModel(feature_stages).transform(train).drop("text", "terms")
    with training_rows(with_num_classes_metadata(counts_df, 2)) as prepared_df:
        return PipelineModel([*feature_stages, estimator.fit(prepared_df)])


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination for the text classifier and its mean ROC AUC across folds."""

    n_buckets: int
    penalty: float
    cv_auc: float | None


def select_text_classifier(
    train: DataFrame,
    bucket_counts: Sequence[int],
    penalties: Sequence[float],
    folds: int = 2,
    max_iterations: int = 100,
) -> tuple[PipelineModel, Trial, list[Trial]]:
    """Cross-validate the classifier and return the best model (refitted on all rows), its trial and all trials.

    Each document is tokenised once and hashed once per bucket count, regardless of the number of fits.
    """
    hashers = {
        hasher.getOutputCol(): hasher for hasher in map(_make_hashing_tf, bucket_counts)
    }
    counts_df = (
        PipelineModel([_tokenizer(), *hashers.values()])
        .transform(train)
        .drop("text", "terms")
    )
    cv_result = cross_validate(
        with_num_classes_metadata(counts_df, 2),
        LogisticRegression(maxIter=max_iterations),
        build_param_grid(featuresCol=hashers, regParam=penalties),
        BinaryClassificationEvaluator(numBins=0),
        folds,
    )
    trials = [
        Trial(
            hashers[params["featuresCol"]].getNumFeatures(), params["regParam"], score
        )
        for params, score in zip(cv_result.grid, cv_result.scores)
    ]
    best_trial = trials[cv_result.best]
    return (
        PipelineModel(
            [_tokenizer(), _make_hashing_tf(best_trial.n_buckets), cv_result.model]
        ),
        best_trial,
        trials,
    )


def classify_text(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``probability`` of label 1 and the ``prediction``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(texts).select(
        "id", probability.alias("probability"), F.col("prediction").cast("int")
    )


def _count_terms(tokens_df: DataFrame) -> DataFrame:
    """Return each ``term`` in the ``terms`` arrays with its count ``n``, most frequent first."""
    return count_by(tokens_df.select(F.explode("terms").alias("term")), "term").orderBy(
        F.desc("n"), "term"
    )


@dataclass(frozen=True)
class TopicModelResult:
    """A fitted pipeline for raw text, its top terms per topic, topic mixtures per document and fit metrics.

    ``log_likelihood`` covers all in-vocabulary tokens under their documents' topic mixtures, and
    ``perplexity`` is the exponential of the mean negative log likelihood per token.
    """

    model: PipelineModel
    terms: DataFrame
    mixtures: DataFrame
    log_likelihood: float
    perplexity: float


def _vectorize_terms(
    texts: DataFrame, stop_words: Iterable[str], vocabulary_size: int
) -> tuple[DataFrame, list[Transformer]]:
    """Return term counts as ``features``, and the stages that produce them; the last holds the ``vocabulary``.

    The vocabulary is built here because Spark breaks ties between equally frequent terms non-deterministically.
    """
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
    )
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=list(stop_words), locale="en_US"
    )
    # Materialise one string per document, which takes far less space than an array of tokens.
    concatenated_df = freeze(
        remover.transform(tokenizer.transform(texts)).select(
            "id", F.array_join("terms", " ").alias("terms")
        )
    )
    tokens_df = concatenated_df.withColumn(
        "terms", F.array_remove(F.split("terms", " "), "")
    )
    vocabulary = [row["term"] for row in _count_terms(tokens_df).take(vocabulary_size)]
    if not vocabulary:
        raise NoTrainingData("the texts have no terms")
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    return freeze(vectorizer.transform(tokens_df).select("id", "features")), [
        tokenizer,
        remover,
        vectorizer,
    ]


def _topic_mixture() -> Column:
    return vector_to_array(F.col("topicDistribution")).alias("mixture")


def _compute_likelihood_metrics(
    mixtures_df: DataFrame, model: LDAModel
) -> tuple[float, float]:
    """Compute the log likelihood and perplexity of rows with term counts and a topic ``mixture``.

    Spark's own bound processes the full topic matrix for each document; this reads only the terms it contains.
    """
    topics_matrix = model.topicsMatrix().toArray()
    term_probs = topics_matrix / topics_matrix.sum(axis=0)

    def sum_log_likelihood(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_item_count(batches, "indices", ENTRIES_PER_BLOCK):
            terms, counts, weights = (
                column.flatten().to_numpy() for column in block.columns
            )
            mixtures = np.repeat(
                weights.reshape(len(block), -1),
                np.diff(block["indices"].offsets),
                axis=0,
            )
            log_probs = np.log(np.einsum("ij,ij->i", mixtures, term_probs[terms]))
            yield pa.record_batch(
                {"log": [(counts * log_probs).sum()], "n": [counts.sum()]}
            )

    entries_df = mixtures_df.withColumn("parts", F.unwrap_udt("features")).select(
        "parts.indices", "parts.values", "mixture"
    )
    log_likelihood, n_tokens = (
        entries_df.mapInArrow(sum_log_likelihood, "log double, n double")
        .agg(F.sum("log"), F.sum("n"))
        .first()
    )
    return log_likelihood, math.exp(-log_likelihood / n_tokens)


def train_lda(
    texts: DataFrame,
    stop_words: Iterable[str],
    k: int = 20,
    iterations: int = 10,
    vocabulary_size: int = 10_000,
    optimizer: str = "em",
    terms_per_topic: int = 10,
    document_prior: float | None = None,
    topic_prior: float | None = None,
    seed: int = 0,
) -> TopicModelResult:
    """Fit a latent Dirichlet allocation model on the most frequent alphabetic tokens.

    With ``em``, every iteration uses every document. The ``online`` optimizer draws a corpus-sized
    sample with replacement. The priors are the document-topic and topic-term Dirichlet
    concentrations; ``em`` requires them to be above 1, and omitted priors use Spark's defaults.
    """
    counts_df, feature_stages = _vectorize_terms(texts, stop_words, vocabulary_size)
    # Corpus-sized mini-batches need little damping, hence the small learning offset.
    estimator = LDA(
        k=k,
        maxIter=iterations,
        optimizer=optimizer,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
    )
    priors = {
        "docConcentration": document_prior and [document_prior],
        "topicConcentration": topic_prior,
    }
    estimator = copy_with_params(
        estimator, {name: prior for name, prior in priors.items() if prior}
    )
    vocabulary = feature_stages[-1].vocabulary
    with training_rows(counts_df, _ROWS_PER_TEXT) as prepared_df:
        model = (
            fit_topics(estimator, prepared_df, len(vocabulary))
            if optimizer.lower() == "em"
            else estimator.fit(prepared_df)
        )
    top_terms = [
        (topic.topic, position, vocabulary[index], weight)
        for topic in model.describeTopics(terms_per_topic).collect()
        for position, (index, weight) in enumerate(
            zip(topic.termIndices, topic.termWeights), start=1
        )
    ]
    mixtures_df = freeze(
        model.transform(counts_df).select("id", "features", _topic_mixture())
    )
    terms_df = from_rows(
        texts.sparkSession,
        top_terms,
        "topic int, position int, term string, weight double",
    )
    return TopicModelResult(
        PipelineModel([*feature_stages, model]),
        terms_df,
        mixtures_df.drop("features"),
        *_compute_likelihood_metrics(mixtures_df, model),
    )


def infer_topic_mixtures(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Return each ``id`` with its inferred topic ``mixture``. Also works on unseen documents."""
    return model.transform(texts).select("id", _topic_mixture())


def compute_likelihood_bound(model: PipelineModel, texts: DataFrame) -> float:
    """Compute the variational lower bound on the log likelihood of ``texts`` under a topic model.

    This costs more than fitting the model, and is tight only for the ``online`` optimizer, which maximises it.
    """
    *feature_stages, lda_model = model.stages
    return lda_model.logLikelihood(PipelineModel(feature_stages).transform(texts))
