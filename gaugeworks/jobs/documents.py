"""Document jobs: word counts, term weighting, similarity search and classification."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.text import split_on_whitespace, split_lines, terms
from gaugeworks.jobs.support import (
    NON_BLANK_SQL,
    WORDS_OF_LINE_SQL,
    empty_without_training_data,
)
from gaugeworks.learning import text_models
from gaugeworks.learning.fitting import save_model, save_and_reload_model
from gaugeworks.learning.word_vectors import count_words, learn_word_vectors
from gaugeworks.operators.aggregates import sorted_word_count
from gaugeworks.operators.relational import union_tagged
from gaugeworks.operators.similarity import jaccard_neighbors, minhash_join
from gaugeworks.operators.term_weights import (
    count_vectorize,
    english_stop_words,
    term_counts,
    tf_idf,
)
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.workspace import scratch_path, store
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.files import from_rows, read_text, write_text
from gaugeworks.sources.tables import read_table

# Hyperparameter grid for cross-validation.
BUCKET_COUNTS = (10, 100, 1000)
PENALTIES = (0.1, 0.01)

_CLASSIFIED = "doc_id bigint, probability double, prediction int"
_EMBEDDINGS = "kind string, doc_id bigint, word string, position int, similarity double, vector array<double>"
_TOPICS = (
    "kind string, topic int, position int, term string, doc_id bigint, weight double"
)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return (
        read_table(spark, tables, "documents")
        .dropna(subset=["text"])
        .withColumnRenamed("doc_id", "id")
    )


def _read_lines(spark: SparkSession, tables: str) -> DataFrame:
    return spread(_read_documents(spark, tables).select("text")).select(
        F.explode(split_lines("text")).alias("line")
    )


def _read_labels(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labels").selectExpr(
        "doc_id AS id", "quality AS label"
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return spread(docs).join(labels.filter(F.col("label").isin(0, 1)), "id")


def _to_term_sets(docs: DataFrame) -> DataFrame:
    return spread(docs).select("id", terms("text").alias("value"))


def _union_with_schema(
    spark: SparkSession, schema: str, **kinds: DataFrame
) -> DataFrame:
    """Union DataFrames by column name, tagging each with its ``kind`` and filling missing columns with null."""
    combined = from_rows(spark, [], schema)
    for kind, df in kinds.items():
        combined = combined.unionByName(
            df.withColumn("kind", F.lit(kind)), allowMissingColumns=True
        )
    return combined


def word_count_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Count words across all documents and rank them by descending frequency."""
    return sorted_word_count(_read_lines(spark, tables))


def text_export_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all documents as text files and return line and word counts before and after the round trip."""
    lines = _read_lines(spark, tables)
    output = output or scratch_path(spark, "exported-text")
    write_text(lines, output, F.col("line"))
    tagged_lines = union_tagged(
        "side", written=lines, read_back=read_text(spark, output)
    )
    return tagged_lines.groupBy("side").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.size(split_on_whitespace("line"))).alias("n_words"),
    )


def vocabulary_tf_idf(
    spark: SparkSession, tables: str, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Compute TF-IDF over ``vocabulary``, defaulting to the 10,000 most frequent terms with document frequency >= 2."""
    # Append an empty sentinel term to count documents in the same pass. An Observation could also count
    # them, but it makes the session unserialisable, which breaks models that are applied later.
    terms_with_sentinel = F.array_append(terms("text"), "")
    counts = store(
        term_counts(spread(_read_documents(spark, tables)), "id", terms_with_sentinel),
        "term-counts",
    )
    return count_vectorize(
        counts, size=10_000, min_texts=2, vocabulary=vocabulary, marker=""
    ).select(
        F.col("id").alias("doc_id"),
        "term",
        "term_index",
        "tf",
        tf_idf("tf", F.col("n_all_texts")).alias("tf_idf"),
    )


def classify_by_cross_validation(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select a classifier by cross-validation on the ``(id, label)`` rows and apply it to all ``(id, text)`` rows."""
    model, best_trial, trials = text_models.select_text_classifier(
        _join_labels(docs, labels), BUCKET_COUNTS, PENALTIES
    )
    for trial in trials:
        log_metrics("cross_validation", **vars(trial))
    return (
        text_models.classify_text(model, spread(docs))
        .withColumnRenamed("id", "doc_id")
        .withColumn("n_buckets", F.lit(best_trial.n_buckets))
        .withColumn("penalty", F.lit(best_trial.penalty))
        .withColumn("cv_auc", F.lit(best_trial.cv_auc).cast("double"))
    )


@empty_without_training_data(
    f"{_CLASSIFIED}, n_buckets int, penalty double, cv_auc double"
)
def text_classifier_cross_validated(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's quality with a classifier selected by cross-validation."""
    return classify_by_cross_validation(
        _read_documents(spark, tables), _read_labels(spark, tables)
    )


@empty_without_training_data(_CLASSIFIED)
def text_classifier_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload a classifier, then predict each document's quality.

    Saves the unfitted estimator to ``output/definition`` and the fitted model to ``output/trained``.
    """
    output = output or scratch_path(spark, "text-classifier")
    docs = _read_documents(spark, tables)
    estimator = text_models.text_classifier()
    save_model(spark, estimator, f"{output}/definition")
    fitted_model = text_models.train_text_classifier(
        estimator, _join_labels(docs, _read_labels(spark, tables))
    )
    model = save_and_reload_model(spark, fitted_model, f"{output}/trained")
    return text_models.classify_text(model, spread(docs)).withColumnRenamed(
        "id", "doc_id"
    )


@empty_without_training_data(_EMBEDDINGS)
def word_embeddings(
    spark: SparkSession,
    tables: str,
    word: str | None = None,
    n_nearest: int = 5,
    min_count: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train word embeddings and return rows whose ``kind`` is ``word``, ``document`` or ``neighbour``.

    Embeds every word that occurs at least ``min_count`` times and publishes the embedding table to
    ``output``. Neighbours are ranked by cosine similarity to ``word`` (default: the most frequent word).
    """
    docs = spread(_read_documents(spark, tables))
    vocabulary = count_words(docs, min_count)
    query_candidates = (
        vocabulary
        if word is None
        else vocabulary.filter(F.col("word") == F.lower(F.lit(word)))
    )
    probe = query_candidates.orderBy(F.desc("n"), "word").first()
    if probe is None:
        raise ValueError(f"{word!r} occurs fewer than {min_count} times")
    log_metrics("word_embeddings", neighbours_of=probe.word)
    model = save_and_reload_model(
        spark,
        learn_word_vectors(docs, vocabulary),
        output or scratch_path(spark, "words"),
    )
    doc_vectors = model.text_means(docs).withColumnRenamed("id", "doc_id")
    return _union_with_schema(
        spark,
        _EMBEDDINGS,
        word=model.words,
        document=doc_vectors,
        neighbour=model.nearest(probe.word, n_nearest),
    )


@empty_without_training_data(f"{_TOPICS}, log_likelihood double, perplexity double")
def topic_model(
    spark: SparkSession,
    tables: str,
    extra_stop_words: Iterable[str] = (),
    optimizer: str = "em",
    output: str | None = None,
) -> DataFrame:
    """Fit a 20-topic LDA model and return top terms (``term`` rows) and per-document weights (``document`` rows).

    Publishes the model to ``output`` if provided.
    """
    docs = spread(_read_documents(spark, tables))
    lda_result = text_models.train_lda(
        docs, english_stop_words(extra_stop_words), optimizer=optimizer
    )
    if output:
        save_model(spark, lda_result.model, output)
    mixtures = lda_result.mixtures.select(
        F.col("id").alias("doc_id"), F.posexplode("mixture").alias("topic", "weight")
    )
    return _union_with_schema(
        spark, _TOPICS, term=lda_result.terms, document=mixtures
    ).withColumns(
        {
            "log_likelihood": F.lit(lda_result.log_likelihood),
            "perplexity": F.lit(lda_result.perplexity),
        }
    )


def jaccard_similarity_join(
    spark: SparkSession, tables: str, threshold: float = 0.6, band_length: int = 4
) -> DataFrame:
    """Find document pairs with term sets within a Jaccard distance. Increase ``band_length`` for a large corpus."""
    return minhash_join(
        _to_term_sets(_read_documents(spark, tables)),
        None,
        threshold,
        band_length=band_length,
    )


def jaccard_nearest_documents(
    spark: SparkSession, tables: str, probe: Sequence[str] | None = None, k: int = 2
) -> DataFrame:
    """Find the ``k`` documents nearest to the lowercase ``probe`` terms (default: the first non-blank document)."""
    docs = _read_documents(spark, tables)
    if probe is None:
        first_doc = (
            docs.filter(F.col("text").rlike(r"\S"))
            .orderBy("id")
            .limit(1)
            .select("id", terms("text"))
            .first()
        )
        probe_doc_id, probe = first_doc or (None, [])
        docs = docs.filter(F.col("id") != probe_doc_id)
    return jaccard_neighbors(_to_term_sets(docs), probe, k).select(
        "position", F.col("id").alias("doc_id"), "distance"
    )


_LINES_SQL = r"WITH lines AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents)"

TEXT_EXPORT_CHECK_SQL = f"""{_LINES_SQL}
SELECT side, count(*) AS n_lines, sum(len(regexp_extract_all(line, {NON_BLANK_SQL})))::BIGINT AS n_words
FROM (SELECT line, unnest(['written', 'read_back']) AS side FROM lines) GROUP BY side"""

WORD_COUNT_SORTED_SQL = f"""{_LINES_SQL}
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS position
FROM (SELECT unnest({WORDS_OF_LINE_SQL}) AS word FROM lines) GROUP BY word"""

_TERM_COUNTS_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*)::INT AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), {NON_BLANK_SQL})) AS term FROM documents)
    GROUP BY ALL)"""

VOCABULARY_TF_IDF_SQL = f"""{_TERM_COUNTS_SQL},
vocabulary AS (
    SELECT term, count(*) AS df, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index
    FROM counts GROUP BY term HAVING df >= 2)
SELECT doc_id, term, term_index, tf, tf * ln(((SELECT count(text) FROM documents) + 1) / (df + 1)) AS tf_idf
FROM counts JOIN vocabulary USING (term) WHERE term_index < 10000"""

JACCARD_NEAREST_DOCUMENTS_SQL = f"""{_TERM_COUNTS_SQL},
probe AS (SELECT term, true AS shared FROM counts WHERE doc_id = (SELECT min(doc_id) FROM counts)),
distances AS (
    SELECT doc_id, 1 - count(shared) / (count(*) + (SELECT count(*) FROM probe) - count(shared)) AS distance
    FROM counts LEFT JOIN probe USING (term) WHERE doc_id > (SELECT min(doc_id) FROM counts) GROUP BY doc_id)
SELECT row_number() OVER (ORDER BY distance, doc_id)::INT AS position, doc_id, distance
FROM distances QUALIFY position <= 2"""
