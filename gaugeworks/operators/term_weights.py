"""Term counts and TF-IDF weights, with one row per document and term.

Terms are counted within each document's row, so only per-term totals are shuffled.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.functions.arrays import value_counts
from gaugeworks.operators.ordering import top_k
from gaugeworks.plans.shaping import evaluate_once
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.sources.files import from_rows


def english_stop_words(extra: Iterable[str] = ()) -> list[str]:
    """Return Spark's default English stop words plus any ``extra`` words."""
    return [*StopWordsRemover.loadDefaultStopWords("english"), *extra]


def term_counts(df: DataFrame, key: str, terms: ColumnOrName) -> DataFrame:
    """Count the occurrences of each term in each row's term array, returning ``(key, term, tf)`` rows."""
    sorted_terms = df.select(key, F.sort_array(terms).alias("terms"))
    return sorted_terms.select(key, F.inline(value_counts("terms"))).toDF(
        key, "term", "tf"
    )


def learn_vocabulary(
    counts: DataFrame, size: int, min_texts: int = 1, marker: str | None = None
) -> DataFrame:
    """Return the ``size`` most frequent terms that appear in at least ``min_texts`` documents.

    The result has ``term``, a zero-based ``term_index`` and ``n_texts``. Ties are broken by code point order.
    ``marker`` is a sentinel term added to every document; it gets index -1 and does not count towards ``size``.
    """
    is_marker, n_markers = (
        (F.lit(False), 0) if marker is None else (F.col("term").eqNullSafe(marker), 1)
    )
    totals = counts.groupBy("term").agg(
        F.sum("tf").alias("total"), F.count("*").alias("n_texts")
    )
    order = [is_marker.desc(), F.desc("total"), "term"]
    top_terms = top_k(
        totals.filter(F.col("n_texts") >= min_texts), order, size + n_markers
    )
    return top_terms.select(
        "term", (F.col("position") - 1 - n_markers).alias("term_index"), "n_texts"
    )


def count_vectorize(
    counts: DataFrame,
    size: int = 10_000,
    min_texts: int = 1,
    vocabulary: Sequence[str] | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Filter term counts to a learned or supplied vocabulary, adding ``term_index`` and ``n_texts``.

    If a ``marker`` term was added to every document, the document frequency pass also yields the total
    document count. The result then includes that count as ``n_all_texts`` and excludes the marker rows.
    """
    if vocabulary is None:
        doc_freqs = broadcast_if_small(
            learn_vocabulary(counts, size, min_texts, marker)
        )
        indexed = counts.join(doc_freqs, "term")
    else:
        if len(set(vocabulary)) != len(vocabulary):
            raise ValueError("the vocabulary has repeated terms")
        entries = (
            enumerate(vocabulary)
            if marker is None
            else enumerate([marker, *vocabulary], -1)
        )
        vocab_df = from_rows(
            counts.sparkSession, entries, "term_index int, term string"
        )
        vocab_counts = counts.join(broadcast_if_small(vocab_df), "term")
        doc_freqs = broadcast_if_small(
            vocab_counts.groupBy("term_index").agg(F.count("*").alias("n_texts"))
        )
        indexed = vocab_counts.join(doc_freqs, "term_index")
    if marker is None:
        return indexed
    marker_row = doc_freqs.filter("term_index = -1").first()
    n_docs = F.lit(marker_row.n_texts if marker_row else 0).cast("bigint")
    return indexed.filter(F.col("term") != marker).withColumn("n_all_texts", n_docs)


def hashing_tf(
    df: DataFrame, key: str, terms: ColumnOrName, n_buckets: int
) -> DataFrame:
    """Compute term frequencies without a vocabulary by hashing each term to a ``bucket``.

    In addition to ``term`` and ``tf``, each row has ``bucket_count``, the total count of the bucket's
    terms in that document, and ``n_texts``, the bucket's document frequency.
    """

    def hash_term(term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(n_buckets)).cast("int")

    def build_entry(term_count: Column) -> Column:
        bucket = hash_term(term_count["value"])
        return F.struct(
            term_count["value"],
            term_count["n"],
            bucket,
            F.element_at("per_bucket", bucket),
        )

    sorted_terms = df.select(key, F.sort_array(terms).alias("terms"))
    hashed = sorted_terms.withColumn(
        "buckets", F.sort_array(F.transform("terms", hash_term))
    )
    doc_buckets = hashed.select(F.explode(F.array_distinct("buckets")).alias("bucket"))
    doc_freqs = doc_buckets.groupBy("bucket").agg(F.count("*").alias("n_texts"))
    with_bucket_counts = evaluate_once(
        hashed, "per_bucket", F.map_from_entries(value_counts("buckets"))
    )
    counts = with_bucket_counts.select(
        key, F.inline(F.transform(value_counts("terms"), build_entry))
    )
    return counts.toDF(key, "term", "tf", "bucket", "bucket_count").join(
        broadcast_if_small(doc_freqs), "bucket"
    )


def tf_idf(tf_col: str, n_docs: int | Column, min_texts: int = 0) -> Column:
    """Compute ``tf * ln((n_docs + 1) / (n_texts + 1))``, or 0 where ``n_texts`` is below ``min_texts``."""
    weight = F.col(tf_col) * F.log((n_docs + 1) / (F.col("n_texts") + 1))
    return F.when(F.col("n_texts") >= min_texts, weight).otherwise(0.0)
