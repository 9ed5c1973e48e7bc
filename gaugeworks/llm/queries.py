"""Queries that apply the training-data operators to full tables, reducing large outputs to counts and digests.

Each query takes a Spark session and the directory containing the ``documents``, ``embeddings`` and ``pages``
Parquet tables. Vocabulary files are read from ``TOKENIZER_DIR`` unless a directory is passed explicitly.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.byte_bpe import encode_and_decode, read_ranks
from gaugeworks.llm.embedding_dedup import group_similar_embeddings
from gaugeworks.llm.language_model import score_documents
from gaugeworks.llm.license_templates import BASE_PHRASES
from gaugeworks.llm.licenses import scan_licenses
from gaugeworks.llm.line_dedup import remove_boilerplate
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.quality import evaluate_quality
from gaugeworks.llm.simhash import group_by_simhash
from gaugeworks.llm.suffix_dedup import remove_duplicate_substrings
from gaugeworks.llm.warc import read_warc, write_warc
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.workspace import scratch_path
from gaugeworks.sources.storage import escape_glob

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all its columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path on the submitting machine. Executors receive its contents with their tasks."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    return score_documents(
        _read_documents(spark, data_dir),
        held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2,
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return each document's removal counts and cleaned text digest."""
    binary_docs = _read_documents(spark, data_dir).select(
        "doc_id", F.col("text").cast("binary")
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["length"],
    )
    return remove_duplicate_substrings(binary_docs, min_length=400).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    quality_df = evaluate_quality(_read_documents(spark, data_dir)).drop("n_lines")
    return quality_df.withColumn("broken_rules", F.array_join("broken_rules", ","))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group, and whether it represents the group."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, the positions of the three base phrases, and the top score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives with deduplicated payloads, then read back the record metadata."""
    warc_dir = output_dir or scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group, linked by Hamming distance <= 4."""
    groups = group_by_simhash(
        _read_documents(spark, data_dir), shingle=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = read_ranks(resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    return encode_and_decode(_read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of a source's documents and in at least five of them."""
    cleaned_df = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "n_lines", "n_dropped_lines", "text")


BOILERPLATE_REMOVAL_SQL = r"""
    WITH lines AS (
        SELECT doc_id, source, number, line, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
              FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
    ), hosts AS (
        SELECT source, count(*) AS pages FROM documents GROUP BY source
    ), boilerplate AS (
        SELECT l.source, bare FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
        WHERE bare <> '' GROUP BY l.source, bare, pages
        HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / pages > 0.02
    ), cleaned AS (
        SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped_lines,
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.bare IS NULL), '') AS text
        FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
        GROUP BY doc_id
    )
    SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines, c.text
    FROM documents LEFT JOIN cleaned c USING (doc_id)"""
