"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the Spark session, the output of the previous stage, and the table directory.
All stages but the last preserve their input columns and keep ``n_chars`` in sync with the text.

Every stage accepts nulls in any column, empty and long texts, duplicate rows, extra columns and
empty tables. See the underlying operator for how each case is handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.line_dedup import remove_boilerplate
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.quality import keep_good_documents
from gaugeworks.llm.queries import (
    END_OF_DOCUMENT,
    WORD_TOKENIZER,
    read_corpus_table,
    resolve_vocabulary_path,
)
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.suffix_dedup import remove_duplicate_substrings
from gaugeworks.llm.support.rows import unwrap_rows, wrap_rows
from gaugeworks.plans.shaping import spread
from gaugeworks.plans.workspace import store
from gaugeworks.session import build_session

# 50 words at 5 bytes each (four letters and a space); prose of over 50 words is rarely shorter.
PASSAGE_BYTES = 250


def _apply_text_edits(edited_df: DataFrame) -> DataFrame:
    """Unwrap rows with updated ``text`` and ``n_chars``, dropping those that the edit left blank."""
    filtered_df = edited_df.filter(F.col("text").rlike(r"\S") | ~F.col("edited"))
    n_chars = F.when(F.col("edited"), F.length("text")).otherwise(F.col("row.n_chars"))
    return unwrap_rows(filtered_df, {"text": "text", "n_chars": n_chars})


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Expose ``text`` and ``source``, nesting the other columns in ``row`` so operators cannot overwrite them."""
    wrapped_df = wrap_rows(docs, text="text", source="source")
    return wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return keep_good_documents(spread(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and drop documents left blank."""
    return _apply_text_edits(
        remove_boilerplate(_wrap_documents(docs)).withColumn(
            "edited", F.col("n_dropped_lines") > 0
        )
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash over 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left blank."""
    cleaned_df = remove_duplicate_substrings(
        _wrap_documents(docs), min_length=PASSAGE_BYTES
    )
    return _apply_text_edits(
        cleaned_df.withColumn("edited", F.size("removed_spans") > 0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 4,096-token sequences, returning the segments with their token ids."""
    segments_df = pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
