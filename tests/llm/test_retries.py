"""Tests that results are unchanged after mid-task failures and the loss of cached blocks."""

import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import language_model
from gaugeworks.llm.packing import pack_documents
from gaugeworks.llm.queries import WORD_TOKENIZER, resolve_vocabulary_path
from gaugeworks.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparison import assert_rows_equal
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, edited, generate_text
from tests.test_retries import fail_first_attempt

OPERATIONS = {
    "packing": lambda docs: pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER), 2, shard_bytes=20_000
    ),
    "scoring": lambda docs: language_model.score_documents(
        docs, F.col("doc_id") < 5, block_bytes=4000
    ),
    "repeats": lambda docs: remove_duplicate_substrings(docs, 100, block_bytes=4000),
}


@pytest.fixture
def docs(frame):
    return frame(
        DOCUMENT_SCHEMA,
        *documents([edited(generate_text(n % 7, 200), n, 4) for n in range(30)]),
    ).repartition(2, "doc_id")


@pytest.mark.parametrize("name", OPERATIONS)
def test_task_retry_produces_same_results(docs, name):
    assert_rows_equal(
        OPERATIONS[name](fail_first_attempt(docs)), OPERATIONS[name](docs)
    )


def test_recomputed_blocks_match_counts_after_cache_loss(spark, docs, monkeypatch):
    expected = OPERATIONS["scoring"](docs).collect()
    original_map_with_totals = language_model.map_with_totals

    def clear_cache_and_map(*args):
        spark.catalog.clearCache()
        return original_map_with_totals(*args)

    monkeypatch.setattr(language_model, "map_with_totals", clear_cache_and_map)
    random_order_df = docs.sortWithinPartitions(
        F.expr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert_rows_equal(OPERATIONS["scoring"](random_order_df), expected)
