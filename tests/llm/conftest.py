"""Shared input fixtures for the training-data operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "key",
    "size",
    "host",
    "block",
    "bucket",
    "node",
    "words",
    "vector",
    "start",
    "a.b",
]


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the named sample table as a list of tuples."""
    return lambda name: [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    ]


@pytest.fixture
def cluttered(frame):
    """Return a function that builds a multi-partition DataFrame with extra ``CONFLICTING_COLUMN_NAMES`` columns."""

    def create_df(rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
        return (
            frame(schema, *rows)
            .repartition(3)
            .select(
                "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
            )
        )

    return create_df


@pytest.fixture
def stored(frame, tmp_path_factory):
    """Return a function that writes rows as a Parquet table in a new directory and returns that directory."""

    def write_table(
        rows: list[tuple], name: str = "documents", schema: str = DOCUMENT_SCHEMA
    ) -> str:
        tables_dir = tmp_path_factory.mktemp("corpus")
        frame(schema, *rows).coalesce(2).write.parquet(f"{tables_dir}/{name}.parquet")
        return str(tables_dir)

    return write_table
