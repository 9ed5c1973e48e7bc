"""Shared fixtures for the Spark session, sample tables and test helpers."""

import logging
import os
import shutil
import time
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeworks.reporting import LOGGER
from gaugeworks.session import build_session
from gaugeworks.sources.files import from_rows
from gaugeworks.sources.tables import SCHEMAS
from gaugeworks.streaming.runs import StreamRun
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once, in a non-UTC time zone to expose time zone dependencies."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("gaugeworks tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Copy the sample tables and add a file of edge-case rows to each. ``TEST_SCALE`` overrides the scale factor."""
    source_dir = Path(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        path = tables_dir / f"{name}.parquet"
        path.mkdir()
        shutil.copyfile(source_dir / path.name, path / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                EDGE_CASE_ROWS[name], pq.read_schema(source_dir / path.name)
            ),
            path / "odd.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def records(tables):
    """Return a function that reads the named table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{tables}/{name}.parquet").to_pylist()


@pytest.fixture
def make_tables(tables, tmp_path):
    """Return a function that writes the given rows per table and returns the directory. Other tables are empty."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name in SCHEMAS:
            schema = pq.read_schema(f"{tables}/{name}.parquet/odd.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows_by_table.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from a schema and rows. Single-column rows may be bare values."""
    return lambda schema, *rows: from_rows(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), str(tmp_path / "output"))


@pytest.fixture
def reports():
    """Capture the metrics logged during the test, as a list per subject."""
    metrics = defaultdict(list)
    handler = logging.Handler()
    handler.emit = lambda record: metrics[record.subject].append(record.figures)
    LOGGER.addHandler(handler)
    LOGGER.setLevel(logging.INFO)
    yield metrics
    LOGGER.removeHandler(handler)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configuration until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
