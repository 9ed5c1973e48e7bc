"""Tests for boilerplate removal, using reference SQL and synthetic sites."""

import duckdb

from gaugeworks.llm.line_dedup import remove_boilerplate, url_host
from gaugeworks.llm.queries import BOILERPLATE_REMOVAL_SQL, boilerplate_removal
from gaugeworks.plans import skew
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    generate_text,
)


def test_query_matches_reference_sql(spark, stored, sample):
    tables_dir = stored(
        sample("documents")
        + documents(
            EDGE_CASE_TEXTS * 5 + [generate_text(1, 40_000)], 10**6, source=None
        )
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{tables_dir}/documents.parquet/*.parquet'"
        )
        expected = conn.execute(BOILERPLATE_REMOVAL_SQL).fetchall()
    assert sum(row[3] for row in expected) > 100
    assert_rows_equal(boilerplate_removal(spark, tables_dir), expected)
    assert boilerplate_removal(spark, stored([])).count() == 0


def test_ratio_is_page_frequency_per_site(cluttered, monkeypatch, like_a_cluster):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    small_site = [
        "menu\nown 1\n menu \r",
        "own 2\n\nmenu",
        "menu",
        "half\nhalf\nhalf",
        "half",
        "half",
    ] + [None] * 2
    small_site[3] += "\nmenu"
    large_site = [f"menu\npage {n}" if n < 4 else f"page {n}" for n in range(20)]
    rows = documents(small_site, source=None) + documents(
        large_site, 100, source="large"
    )
    cleaned_rows = (
        remove_boilerplate(cluttered(rows), max_ratio=3 / 8, min_pages=2)
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned_rows] == [
        "own 1",
        "own 2\n",
        "",
        "half\nhalf\nhalf",
        *small_site[4:],
        *large_site,
    ]
    assert [(row.n_lines, row.n_dropped_lines) for row in cleaned_rows[:7:3]] == [
        (3, 2),
        (4, 1),
        (0, 0),
    ]


def test_counts_duplicate_rows_as_pages_and_preserves_columns(cluttered):
    df = cluttered(edge_case_documents())
    cleaned_df = remove_boilerplate(df, min_pages=2)
    assert_rows_equal(
        cleaned_df.drop("text", "n_lines", "n_dropped_lines"), df.drop("text")
    )
    assert_rows_equal(
        cleaned_df.filter("n_dropped_lines > 0").select("doc_id", "text"),
        [(-5, "")] * 2,
    )


def test_groups_pages_by_url_host(frame):
    urls = [
        "http://A.example/1",
        "https://a.example:8/2?q",
        "http://b.example",
        "not an address",
        None,
    ]
    pages_df = frame(
        "url string, body string",
        *[(url, f"footer\n{n}") for n, url in enumerate(urls)],
    )
    cleaned_df = remove_boilerplate(pages_df, url_host("url"), 0.5, 2, "body")
    assert_rows_equal(
        cleaned_df.select("body"), [("0",), ("1",), ("footer\n2",), ("3",), ("4",)]
    )
