"""Tests for WARC archives: lossless round trips, deterministic output and fault-tolerant commits."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from gaugeworks.llm import warc
from gaugeworks.llm.queries import archived_pages
from gaugeworks.llm.warc import read_warc, write_warc
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, skewed towards one host. One payload and one URL contain injected WARC record syntax.
PAGES = [
    (n, f"http://{'hot' if n % 3 else n}.example/", generate_text(n % 70, 150))
    for n in range(100)
]
PAGES += [
    (n, None, text)
    for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 20_000)], 2**40)
]
PAGES += [
    (
        -1,
        "http://x.example/é \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    )
]
SMALL_SIZE_LIMITS = {"file_bytes": 8000, "shard_bytes": 50_000}


def expected_records(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads)
        if len(payload) >= min_bytes
    }
    for page_id, payload in payloads:
        canonical_id = max_id_by_payload.get(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*/*/*.warc.gz"))
    }


def test_query_returns_response_and_revisit_records(spark, stored, sample):
    pages = PAGES + [
        (page_id + 1000, url, html) for page_id, url, html in sample("pages")
    ]
    assert_rows_equal(
        archived_pages(spark, stored(pages, "pages", PAGE_SCHEMA)),
        expected_records(pages),
    )
    assert archived_pages(spark, stored([], "pages", PAGE_SCHEMA)).count() == 0


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, cluttered, tmp_path
):
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        cluttered(PAGES, PAGE_SCHEMA),
        archive_dir,
        min_revisit_bytes=1,
        **SMALL_SIZE_LIMITS,
    )
    records_df = read_warc(spark, archive_dir)
    metadata_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(metadata_df, expected_records(PAGES, min_bytes=1))
    records_by_id = {record.record_id: record for record in records_df.collect()}
    resolved = [
        (record.page_id, records_by_id[record.refers_to_record or record_id].payload)
        for record_id, record in records_by_id.items()
    ]
    assert_rows_equal(
        resolved, [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )


def test_files_are_sorted_size_limited_deterministic_and_match_manifest(
    cluttered, tmp_path
):
    manifest = write_warc(
        cluttered(PAGES, PAGE_SCHEMA), str(tmp_path / "a"), **SMALL_SIZE_LIMITS
    ).collect()
    write_warc(
        cluttered(PAGES[::-1], PAGE_SCHEMA).repartition(7),
        str(tmp_path / "b"),
        **SMALL_SIZE_LIMITS,
    )
    files = read_archives(tmp_path / "a")
    target_uris = []
    assert (
        files == read_archives(tmp_path / "b")
        and len({name.split("-")[1] for name in files}) > 2
    )
    for name, n_records, n_bytes, sha256 in sorted(manifest):
        remaining, members = files.pop(name), []
        assert (len(remaining), hashlib.sha256(remaining).hexdigest()) == (
            n_bytes,
            sha256,
        )
        assert n_bytes <= 8000 or n_records == 1
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert len(members) == n_records + 1 and members[0].startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        target_uris += [
            member.split(b"WARC-Target-URI: ")[1].split()[0] for member in members[1:]
        ]
    assert (
        target_uris == sorted(target_uris)
        and len(target_uris) == len(PAGES)
        and not files
    )


def test_writes_duplicate_rows_and_null_ids(spark, cluttered, tmp_path):
    pages = [
        (1, "u", "a"),
        (1, "u", "a"),
        (None, "u", "a"),
        (None, None, None),
        (None, None, None),
        (1, "u", "b"),
    ]
    write_warc(cluttered(pages, PAGE_SCHEMA), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    expected = [(1, "response", None)] * 2 + [(1, "revisit", 1), (None, "revisit", 1)]
    expected += [(None, "response", None), (None, "revisit", None)]
    assert_rows_equal(
        records_df.select("page_id", "record_type", "refers_to"), expected
    )
    assert records_df.select("record_id").distinct().count() == len(pages)


def test_task_retry_is_idempotent_and_failed_job_does_not_commit(
    spark, cluttered, tmp_path, monkeypatch
):
    def make_failing_compressor(n_failures):
        def compress(record):
            if (
                b"Page-ID: 50\r\n" in record
                and TaskContext.get().attemptNumber() < n_failures
            ):
                raise OSError("a failure made up for the test")
            return zlib.compress(record, wbits=31)

        return compress

    write_warc(
        cluttered(PAGES, PAGE_SCHEMA), str(tmp_path / "calm"), **SMALL_SIZE_LIMITS
    )
    monkeypatch.setattr(warc, "_gzip", make_failing_compressor(1))
    write_warc(
        cluttered(PAGES, PAGE_SCHEMA), str(tmp_path / "retried"), **SMALL_SIZE_LIMITS
    )
    assert read_archives(tmp_path / "retried") == read_archives(
        tmp_path / "calm"
    ) and list(tmp_path.glob("retried/*/*/.*.open"))
    monkeypatch.setattr(warc, "_gzip", make_failing_compressor(99))
    with pytest.raises(Exception, match="made up for the test"):
        write_warc(
            cluttered(PAGES[:60], PAGE_SCHEMA),
            str(tmp_path / "retried"),
            **SMALL_SIZE_LIMITS,
        )
    assert read_warc(spark, str(tmp_path / "retried")).count() == len(PAGES)


def test_read_fails_on_corrupt_or_missing_archive(spark, cluttered, tmp_path):
    write_warc(cluttered([(1, "u", "some text")], PAGE_SCHEMA), str(tmp_path))
    (path,) = tmp_path.glob("*/*/*.warc.gz")
    # Deliberately corrupt the payload without changing its length.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"some text", b"same size")
        )
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, str(tmp_path)).collect()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path / "nothing"))
