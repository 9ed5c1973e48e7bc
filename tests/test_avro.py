"""Tests for Avro payload decoding."""

import struct
from contextlib import suppress

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.jobs import messages
from gaugeworks.sources import avro
from gaugeworks.sources.avro import decode_avro
from gaugeworks.sources.files import from_rows
from gaugeworks.streaming.ingest import stream_avro_ingest
from tests.avro_records import (
    decode_account,
    decode_name,
    encode_account,
    encode_blocks,
    encode_long,
    encode_name,
)
from tests.comparison import assert_rows_equal
from tests.streams import FileStreamSource, delete_last_commit


def _decode_valid_payloads(payloads: dict[int, bytes], decode) -> list[tuple]:
    rows = []
    for message_id, payload in payloads.items():
        with suppress(ValueError):
            rows.append((message_id, *decode(payload)))
    return rows


def _topic_payloads(records, topic: str) -> dict[int, bytes]:
    return {
        row["message_id"]: row["payload"]
        for row in records("topic_messages")
        if row["topic"] == topic
    }


def test_ingest_decodes_names_and_reports_rejected_count(
    spark, tables, records, reports
):
    payloads = _topic_payloads(records, "names")
    expected = _decode_valid_payloads(payloads, decode_name)
    assert_rows_equal(messages.stream_avro_ingest(spark, tables), expected)
    assert reports["name_records"][0]["n_rejected"] == len(payloads) - len(expected) > 0


def test_decodes_nested_account_records(spark, tables, records):
    assert_rows_equal(
        messages.avro_nested_decode(spark, tables),
        _decode_valid_payloads(_topic_payloads(records, "accounts"), decode_account),
    )


NAME_PAYLOADS = st.builds(
    encode_name,
    st.text(max_size=200),
    st.text(max_size=3),
    st.integers(-(2**32), 2**32),
)
CORRUPT_PAYLOADS = st.builds(
    lambda payload, prefix_length, suffix: payload[:prefix_length] + suffix,
    NAME_PAYLOADS,
    st.integers(0, 12),
    st.binary(max_size=4),
)


@settings(max_examples=5, deadline=None, database=None)
@given(payloads=st.lists(NAME_PAYLOADS | CORRUPT_PAYLOADS, min_size=40, max_size=80))
def test_matches_reference_decoder(spark, payloads):
    decoded_df = decode_avro(
        from_rows(spark, enumerate(payloads), "id int, payload binary"),
        "payload",
        messages.NAME_AVRO_SCHEMA,
    )
    assert_rows_equal(
        decoded_df.dropna().select("id", "record.*"),
        _decode_valid_payloads(dict(enumerate(payloads)), decode_name),
    )


def test_decodes_mixed_types_and_named_type_references(frame):
    schema = """{"type": "record", "name": "all", "fields": [
        {"name": "flag", "type": "boolean"},
        {"name": "wide", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "first", "type": {"type": "record", "name": "test.cell", "fields": [{"name": "x", "type": "float"}]}},
        {"name": "grid", "type": {"type": "array", "items": {"type": "array", "items": ["cell", "null"]}}}]}"""
    encoded_float = struct.pack("<f", 0.5)
    grid = encode_blocks(
        [
            encode_blocks([b"\0" + encoded_float, b"\2"], per_block=1, sized=True),
            encode_blocks([]),
        ]
    )
    body = encode_long(-(2**63)) + encoded_float + grid
    oversized_count_payload = (
        b"\1" + encode_long(0) + encoded_float + encode_long(2**62)
    )
    decoded_df = decode_avro(
        frame("payload binary", b"\1" + body, b"\2" + body, oversized_count_payload),
        "payload",
        schema,
    )
    assert_rows_equal(
        decoded_df.select("record"),
        [((True, -(2**63), (0.5,), [[(0.5,), None], []]),), (None,), (None,)],
    )


def test_decodes_and_validates_small_and_large_collections(spark, make_tables):
    tags = [f"tag {n}" for n in range(500)]
    scores = [(str(n % 70), n / 2) for n in range(90)]
    sized_payload = encode_account(tags=tags, scores=scores, per_block=40, sized=True)
    payloads = [
        sized_payload,
        *[
            encode_account(tags=tags[:n], scores=scores[:n], per_block=7)
            for n in (0, 31, 32, 33, 500)
        ],
    ]
    # Deliberately malformed payloads: truncated, invalid UTF-8, and a block that exceeds its declared size.
    payloads += [
        sized_payload[:2000],
        encode_account(tags=[*tags, b"\xff"]),
        sized_payload.replace(b"\x0etag 300", b"\x10tag 3000"),
    ]
    rows = [
        {"message_id": n, "topic": "accounts", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    expected = _decode_valid_payloads(dict(enumerate(payloads[:6])), decode_account)
    assert_rows_equal(
        messages.avro_nested_decode(spark, make_tables(topic_messages=rows)), expected
    )
    assert len(expected) == 6


def test_large_collection_decodes_in_few_read_calls(monkeypatch):
    original_read = avro._BatchDecoder.read
    read_calls = []
    monkeypatch.setattr(
        avro._BatchDecoder,
        "read",
        lambda *args: read_calls.append(1) or original_read(*args),
    )
    payload = encode_blocks([encode_blocks([encode_long(n)]) for n in range(20_000)])
    schema = avro._resolve_schema(
        {"type": "array", "items": {"type": "array", "items": "long"}}, {}
    )
    assert avro._decode(pa.array([payload]), schema).to_pylist() == [
        [[n] for n in range(20_000)]
    ]
    assert len(read_calls) < 150


@pytest.mark.parametrize(
    "union", [["int", "string"], ["null", "int", "string"], ["null"], "self"]
)
def test_rejects_unsupported_unions_and_recursive_schemas(frame, union):
    with pytest.raises(ValueError):
        decode_avro(
            frame("payload binary"),
            "payload",
            {
                "type": "record",
                "name": "self",
                "fields": [{"name": "x", "type": union}],
            },
        )


def test_ingest_resumes_from_checkpoint_and_quarantines_invalid_messages(
    spark, tmp_path, run
):
    source = FileStreamSource(spark, tmp_path, "message_offset bigint, payload binary")
    stream_avro_ingest(
        source.put((0, encode_name("A", "B", 1)), (1, b"\x7f")),
        run,
        messages.NAME_AVRO_SCHEMA,
    )
    delete_last_commit(run)
    outputs = stream_avro_ingest(
        source.put((2, encode_name("A", "B", 1)), (3, None)),
        run,
        messages.NAME_AVRO_SCHEMA,
    )
    assert_rows_equal(outputs["decoded"], [(0, "A", "B", 1), (2, "A", "B", 1)])
    assert_rows_equal(outputs["rejected"], [(1, b"\x7f"), (3, None)])
