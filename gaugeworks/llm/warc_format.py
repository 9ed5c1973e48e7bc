"""Serialize and parse WARC 1.1 records (ISO 28500) that contain or refer to an HTTP response."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The profile that the standard defines for a revisit of an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """Key that distinguishes archived pages with the same payload. ``repeat`` is the index among duplicate rows."""

    page_id: int | None
    url: str | None
    repeat: int = 0

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id for this capture and digest."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*self, digest))).urn}>"

    def target(self) -> str:
        """Return the target URI, percent-encoded to prevent header injection."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def encode_base32(sha1: bytes) -> str:
    """Encode a SHA-1 digest in base32, as used in WARC headers."""
    return base64.b32encode(sha1).decode()


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in upper-case base32."""
    return encode_base32(hashlib.sha1(content).digest())


def _build_record(
    record_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    block_headers = {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**base_headers, **headers, **block_headers}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def build_info_record(file_name: str, first_record: bytes, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    record_id = Capture(None, file_name).record_id(compute_digest(first_record))
    return _build_record(
        "warcinfo",
        record_id,
        date,
        headers,
        b"software: gaugeworks\r\nformat: WARC File Format 1.1\r\n",
    )


def _build_http_headers(size: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )


def _build_page_headers(page: Capture, digest: str) -> dict[str, object]:
    return {
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def build_response_record(page: Capture, payload: bytes, date: str) -> bytes:
    """Build a ``response`` record containing the page's payload."""
    digest = compute_digest(payload)
    block = _build_http_headers(len(payload)) + payload
    return _build_record(
        "response",
        page.record_id(digest),
        date,
        _build_page_headers(page, digest),
        block,
    )


def build_revisit_record(
    page: Capture, original: Capture, digest: str, size: int, date: str
) -> bytes:
    """Build a ``revisit`` record that refers to ``original`` for the payload with the given digest and size."""
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit",
        page.record_id(digest),
        date,
        _build_page_headers(page, digest) | revisit_headers,
        _build_http_headers(size),
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verify_digest(
    content: bytes, expected_digest: str | None, headers: dict[str, str]
) -> str:
    digest = compute_digest(content)
    if (
        expected_digest
        and expected_digest.startswith("sha1:")
        and expected_digest != f"sha1:{digest}"
    ):
        raise CorruptArchiveError(
            f"the record {headers.get('warc-record-id')} does not match its digest"
        )
    return digest


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise CorruptArchiveError(f"{version[:40]!r} does not start a record")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"the record {headers.get('warc-record-id')} is cut off"
            )
        _verify_digest(block, headers.get("warc-block-digest"), headers)
        yield headers, block


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def read_pages(stream: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield the response and revisit records of an uncompressed archive, verifying their digests."""
    for headers, block in _iter_records(stream):
        record_type = headers.get("warc-type")
        expected_digest = headers.get("warc-payload-digest")
        http_headers, _, payload = block.partition(_BLANK_LINE)
        if record_type == "response":
            size = len(payload)
            digest = _verify_digest(payload, expected_digest, headers)
        elif record_type == "revisit":
            size = _parse_optional_int(
                _parse_headers(http_headers.splitlines()).get("content-length")
            )
            payload = None
            digest = expected_digest and expected_digest.partition(":")[2]
        else:
            continue
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": headers.get("warc-target-uri"),
            "record_type": record_type,
            "record_id": headers.get("warc-record-id"),
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "refers_to_record": headers.get("warc-refers-to"),
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": payload,
        }
