"""Serialize WARC 1.1 records with generated headers and digests, and validate them on read."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

from swipesift.errors import InputError

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:swipesift:no-url"
_PAGE_ID = "Swipesift-Page-ID"
_ORIGINAL_PAGE_ID = "Swipesift-Refers-To-Page-ID"


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: swipesift\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: dict[str, Any], date: str, duplicate_idx: int = 0) -> bytes:
    """Build a response record, or a revisit of the original if the page's payload is None."""
    digest = page["digest"]
    is_revisit = page["payload"] is None
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _make_record_id(
            date, page["page_id"], page["url"], digest, duplicate_idx
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: page["page_id"],
    }
    if is_revisit:
        original_id = page["original_id"]
        original_url = page["original_url"]
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, original_id, original_url, digest, 0
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            _ORIGINAL_PAGE_ID: original_id,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    return _serialize_record(headers, http_headers.encode() + (page["payload"] or b""))


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield response and revisit records from a decompressed stream, verifying their digests."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        _require(version == _VERSION and stream.read(4) == _BLANK_LINE, "is malformed")
        _require(
            headers["WARC-Block-Digest"] == _sha1(block),
            "does not match its block digest",
        )
        if headers["WARC-Type"] in (RESPONSE, REVISIT):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    digest = headers["WARC-Payload-Digest"]
    url = headers["WARC-Target-URI"]
    n_bytes = int(http_headers.rpartition(b"Content-Length: ")[2])
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response:
        _require(
            (digest, n_bytes) == (_sha1(payload), len(payload)), "has another payload"
        )
    return {
        "page_id": int(headers[_PAGE_ID]) if _PAGE_ID in headers else None,
        "url": None if url == _NO_URL else url,
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": (
            int(headers[_ORIGINAL_PAGE_ID]) if _ORIGINAL_PAGE_ID in headers else None
        ),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": n_bytes,
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: dict[str, Any], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _sha1(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), b"\r\n", block, _BLANK_LINE])


def _make_record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters to prevent header injection."""
    return _NO_URL if url is None else quote(url, safe=punctuation)


def _sha1(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise InputError(f"A WARC record {reason}.")
