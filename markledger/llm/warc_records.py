"""Serialize and parse individual WARC 1.1 ``response`` and ``revisit`` records."""

from __future__ import annotations

import hashlib
import string
import uuid
from base64 import b32decode, b32encode
from urllib.parse import quote

# WARC profile for a revisit record whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# WARC-Target-URI is required, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:invalid"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else PLACEHOLDER_URL


def _make_record_id(page_id: int | None, url: str | None, sha1: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url!r} {sha1}").urn


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return its deterministic record ID and bytes.

    ``page`` contains ``page_id``, ``url``, ``sha1``, ``payload_bytes``, and either its ``payload`` or, for a
    revisit, the ID and URL of the referenced page in ``original``.
    """
    original = page["original"]
    record_id = _make_record_id(page["page_id"], page["url"], page["sha1"])
    block = _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode() + (
        page["payload"] or b""
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_make_record_id(original['page_id'], original['url'], page['sha1'])}>",
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return record_id, b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def parse_record(record: bytes) -> dict:
    """Parse a WARC record, validating its block length and, for a response, its payload digest."""
    headers, body = _split_headers(record)
    record_id = headers["WARC-Record-ID"].strip("<>")
    block_length = int(headers["Content-Length"])
    http_headers, payload = _split_headers(body[:block_length])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if body[block_length:] != _BLANK_LINE or (
        is_response and hashlib.sha1(payload).digest() != b32decode(digest)
    ):
        raise ValueError(f"record {record_id} is damaged")

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "record_id": record_id,
        "page_id": get_int_header("Page-ID"),
        "url": (
            None
            if headers["WARC-Target-URI"] == PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "refers_to_record": (
            None if is_response else headers["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
