"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 15


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url or NO_URL)


def _build_record_id(capture: Mapping[str, Any], digest: str) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def encode_capture(
    capture: Mapping[str, Any], payload: bytes, original: Mapping[str, Any] | None
) -> bytes:
    """Encode a response record or, if ``original`` is given, a revisit record containing only the HTTP header.

    Both ``capture`` and ``original`` must have ``page_id``, ``url`` and ``date``.
    """
    digest = sha1_base32(payload)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "Refers-To-Page-ID": original["page_id"],
    }
    return _encode_record(headers | revisit_headers, http_header)


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, keeping only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def parse_capture(record: bytes) -> dict[str, Any] | None:
    """Parse a response or revisit record, or return ``None`` for other types. Verifies a response's SHA-1 digest."""
    headers, body = _split_headers_and_body(record)
    if not record.startswith(b"WARC/1.") or len(body) != int(
        headers.get("content-length", -1)
    ) + len(_BLANK_LINE):
        raise ValueError("A gzip member must hold exactly one WARC record")
    record_type = headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(body[: -len(_BLANK_LINE)])
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    digest = sha1_base32(payload) if record_type == "response" else expected_digest
    if algorithm == "sha1" and expected_digest != digest:
        raise ValueError(
            f"The payload of {headers.get('warc-record-id')} doesn't match its digest"
        )
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_type": record_type,
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else _parse_optional_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload": payload if record_type == "response" else None,
    }
