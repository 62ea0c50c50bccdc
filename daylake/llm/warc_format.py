"""Serialize and parse WARC records (ISO 28500) and the chunked HTTP bodies inside them (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_READ_CHUNK_BYTES = 1 << 24
_LENGTH_PATTERN = re.compile(r"[0-9]{1,30}")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class WarcFormatError(ValueError):
    """Raised when a WARC record or its HTTP response is malformed."""


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record with the given headers and a computed Content-Length."""
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + 2 * CRLF
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record begins here")
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        if not _LENGTH_PATTERN.fullmatch(length := headers.get("content-length", "")):
            raise WarcFormatError("a record has no valid length")
        yield headers, b"".join(_read_chunks(stream, int(length)))


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or only its status line and headers if `payload` is None."""
    if payload is None:
        return _RESPONSE_HEAD
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _RESPONSE_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoding it if chunked. Chunk extensions and trailers are skipped."""
    headers, separator, body = response.partition(2 * CRLF)
    if not separator:
        raise WarcFormatError("the HTTP head has no end")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[size_match.end() : offset - len(CRLF)])
    raise WarcFormatError("the chunked framing is broken")


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next `length` bytes in chunks, so a corrupt length can't cause a huge upfront allocation."""
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise WarcFormatError("a record is cut short")
        length -= len(chunk)
        yield chunk
