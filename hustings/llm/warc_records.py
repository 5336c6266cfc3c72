"""Read and write individual WARC 1.1 records (ISO 28500) on byte streams."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import zlib
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
MAX_HEADER_BYTES = 1 << 26
_COPY_BUFFER_BYTES = 1 << 20
_PAGE_URN_PREFIX = "<urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class MalformedRecord(ValueError):
    """Raised when the WARC record at the current stream position is invalid or truncated."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _parse_page_id(record_id: str) -> int | None:
    return (
        int(record_id[len(_PAGE_URN_PREFIX) : -1])
        if record_id.startswith(_PAGE_URN_PREFIX)
        else None
    )


def build_page_record(
    page_id: int | None, url: bytes, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit record with no payload if `refers_to` is set."""
    digest = payload_digest(payload)
    is_revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<urn:sha1:{digest}>"
            if page_id is None
            else f"{_PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"{_PAGE_URN_PREFIX}{refers_to}>",
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, colon, value in lines if colon}


def _read_header(source: BinaryIO) -> bytes:
    while (header := source.readline(_COPY_BUFFER_BYTES)).isspace():
        pass
    if header and not header.startswith(b"WARC/"):
        raise MalformedRecord(f"Expected a record, found {header[:40]!r}")
    while header and not header.endswith((b"\n\r\n", b"\n\n")):
        if not (line := source.readline(MAX_HEADER_BYTES - len(header))):
            raise MalformedRecord("A header does not end")
        header += line
    return header


def copy_as_member(
    source: BinaryIO, target: BinaryIO, level: int
) -> dict[str, str] | None:
    """Stream the next record into one gzip member. Return its header fields, or None at EOF."""
    if not (header := _read_header(source)):
        return None
    fields = parse_header_fields(header)
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecord("A record has no usable Content-Length")
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    remaining = int(fields["content-length"])
    target.write(compressor.compress(header))
    while remaining:
        if not (chunk := source.read(min(remaining, _COPY_BUFFER_BYTES))):
            raise MalformedRecord("A record is cut off")
        target.write(compressor.compress(chunk))
        remaining -= len(chunk)
    target.write(compressor.compress(RECORD_END) + compressor.flush())
    return fields


def read_member(member: bytes) -> tuple:
    """Decompress and parse a gzip member containing one record.

    Returns the page ID, record type, URL, payload, size and digest of the full payload, and the ID
    of the page that a revisit refers to.
    """
    record = io.BytesIO(zlib.decompress(member, GZIP_WBITS))
    fields = parse_header_fields(_read_header(record))
    record_type = fields.get("warc-type")
    payload = record.read(int(fields["content-length"]))
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    size = len(payload)
    digest = payload_digest(payload)
    if record_type == "revisit":
        content_length = parse_header_fields(http_header).get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    page_id, refers_to = (
        _parse_page_id(fields.get(f"warc-{f}", "")) for f in ("record-id", "refers-to")
    )
    return (
        page_id,
        record_type,
        fields.get("warc-target-uri"),
        payload,
        size,
        digest,
        refers_to,
    )
