"""Encode and decode WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record. Field names are lowercased, and `http` is empty unless the block is an HTTP message."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives and their indexes."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Make a URL safe for a header by percent-encoding spaces, line breaks and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress one record. Fields whose value is None are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}"
        for name, value in all_fields.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1{header}".encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def decode_record(member: bytes) -> WarcRecord:
    """Parse one compressed record. Raise ValueError if it is corrupt or the gzip member contains extra data."""
    try:
        header, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    fields = _parse_headers(header)
    length = int(fields.get("content-length", 0))
    if not header.startswith(b"WARC/1.") or rest[length:] != _BLANK_LINE:
        raise ValueError("not a single whole WARC record")
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, {}, rest[:length])
    http_header, _, payload = rest[:length].partition(_BLANK_LINE)
    return WarcRecord(fields, _parse_headers(http_header), payload)


def iter_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each gzip member of a stream, still compressed. Raise ValueError if the last member is truncated."""
    unread = b""
    while unread or (unread := stream.read(_READ_BYTES)):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := unread or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            decompressor.decompress(chunk)
            unread = decompressor.unused_data
            parts.append(chunk[: len(chunk) - len(unread)])
        yield b"".join(parts)


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in lines}
