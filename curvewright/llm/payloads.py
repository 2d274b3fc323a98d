"""Decode HTTP response bodies to text, handling transfer encoding, compression and charset."""

import codecs
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]++)[^\n]*+\n")
CHARSET = re.compile(
    rb"""(?:charset|<\?xml[^>]*encoding)\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
GZIP_MAGIC = b"\x1f\x8b"

# Content encodings that are deflate streams, with or without a wrapper.
DEFLATE_CODINGS = ("gzip", "x-gzip", "deflate")

# Charset by byte-order mark (BOM). Order matters: the UTF-32 LE BOM starts with the UTF-16 LE BOM.
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class DecodedBody(NamedTuple):
    """The decoded ``body`` (None on failure) and any ``issue`` that caused full or partial loss."""

    body: bytes | None
    issue: str | None = None


def decode_body(body: bytes, headers: dict[str, str], max_bytes: int) -> DecodedBody:
    """Decode chunked transfer and content encodings, limiting decompression to ``max_bytes``."""
    if "chunked" in headers.get("transfer-encoding", "").lower() and CHUNK_SIZE.match(
        body
    ):
        body = _dechunk(body)
    issue = None
    for encoding in reversed(
        re.findall(r"[^,\s]+", headers.get("content-encoding", "").lower())
    ):
        if body and encoding in DEFLATE_CODINGS:
            body, new_issue = _decompress(body, max_bytes)
            issue = new_issue or issue
        elif body and encoding != "identity":
            return DecodedBody(None, "unknown_coding")
    return DecodedBody(body, issue)


def decode(body: bytes, content_type: str) -> str:
    """Decode to text using the BOM, falling back to a supported declared charset, then UTF-8."""
    bom_charsets = (
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    declared_charsets = CHARSET.findall(content_type.encode() + b"\n" + body[:1024])
    for charset in (*bom_charsets, *map(bytes.decode, declared_charsets)):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset, errors="replace").removeprefix("\ufeff")
    return body.decode(errors="replace")


def _dechunk(body: bytes) -> bytes:
    chunks, position = [], 0
    while (header := CHUNK_SIZE.match(body, position)) and (size := int(header[1], 16)):
        position = min(header.end() + size, len(body))
        chunks.append(body[header.end() : position])
    return b"".join(chunks)


def _decompress(body: bytes, max_bytes: int) -> DecodedBody:
    """Decompress gzip, zlib or raw deflate, detecting the format because servers mislabel it."""
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            return _inflate_members(body, window_bits, max_bytes)
    return DecodedBody(None, "broken_coding")


def _inflate_members(
    compressed: bytes, window_bits: int, max_bytes: int
) -> DecodedBody:
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(window_bits)
        decompressed += decompressor.decompress(
            compressed, max_bytes + 1 - len(decompressed)
        )
        if len(decompressed) > max_bytes:
            return DecodedBody(None, "too_large")
        compressed = decompressor.unused_data
        if not compressed.startswith(GZIP_MAGIC):
            return DecodedBody(
                bytes(decompressed), None if decompressor.eof else "truncated"
            )
