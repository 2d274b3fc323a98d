"""Build the metadata and plain-text derivatives of a web archive (WARC, ISO 28500).

Each ``response`` record produces a ``metadata`` record, with its headers, digests and links as
JSON, and a ``conversion`` record with its visible text. Both reference the response in
``WARC-Refers-To``, and the metadata references the conversion in ``WARC-Concurrent-To``. Record ids
are derived from the response, so task retries write identical bytes. No shuffle is required.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, instr, lit, replace, substr, url_decode

from curvewright.llm import frames, payloads
from curvewright.llm.markup import Page, parse_page

RECORD_END = "\r\n\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
HTML_TYPES = ("", "text/html", "application/xhtml+xml")

# Default limit on decompressed body size. A Spark row can't hold much more than two copies of it.
MAX_INFLATED_BYTES = 1 << 29

# Output schema: metadata about each derivative and its source, plus the serialised ``record``.
FIELDS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "warc_date": "string",
    "block_digest": "string",
    "source_payload_digest": "string",
    "source_intact": "boolean",
    "conversion_issue": "string",
    "record": "string",
}


class Message(NamedTuple):
    """A WARC record or an HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split at the first blank line, unfolding headers and skipping those without a colon."""
        header, *body = BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = HEADER_FOLD.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def derive_records(
    records: DataFrame,
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
    skip_too_large: bool = False,
) -> DataFrame:
    """Replace each response in the ``record`` column with its metadata and conversion records.

    Output rows have the ``FIELDS`` columns, the record block as ``content``, and the other input
    columns. ``source_intact`` is true if the response matches its declared length and digests.

    ``conversion_issue`` explains why a response has only a metadata record: ``not_text``,
    ``unknown_coding`` or ``broken_coding``. It is ``truncated`` if a compressed body ends early, in
    which case the available text is converted. A body that decompresses beyond
    ``max_inflated_bytes`` may be a decompression bomb and fails the job; with ``skip_too_large`` it
    is flagged as ``too_large`` instead.

    An empty page produces an empty conversion. Nulls, other record types and non-WARC data are
    dropped. Duplicate responses produce duplicate rows.
    """
    temp_col = frames.unique_column_name(records, "derived")

    def derive(batch: pa.Array) -> dict:
        derived = [
            _build_derivatives(data or b"", max_inflated_bytes)
            for data in batch.to_pylist()
        ]
        for metadata, *_ in filter(None, derived):
            if metadata["conversion_issue"] == "too_large" and not skip_too_large:
                raise ValueError(
                    f"{metadata['refers_to']} inflates beyond max_inflated_bytes."
                )
        return {temp_col: pa.array(derived)}

    schema = ", ".join(f"{field}: {data_type}" for field, data_type in FIELDS.items())
    source = col("record").cast("binary")
    derived_df = frames.with_batch_columns(
        records, [source], derive, f"{temp_col} array<struct<{schema}>>"
    )
    exploded_df = derived_df.withColumn(temp_col, explode(temp_col))
    exploded_df = exploded_df.withColumns(
        {field: col(temp_col)[field] for field in FIELDS}
    ).drop(temp_col)
    return exploded_df.withColumn(
        "content", substr("record", instr("record", RECORD_END) + 4)
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per partition."""
    output_df = records.select(col("record").cast("string")).dropna()
    output_df.write.text(path, compression="gzip", lineSep=RECORD_END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one (``path``, ``record``) row per record.

    Each ``*.gz`` file is streamed through one task, so it has no size limit. Other files are loaded
    into memory as stored, subject to Spark's 2 GB limit. A truncated or non-WARC file fails the job
    to avoid silent data loss.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for file_path, chunks in groupby(rows, itemgetter(0)):
            stream = io.BufferedReader(
                _ReassembledStream(chunk.as_buffer() for _, chunk in chunks)
            )
            for records in _batch_records(_split_records(stream)):
                yield pa.record_batch(
                    {"path": pa.repeat(file_path, len(records)), "record": records}
                )

    # Gzipped files are not splittable, so all chunks of a file reach the same task in order.
    chunks_df = spark.read.text(path, lineSep=RECORD_END)
    files_df = spark.read.format("binaryFile").load(path)
    is_streamed = col("_metadata.file_name").endswith(".gz")
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    streamed_df = chunks_df.where(is_streamed).select(
        file_path.alias("path"), col("value").cast("binary")
    )
    frames.configure_arrow_batch_size(spark)
    combined_df = streamed_df.union(
        files_df.where(~is_streamed).select("path", "content")
    )
    return combined_df.mapInArrow(parse_partition, "path string, record binary")


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32 SHA-1, prefixed with the algorithm name."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty ``fields`` and the two trailing CRLFs."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block


def _build_derivatives(data: bytes, max_inflated_bytes: int) -> list[dict]:
    response = Message.parse(data)
    headers = response.by_name()
    if (
        not response.first_line.startswith("WARC/")
        or headers.get("warc-type") != "response"
    ):
        return []
    length = _declared_length(headers)
    block = response.body[:length]
    fallback_message = Message(
        "", [("Content-Type", headers.get("content-type", ""))], block
    )
    http = Message.parse(block) if block.startswith(b"HTTP/") else fallback_message
    page, issue = _extract_page(http, max_inflated_bytes)

    source_info = {
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": headers.get("warc-date"),
        "source_payload_digest": headers.get("warc-payload-digest")
        or compute_digest(http.body),
        "source_intact": len(block) == length
        and _verify_digest(block, headers.get("warc-block-digest"))
        and _verify_digest(http.body, headers.get("warc-payload-digest")),
        "conversion_issue": issue,
    }
    namespace = uuid.UUID(bytes=hashlib.sha1(data).digest()[:16])
    ids = {
        warc_type: f"<{uuid.uuid5(namespace, warc_type).urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_row(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> dict:
        block = content.encode(errors="replace")
        record_info = {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "block_digest": compute_digest(block),
        }
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": source_info["warc_date"],
            "WARC-Target-URI": source_info["target_uri"],
            "WARC-Refers-To": source_info["refers_to"],
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": record_info["block_digest"],
            "Content-Type": content_type,
        }
        return source_info | record_info | {"record": format_record(fields, block)}

    metadata_json = json.dumps(
        _build_envelope(response, http, page, source_info), ensure_ascii=False
    )
    if page is None:
        return [build_row("metadata", "application/json", metadata_json)]
    return [
        build_row("metadata", "application/json", metadata_json, ids["conversion"]),
        build_row("conversion", "text/plain; charset=utf-8", page.text),
    ]


def _build_envelope(
    response: Message, http: Message, page: Page | None, source_info: dict
) -> dict:
    """Build the metadata envelope, with headers as pairs to preserve order, case and duplicates."""
    payload = {
        "Status-Line": http.first_line,
        "Headers": http.fields,
        "Entity-Length": len(http.body),
        "Entity-Digest": source_info["source_payload_digest"],
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    return {
        "Format": response.first_line,
        "WARC-Header-Metadata": response.fields,
        "Intact": source_info["source_intact"],
        "Payload-Metadata": payload,
    }


def _declared_length(headers: dict[str, str]) -> int | None:
    digits = re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""))
    return int(digits[0]) if digits else None


def _verify_digest(data: bytes, declared: str | None) -> bool:
    """Check a declared Base32 or hex digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return expected.rstrip("=") in (actual.hex(), actual_base32)


def _extract_page(
    http: Message, max_inflated_bytes: int
) -> tuple[Page | None, str | None]:
    """Return the parsed page (or None) and any issue that prevented full text extraction."""
    headers = http.by_name()
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None, "not_text"
    body, issue = payloads.decode_body(http.body, headers, max_inflated_bytes)
    if body is None:
        return None, issue
    text = payloads.decode(body, content_type)
    return (
        parse_page(text) if media_type in HTML_TYPES else Page(None, text, [], [])
    ), issue


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``RECORD_END``."""

    def __init__(self, chunks: Iterator[pa.Buffer]) -> None:
        self.current = pa.BufferReader(next(chunks))
        self.rest = (part for chunk in chunks for part in (RECORD_END.encode(), chunk))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (data := self.current.read(len(buffer))):
            if (part := next(self.rest, None)) is None:
                break
            self.current = pa.BufferReader(part)
        buffer[: len(data)] = data
        return len(data)


def _split_records(stream: io.BufferedReader) -> Iterator[bytes]:
    if stream.peek().startswith(payloads.GZIP_MAGIC):
        stream = gzip.open(stream)
    for line in filter(bytes.strip, stream):
        header = line + b"".join(takewhile(bytes.strip, stream)) + b"\r\n"
        length = _declared_length(Message.parse(header).by_name())
        block = stream.read(length or 0)
        if not line.startswith(b"WARC/") or len(block) != length:
            raise ValueError(f"Not a whole WARC record: {header[:80]!r}")
        yield header + block


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= frames.SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
