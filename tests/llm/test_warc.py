"""Test WARC I/O and derived records on synthetic data, some of it deliberately malformed."""

import gzip
import hashlib
import json
import random
import time
import zlib
from html.parser import HTMLParser

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import lit

from curvewright.llm import warc
from curvewright.llm.markup import BLOCK_TAGS, parse_page
from tests.llm import corpus
from tests.support import make_df

PAGE_HTML = """<!DOCTYPE html><HTML><head><title>Tea &amp; cake</title><meta name=author content='A. N.'>
<style>p{margin:0}</style><script src="/a.js">var t = "</p>";</script></head><body>
<!-- <p>no</p> --><h1>Caf&eacute;</h1><p>1 < 2, <b>bo</b>ld<br>next
line <a title="a > b" HREF="/x?a=1&amp;b=2">link</a></body>"""
EXPECTED_TEXT = "Tea & cake\nCafé\n1 < 2, bold\nnext line link"


def make_response_record(number, body, headers="Content-Type: text/html", **overrides):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": f"https://example.org/{number}",
        "WARC-Block-Digest": warc.compute_digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return warc.format_record(
        default_fields | {k.replace("_", "-"): v for k, v in overrides.items()}, block
    )


def records(spark, *raw_records):
    return make_df(spark, "number int, record binary", enumerate(raw_records))


def texts(rows):
    return {row.number: row.content for row in rows if row.warc_type == "conversion"}


def test_parse_page_extracts_title_text_links_and_meta_tags():
    links = [
        {"path": "SCRIPT@/src", "url": "/a.js"},
        {"path": "A@/href", "url": "/x?a=1&b=2"},
    ]
    assert parse_page(PAGE_HTML) == (
        "Tea & cake",
        EXPECTED_TEXT,
        links,
        [{"name": "author", "content": "A. N."}],
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b= ", "&#1"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 200_000)
    assert time.process_time() - start_time < 5


def test_replaces_out_of_range_character_reference():
    assert parse_page(f"a&#{'9' * 5000};b &#{'0' * 5000}65;").text == "a\ufffdb A"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n folded"
    )
    raw_record = make_response_record(
        0, PAGE_HTML.encode(), headers, WARC_IP_Address="192.0.2.1"
    )
    source = warc.Message.parse(raw_record)
    metadata, conversion = warc.derive_records(records(spark, raw_record)).collect()
    for row in (metadata, conversion):
        parsed = warc.Message.parse(row.record.encode())
        fields = dict(parsed.fields)
        assert parsed.body == row.content.encode() and row.source_intact
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:0>"
        assert fields["WARC-Target-URI"] == "https://example.org/0"
        assert (
            fields["WARC-Block-Digest"]
            == row.block_digest
            == warc.compute_digest(parsed.body)
        )
        assert int(fields["Content-Length"]) == len(parsed.body)
        assert row.source_payload_digest == dict(source.fields)["WARC-Payload-Digest"]
    assert f"WARC-Concurrent-To: {conversion.record_id}" in metadata.record
    assert (
        conversion.content == EXPECTED_TEXT
        and conversion.record_id != metadata.record_id
    )
    envelope = json.loads(metadata.content)
    assert [*map(tuple, envelope["WARC-Header-Metadata"])] == source.fields
    cookies = envelope["Payload-Metadata"]["Headers"][1:]
    assert cookies == [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2; folded"]]


def test_decodes_http_encodings_and_charsets(spark):
    gzipped = gzip.compress("<p>é".encode())
    chunked = b"3;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    cases = [
        (chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
        (b"\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        (b'<meta charset="latin1">\xe9', "Content-Type: text/html"),
        ("\ufeffé".encode(), "Content-Type: text/html; charset=no-such-thing"),
        (
            gzip.compress(b"<p>\xc3") + gzip.compress(b"\xa9") + b"\0",
            "Content-Encoding: x-gzip",
        ),
        (zlib.compress("é".encode(), wbits=-15), "Content-Encoding: deflate"),
        (zlib.compress(gzipped), "Content-Encoding: gzip, deflate"),
        ("<p>é".encode("utf-16"), "Content-Type: text/html"),
        ("\ufeffé".encode("utf-16-be"), "Content-Type: text/plain; charset=utf-8"),
        ("é".encode("utf-32"), "Content-Type: text/plain"),
        (
            b'<?xml version="1.0" encoding="latin1"?><title/><script src="a.js"/><p>\xe9</p>',
            "Content-Type: application/xhtml+xml",
        ),
    ]
    raw_records = (make_response_record(n, *case) for n, case in enumerate(cases))
    rows = warc.derive_records(records(spark, *raw_records)).collect()
    assert texts(rows) == dict.fromkeys(range(len(cases)), "é")
    assert {row.conversion_issue for row in rows} == {None}


def test_reports_conversion_issues_and_fails_on_decompression_bomb_unless_skipped(
    spark,
):
    cases = {
        None: (gzip.compress(b"a" * 100), "Content-Encoding: gzip"),
        "truncated": (gzip.compress(b"half of it", 0)[:-14], "Content-Encoding: gzip"),
        "too_large": (gzip.compress(b"a" * 60) * 2, "Content-Encoding: gzip"),
        "broken_coding": (b"not gzip", "Content-Encoding: gzip"),
        "unknown_coding": (b"?", "Content-Encoding: br"),
        "not_text": (b"\x89PNG", "Content-Type: image/png"),
    }
    records_df = records(
        spark,
        *(make_response_record(n, *case) for n, case in enumerate(cases.values())),
    )
    rows = warc.derive_records(
        records_df, max_inflated_bytes=100, skip_too_large=True
    ).collect()
    assert [
        row.conversion_issue for row in rows if row.warc_type == "metadata"
    ] == list(cases)
    assert texts(rows) == {0: "a" * 100, 1: "half"}
    with pytest.raises(PythonException, match="<urn:test:2> inflates beyond"):
        warc.derive_records(records_df, max_inflated_bytes=100).collect()


class ReferenceTextExtractor(HTMLParser):
    """Extract a page's visible text using the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.lines = [""]
        self.feed(page)
        self.close()
        self.text = "\n".join(
            " ".join(line.split()) for line in self.lines if line.strip()
        )

    def handle_starttag(self, tag, attributes=None):
        if tag in BLOCK_TAGS or tag == "title":
            self.lines.append("")

    handle_endtag = handle_starttag

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.lines[-1] += data


def test_sample_page_text_matches_stdlib_parser(spark, sample_dir):
    pages = corpus.table(sample_dir, "pages")["html"].to_pylist()
    bodies = (gzip.compress(page.encode()) for page in pages)
    raw_records = (
        make_response_record(n, body, "Content-Encoding: gzip")
        for n, body in enumerate(bodies)
    )
    rows = warc.derive_records(records(spark, *raw_records)).collect()
    assert len(rows) == 2 * len(pages)
    assert texts(rows) == {
        n: ReferenceTextExtractor(page).text for n, page in enumerate(pages)
    }
    assert all(
        row.refers_to == f"<urn:test:{row.number}>" and row.source_intact
        for row in rows
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = corpus.generate_text(1, 300_000)
    raw_records = [
        make_response_record(0, b""),
        make_response_record(1, long_text.encode()),
        make_response_record(2, b"tampered").replace(b"tampered", b"Tampered"),
        make_response_record(3, b"cut short")[:-6],
        make_response_record(4, b"\x89PNG", "Content-Type: image/png"),
        make_response_record(5, b"not gzip", "Content-Encoding: gzip"),
        make_response_record(0, b""),
        make_response_record(7, b"", WARC_Type="request"),
        None,
        b"",
        b"\xff junk",
    ]
    records_df = corpus.with_collision_columns(records(spark, *raw_records)).withColumn(
        "content", lit(1)
    )
    rows = warc.derive_records(records_df).collect()
    corpus.assert_collision_columns_preserved(rows)
    assert texts(rows) == {0: "", 1: long_text, 2: "Tampered", 3: "cut", 6: ""}
    metadata = {row.number: row for row in rows if row.warc_type == "metadata"}
    assert [n for n in range(7) if not metadata[n].source_intact] == [2, 3]
    assert len(metadata) == 7 and metadata[0].record == metadata[6].record
    assert warc.derive_records(records(spark)).collect() == []
    assert warc.derive_records(records(spark, None)).collect() == []


def test_archives_round_trip_and_truncated_archive_is_rejected(spark, tmp_path):
    raw_records = [
        make_response_record(0, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"),
        make_response_record(1, PAGE_HTML.encode()),
    ]
    warc.write_records(records(spark, *raw_records, None), str(tmp_path / "crawl"))
    crawl_df = warc.read_records(spark, str(tmp_path / "crawl"))
    assert sorted(bytes(row.record) for row in crawl_df.collect()) == raw_records

    derived_df = warc.derive_records(crawl_df)
    warc.write_records(derived_df, str(tmp_path / "derived"))
    stored_rows = warc.read_records(spark, str(tmp_path / "derived")).collect()
    assert sorted(row.record.decode() for row in stored_rows) == sorted(
        row.record for row in derived_df.collect()
    )

    (tmp_path / "torn.warc").write_bytes(raw_records[1][:-10])
    with pytest.raises(PythonException, match="whole WARC record"):
        warc.read_records(spark, str(tmp_path / "torn.warc")).collect()


def test_streaming_read_preserves_bytes_of_gzipped_and_plain_files(spark, tmp_path):
    newline_heavy_body = bytes(random.Random(0).choices(b"\r\n\xff", k=1_000_000))
    bodies = [newline_heavy_body, b"", b"x\r\n", b"\r\n\r\nWARC/1.1\r\n\r\n", b"x\r"]
    raw_records = [
        make_response_record(number, body) for number, body in enumerate(bodies)
    ]
    serialized = [record + warc.RECORD_END.encode() for record in raw_records]
    files = {
        "a member+each.warc.gz": (
            b"".join(map(gzip.compress, serialized)),
            raw_records,
        ),
        "a plain+one.warc": (b"".join(serialized), raw_records),
        "unmarked.warc": (gzip.compress(b"".join(serialized)), raw_records),
        "empty.warc.gz": (gzip.compress(b""), []),
        **{
            f"only-{n}.warc.gz": (gzip.compress(serialized[n]), [raw_records[n]])
            for n in range(len(raw_records))
        },
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_records(spark, str(tmp_path)).collect()
    for name, (_, expected) in files.items():
        assert [
            row.record for row in rows if row.path == f"file:{tmp_path / name}"
        ] == expected


def test_rejects_truncated_gzip_file(spark, tmp_path):
    member = gzip.compress(
        make_response_record(0, PAGE_HTML.encode()) + warc.RECORD_END.encode()
    )
    (tmp_path / "torn.warc.gz").write_bytes(member + member[:20])
    with pytest.raises((Py4JJavaError, PySparkException), match="torn.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()
