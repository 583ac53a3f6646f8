"""Validate derived WARC records with an independent parser. All responses are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import uuid
import zlib

import pytest
from pyspark.sql.functions import lit

from billfold.llm.warc.derivatives import derive_records
from billfold.llm.warc.files import read_archives, write_derivatives
from billfold.llm.warc.markup import parse_page
from billfold.llm.warc.records import warc_record

PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;  menu</title><style>p {}</style>
<meta name="robots" content="noindex"><script>var end = "</p>";</script></head><body><!-- <p>ad -->
<p>One <b>bo</b>ld 1 < 2<br>line</p><A title="a > b" HREF='/x?a=1&amp;b=2'>the <i>link</i></a>
<img src=logo.png></body></html>"""
EXPECTED_TEXT = "Café menu\nOne bold 1 < 2\nline\nthe link"
HTML = "Content-Type: text/html"


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_warc_response(
    name: str, body: bytes, *http_headers: str, kind: str = "response"
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_header = f"""WARC/1.0
WARC-Type: {kind}
WARC-Record-ID: <urn:test:{name}>
WARC-Date: 2024-05-06T07:08:09Z
WARC-Target-URI: http://example.com/{name}
WARC-Payload-Digest: {digest(body)}
WARC-Block-Digest: {digest(block)}
X-Note: folded
 value
Content-Length: {len(block)}

"""
    return warc_header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def parse_and_validate_record(record: bytes) -> tuple[dict[str, str], str]:
    """Validate a record's framing and digest, then return its headers and content block."""
    warc_header, _, remainder = record.partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = remainder[:-4]
    assert version == "WARC/1.1" and remainder.endswith(b"\r\n\r\n")
    assert headers["Content-Length"] == str(len(block))
    assert headers["WARC-Block-Digest"] == digest(block)
    return headers, block.decode()


@pytest.fixture
def derive(spark):
    def derive(records: dict[str, bytes | None], **options) -> dict:
        df = spark.createDataFrame(list(records.items()), "name string, record binary")
        return {row.name: row for row in derive_records(df, **options).collect()}

    return derive


def test_derived_records_reference_source_response_and_preserve_headers(derive):
    response = make_warc_response(
        "a", PAGE_HTML.encode(), HTML, "Set-Cookie: x=1", "Set-Cookie: y=2"
    )
    row = derive({"a": response})["a"]
    metadata_headers, envelope = parse_and_validate_record(row.metadata_record)
    conversion_headers, text = parse_and_validate_record(row.conversion_record)
    for headers, record_type in (
        (metadata_headers, "metadata"),
        (conversion_headers, "conversion"),
    ):
        expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"<urn:test:a>#{record_type}")
        assert (
            headers["WARC-Type"] == record_type
            and headers["WARC-Record-ID"] == f"<{expected_id.urn}>"
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert headers["WARC-Target-URI"] == "http://example.com/a"
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert text == row.text == EXPECTED_TEXT

    envelope = json.loads(envelope)["Envelope"]
    assert envelope["Conversion-Record-ID"] == conversion_headers["WARC-Record-ID"]
    assert (
        envelope["Payload-Digest"] == digest(PAGE_HTML.encode())
        and envelope["Digests-Valid"]
    )
    assert len(envelope["WARC-Headers"]) == 8
    assert {"name": "X-Note", "value": "folded value"} in envelope["WARC-Headers"]
    http_headers = envelope["HTTP-Response"]["Headers"]
    assert [header["value"] for header in http_headers] == ["text/html", "x=1", "y=2"]
    assert envelope["HTML"] == {
        "Title": "Café menu",
        "Metas": [{"name": "robots", "value": "noindex"}],
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "the link"},
            {"path": "IMG@/src", "url": "logo.png"},
        ],
    }


def test_decodes_http_encodings_and_charsets(derive):
    page = "<p>Grüße €".encode()
    chunked_header = "Transfer-Encoding: chunked"
    cases = {
        "gzip": (gzip.compress(page), HTML, "Content-Encoding: gzip"),
        "deflate": (zlib.compress(page, wbits=-15), HTML, "Content-Encoding: deflate"),
        "chunked": (
            b"6;x\r\n%b\r\n8\r\n%b\r\n0\r\n\r\n" % (page[:6], page[6:]),
            HTML,
            chunked_header,
        ),
        "unchunked": (page, HTML, chunked_header),
        "header": ("<p>Grüße €".encode("cp1252"), f"{HTML}; charset=ISO-8859-1"),
        "meta": ("<meta charset='iso-8859-15'>Grüße €".encode("iso-8859-15"), HTML),
        "marked": ("Grüße €".encode("utf-16"), "Content-Type: text/plain"),
        "unknown": (page, f"{HTML}; charset=zlib"),
        "untyped": (page,),
    }
    rows = derive(
        {name: make_warc_response(name, *case) for name, case in cases.items()}
    )
    assert {name: row.text for name, row in rows.items()} == dict.fromkeys(
        cases, "Grüße €"
    )


def test_handles_malformed_and_edge_case_records(derive):
    valid_record = make_warc_response("x", b"<p>text", HTML)
    gzip_header = "Content-Encoding: gzip"
    records = {
        "null": None,
        "garbage": b"\xff\xfe\n\n",
        "cut": valid_record[:-9],
        "anonymous": valid_record.replace(b"WARC-Record-ID", b"X-Record-ID"),
        "request": make_warc_response("x", b"", kind="request"),
        "altered": valid_record.replace(b"<p>text", b"<p>test"),
        "empty": make_warc_response("x", b"", HTML),
        "image": make_warc_response("x", b"\x89PNG", "Content-Type: image/png"),
        "dns": valid_record.replace(b"HTTP/1.1", b"20240506"),
        "bomb": make_warc_response("x", gzip.compress(b" " * 5000), HTML, gzip_header),
        "long": make_warc_response("x", b"<p>word " * 200_000, HTML),
    }
    rows = derive(records, max_inflated_bytes=1000)
    assert {
        name: (
            bool(r.metadata_record),
            bool(r.conversion_record),
            r.digests_valid,
            r.problem,
        )
        for name, r in rows.items()
    } == {
        "null": (False, False, None, "headers without an end"),
        "garbage": (False, False, None, "not a WARC record"),
        "cut": (False, False, None, "truncated record"),
        "anonymous": (False, False, None, "response without an id"),
        "altered": (True, True, False, None),
        "empty": (True, True, True, None),
        "image": (True, False, True, None),
        "dns": (True, False, False, "not an HTTP response"),
        "bomb": (True, False, True, "payload inflates beyond 1000 bytes"),
        "long": (True, True, True, None),
    }
    assert rows["long"].text == "\n".join(["word"] * 200_000)


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    df = spark.createDataFrame(
        [(make_warc_response("a", b"<p>x", HTML),)] * 2, "record binary"
    )
    first, second = derive_records(
        df.withColumns({"title": lit(1), "text": lit(2)})
    ).collect()
    assert first == second and (first.title, first.text) == (1, "x")
    assert derive_records(df.limit(0)).collect() == []


def test_escapes_crlf_to_prevent_header_injection(spark):
    record = warc_record("resource", {"WARC-Target-URI": lit("a\r\nX: y")}, lit("é"))
    assert (
        parse_and_validate_record(spark.range(1).select(record).first()[0])[0][
            "WARC-Target-URI"
        ]
        == "a%0D%0AX: y"
    )


@pytest.mark.parametrize(
    "opening", ["<script>", "<!--", "<a ", '<a href="', "<", "<a href=x>y", "&#1"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    parse_page(opening * 100_000 + "1" * 5000)
    assert time.process_time() - start_time < 5


def test_writes_wat_and_wet_files_for_archive_directory(spark, tmp_path):
    nested_record = make_warc_response("inner", b"<p>not a record of this file", HTML)
    records = [
        make_warc_response("a", PAGE_HTML.encode(), HTML),
        make_warc_response("r", b"", kind="request"),
    ]
    records.append(make_warc_response("b", nested_record, "Content-Type: text/plain"))
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "cut.warc").write_bytes(b"".join(records)[:-30])
    (crawl_dir / "empty.warc").write_bytes(b"")
    (crawl_dir / "notes.txt").write_bytes(b"no archive")

    archive_rows = (
        read_archives(spark, str(crawl_dir)).sort("file_name", "position").collect()
    )
    assert [row.record for row in archive_rows] == [*records[:2], None, *records]
    summary_df = write_derivatives(spark, str(crawl_dir), str(tmp_path / "out"))
    expected_counts = {"one.warc.wat.gz": 2, "one.warc.wet.gz": 2}
    expected_counts |= {"cut.warc.wat.gz": 1, "cut.warc.wet.gz": 1}
    assert dict(summary_df.collect()) == expected_counts
    wet_df = read_archives(spark, str(tmp_path / "out")).filter(
        "file_name = 'one.warc.wet.gz'"
    )
    blocks = [
        parse_and_validate_record(row.record)[1]
        for row in wet_df.sort("position").collect()
    ]
    assert blocks == [EXPECTED_TEXT, nested_record.decode()]
