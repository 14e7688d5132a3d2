"""Tests for WARC processing. All records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import gzip
import json
import time

import pytest

from equitide.llm.warc import build_derivatives
from equitide.llm.warc_records import (
    build_record,
    digest,
    parse_record,
    read_archives,
    write_archives,
)
from equitide.llm.web_text import parse_html
from tests.llm.corpus import create_df, collect_sorted_rows, with_conflicting_columns

RECORD_SCHEMA = "record binary"
PAGE = """<html><head><title>Café &amp; more</title><script>a = "<p>no</p>"</script></head>
<body><!-- <p>no</p> --><p>One <b>bo</b>ld
line<br>1 < 2</p><A title="a > b" HREF='/x?a=1&amp;b=2'>link</A><img src=i.png></body></html>"""
PAGE_TEXT = "Café & more\nOne bold line\n1 < 2\nlink"


def response(
    name: str, payload: bytes, *headers: str, body: bytes = b"", **fields
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + (
        body or payload
    )
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(payload),
    }
    return build_record(
        default_fields | {k.replace("_", "-"): v for k, v in fields.items()}, block
    )


@pytest.fixture(scope="module")
def derived(spark) -> dict:
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunked_body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = ("Content-Encoding: gzip", "Transfer-Encoding: chunked")
    records = [
        response(
            "page",
            PAGE.encode(),
            "Content-Type: text/html",
            "X-A: 1",
            "X-A: 2\r\n folded",
        ),
        response(
            "coded",
            compressed,
            "Content-Type: text/html; charset=latin1",
            *encoding_headers,
            body=chunked_body,
        ),
        response("long", b"<p>word</p>" * 100_000),
        response("image", b"\x89\xff", "Content-Type: image/png"),
        response("broken", b"not packed", "Content-Encoding: gzip"),
        response(
            "altered",
            b"<b>",
            "Content-Type: text/plain",
            WARC_Payload_Digest=digest(b""),
        ),
        *[response("twice", b"")] * 2,
        response("request", b"", WARC_Type="request"),
        response("cut", PAGE.encode())[:-50],
        response("nameless", b"", WARC_Record_ID=None),
        *(None, b"", b"\xff junk"),
    ]
    rows_by_source = {}
    for row in build_derivatives(
        with_conflicting_columns(create_df(spark, zip(records), RECORD_SCHEMA))
    ).collect():
        rows_by_source.setdefault(row.refers_to and row.refers_to[10:-1], []).append(
            row
        )
    return rows_by_source


def test_conversion_and_metadata_records_reference_source_response(derived):
    conversion, metadata = (parse_record(bytes(row.record)) for row in derived["page"])
    for record, warc_type in ((conversion, "conversion"), (metadata, "metadata")):
        assert record.get("WARC-Type") == warc_type
        assert record.get("WARC-Refers-To") == "<urn:test:page>"
        assert record.get("WARC-Target-URI") == "https://example.org/page"
        assert record.get("WARC-Date") == "2024-01-02T03:04:05Z"
        assert record.get("WARC-Block-Digest") == digest(record.body)
        assert record.get("WARC-Source-Payload-Digest") == digest(PAGE.encode())
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert metadata.get("WARC-Record-ID") != conversion.get("WARC-Record-ID")

    metadata_json = json.loads(metadata.body)
    assert conversion.body.decode() == PAGE_TEXT
    assert metadata_json["http_headers"][1:] == [["X-A", "1"], ["X-A", "2 folded"]]
    assert len(metadata_json["warc_headers"]) == 7
    assert metadata_json["block_digest_holds"] and metadata_json["payload_digest_holds"]
    assert (metadata_json["title"], metadata_json["links"]) == (
        "Café & more",
        ["/x?a=1&b=2", "i.png"],
    )


def test_encoded_bodies_are_decoded_and_long_pages_are_not_truncated(derived):
    texts = {
        name: parse_record(bytes(derived[name][0].record)).body
        for name in ("coded", "long")
    }
    assert texts == {
        "coded": PAGE_TEXT.encode(),
        "long": b"\n".join([b"word"] * 100_000),
    }
    assert derived["coded"][0].problem is None


def test_edge_case_records_produce_expected_derivatives_and_errors(derived):
    def get_outcomes(name: str | None) -> list[tuple]:
        return [
            (row.warc_type, row.problem is not None) for row in derived.get(name, [])
        ]

    assert get_outcomes("image") == [("metadata", False)]
    assert get_outcomes("broken") == [("metadata", True)]
    assert get_outcomes("altered") == [("conversion", True), ("metadata", True)]
    assert get_outcomes("request") == []
    assert get_outcomes("cut") == [(None, True)]
    assert get_outcomes(None) == [(None, True)] * 4
    assert derived["twice"][:2] == derived["twice"][2:]


def test_pathological_html_parses_in_linear_time():
    start_time = time.process_time()
    for fragment in ("<", "<!--", "<script", '<a "', '<a b="', '""', "a"):
        parse_html("<a" + fragment * 100_000)
    assert time.process_time() - start_time < 20


def test_archives_round_trip(spark, tmp_path):
    records = [
        response("a", b"\xff\x00\r\n\r\nWARC/1.1\r\n\r\n"),
        response("b", PAGE.encode()),
    ]
    write_archives(
        create_df(spark, zip([*records, None]), RECORD_SCHEMA),
        str(tmp_path / "archives"),
    )
    gzip_members = b"".join(map(gzip.compress, records))
    (tmp_path / "archives" / "members.warc.gz").write_bytes(gzip_members)
    (tmp_path / "archives" / "cut.warc").write_bytes(b"junk\n" + records[1][:-50])

    actual = [
        bytes(data)
        for data, in collect_sorted_rows(read_archives(spark, str(tmp_path)), "record")
    ]
    assert actual == sorted([*records, *records, b"junk\n", records[1][:-50]])


def test_empty_input_returns_no_derivatives(spark):
    assert build_derivatives(create_df(spark, [], RECORD_SCHEMA)).collect() == []
