"""Derive a metadata record and a plain-text record from each response in a web archive.

Both reference the response by record id, target URI and date, and the metadata record also
references the text record. The metadata preserves all of the response's WARC and HTTP headers,
including its digests, and reports whether those digests match. Derived ids are computed from the
response id, so reruns and task retries produce identical bytes. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from equitide.llm import web_text
from equitide.llm.batches import byte_lengths, ranges_by_size
from equitide.llm.warc_records import (
    Message,
    build_record,
    digest,
    digest_matches,
    parse_record,
)

BATCH_BYTES = 2 << 20
HTML_TYPES = ("text/html", "application/xhtml+xml")

SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.string(),
        "target_uri": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def _extract_page(
    http: Message, payload: bytes, max_bytes: int
) -> web_text.Page | None:
    """Extract the text of an HTML or text response. Return None for other content types."""
    content_type = http.get("Content-Type", HTML_TYPES[0]).lower()
    if not content_type.startswith(("text/", *HTML_TYPES)):
        return None
    content = web_text.decompress(
        payload, http.get("Content-Encoding", "").lower(), max_bytes
    )
    text = web_text.decode(content, content_type)
    return (
        web_text.parse_html(text)
        if content_type.startswith(HTML_TYPES)
        else web_text.Page(text)
    )


def _build_derived_record(
    response: Message,
    warc_type: str,
    content_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    source_id = response.get("WARC-Record-ID")
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>",
        "WARC-Date": response.get("WARC-Date"),
        "WARC-Target-URI": response.get("WARC-Target-URI"),
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest(block),
        "WARC-Source-Block-Digest": response.get("WARC-Block-Digest"),
        "WARC-Source-Payload-Digest": response.get("WARC-Payload-Digest"),
        "Content-Type": content_type,
    }
    return {
        "warc_type": warc_type,
        "record_id": fields["WARC-Record-ID"],
        "refers_to": source_id,
        "concurrent_to": concurrent_to,
        "target_uri": fields["WARC-Target-URI"],
        "source_block_digest": fields["WARC-Source-Block-Digest"],
        "source_payload_digest": fields["WARC-Source-Payload-Digest"],
        "block_digest": fields["WARC-Block-Digest"],
        "record": build_record(fields, block),
    }


def _derive_records(data: bytes | None, max_bytes: int) -> Iterator[dict]:
    try:
        response = parse_record(data or b"")
    except ValueError as error:
        yield {
            "refers_to": Message(data or b"").get("WARC-Record-ID"),
            "problem": str(error),
        }
        return
    if response.get("WARC-Type") != "response":
        return
    if not response.get("WARC-Record-ID"):
        yield {
            "target_uri": response.get("WARC-Target-URI"),
            "problem": "no WARC-Record-ID",
        }
        return

    http = Message(response.body)
    page = None
    problem = None
    conversion = None
    is_chunked = "chunked" in http.get("Transfer-Encoding", "").lower()
    payload = web_text.decode_chunked(http.body) if is_chunked else http.body
    metadata = {
        "warc_headers": response.fields,
        "block_digest_holds": digest_matches(
            response.get("WARC-Block-Digest"), response.body
        ),
        "payload_digest_holds": digest_matches(
            response.get("WARC-Payload-Digest"), payload
        ),
    }
    if False in metadata.values():
        problem = "a digest does not match"
    if http.first_line.startswith("HTTP/"):
        metadata |= {"status_line": http.first_line, "http_headers": http.fields}
        try:
            page = _extract_page(http, payload, max_bytes)
        except ValueError as error:
            problem = str(error)
    if page:
        conversion = _build_derived_record(
            response, "conversion", "text/plain; charset=utf-8", page.text
        )
        metadata |= {"title": page.title, "links": page.links}
        yield conversion | {"problem": problem}
    content = json.dumps(metadata)
    concurrent_to = conversion and conversion["record_id"]
    metadata_record = _build_derived_record(
        response, "metadata", "application/json", content, concurrent_to
    )
    yield metadata_record | {"problem": problem}


def _derive_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in ranges_by_size(byte_lengths(batch["record"]), BATCH_BYTES):
            records = batch["record"][start:end].to_pylist()
            rows = [row for data in records for row in _derive_records(data, max_bytes)]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)


def build_derivatives(
    records: DataFrame, max_decompressed_bytes: int = 256 << 20
) -> DataFrame:
    """Build derived records from the ``record`` column, exposing their main fields as columns.

    Each response produces a ``metadata`` row and, for HTML or text content, a ``conversion`` row
    with the full text, which may be empty. Other record types are skipped, and duplicate responses
    produce duplicate rows. ``problem`` reports digest mismatches and content left unconverted
    because decompression failed or exceeded ``max_decompressed_bytes``. A null, empty or truncated
    record, or a response without an id, produces one row with ``problem`` set and a null ``record``.
    """
    map_func = partial(_derive_batches, max_bytes=max_decompressed_bytes)
    return records.select("record").mapInArrow(map_func, from_arrow_schema(SCHEMA))
