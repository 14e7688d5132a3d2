"""Parse and serialize WARC records (ISO 28500), and read and write archives as DataFrames."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"
BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
BATCH_BYTES = 8 << 20

Fields = list[tuple[str, str]]


class Message:
    """A WARC record or HTTP message, parsed into a start line, header fields and a body."""

    def __init__(self, data: bytes):
        separator = BLANK_LINE_PATTERN.search(data)
        header, self.body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        first_line, *lines = HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        self.first_line = first_line.strip()
        self.fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        self._first_values = {
            name.lower(): value for name, value in reversed(self.fields)
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of the named header field (case-insensitive)."""
        return self._first_values.get(name.lower(), default)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, using its content block as the body.

    Raises ValueError if the record is malformed or truncated.
    """
    record = Message(data)
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = _block_length(record)
    if length is None or length > len(record.body):
        raise ValueError("Content-Length is missing or exceeds the record")
    record.body = record.body[:length]
    return record


def _block_length(record: Message) -> int | None:
    length = record.get("Content-Length", "")
    return int(length) if length.isdecimal() and len(length) < 11 else None


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def _split_archive(content: bytes) -> Iterator[bytes]:
    """Yield an archive's records, including truncated records and any data between records."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    lines: list[bytes] = []
    try:
        for line in stream:
            if line.startswith(b"WARC/") and lines:
                yield b"".join(lines)
                lines = []
            if line.strip() or lines:
                lines.append(line)
            if lines and not line.strip() and lines[0].startswith(b"WARC/"):
                header = b"".join(lines)
                length = _block_length(Message(header)) or 0
                block = stream.read(length)
                yield header + block + RECORD_END * (len(block) == length)
                lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def _split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            buffer, buffered_bytes = [], 0
            for record in _split_archive(content.as_py()):
                if buffered_bytes > BATCH_BYTES:
                    yield pa.record_batch(
                        {"path": pa.repeat(path, len(buffer)), "record": buffer}
                    )
                    buffer, buffered_bytes = [], 0
                buffer.append(record)
                buffered_bytes += len(record)
            if buffer:
                yield pa.record_batch(
                    {"path": pa.repeat(path, len(buffer)), "record": buffer}
                )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files into ``path`` and ``record`` columns.

    A task loads each raw file into memory, so files must be under 2 GB. Decompression is streamed.
    """
    files = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(
        _split_archives, "path string, record binary"
    )


def write_archives(records: DataFrame, location: str, *partition_cols: str) -> None:
    """Write the ``record`` column to a new directory as gzipped WARC files."""
    # The text writer preserves raw bytes and appends lineSep, so strip the record terminator first.
    content = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    output_df = records.filter(F.col("record").isNotNull()).select(
        *partition_cols, content.alias("value")
    )
    writer = output_df.write.partitionBy(*partition_cols)
    writer.text(location, compression="gzip", lineSep=RECORD_END.decode())
