"""Licence detection by matching digests of canonicalised text.

Canonicalisation is based on the SPDX matching guidelines and keeps only legally meaningful text. It
normalises case and spelling, and strips whitespace, punctuation, list numbers and copyright lines.
Known licences and documents are canonicalised with the same expression and joined on their SHA-256
digests. Each paragraph and line is looked up as well as the full text, since a notice is rarely the
whole document. Matching is exact: a text that differs by one word counts as a different licence.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.llm.license_texts import iter_known_texts
from equitide.llm.rows import ROW_KEY, broadcast_if_small, let, row_key
from equitide.sources.folders import url_decode_path

# Require a copyright symbol or year to avoid matching licence text that starts with "copyright".
LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\b[ \t:]*(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy))|©|\(c\)[ \t]*\d{4}).*"
    rf"(?:\r?\n{LINE_PREFIX_PATTERN}all rights reserved{LINE_PREFIX_PATTERN}$)?"
)
LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\S)"
IGNORED_TEXT_PATTERN = (
    rf"(?m)^{LINE_PREFIX_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}|{LIST_NUMBER_PATTERN})"
)

# Variant -> canonical spelling, applied after spaces and hyphens are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_lines(text: Column | str) -> Column:
    """Canonicalise the text, preserving line breaks."""
    lines = F.regexp_replace(
        F.regexp_replace(F.lower(text), IGNORED_TEXT_PATTERN, ""),
        r"[^\p{L}\p{N}\n&]+",
        "",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return lines


def _digest(lines: Column) -> Column:
    return let(
        F.replace(lines, F.lit("\n")),
        lambda text: F.when(text != "", F.sha2(text, 256)),
    )


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the canonicalised text, or null if that text is null or empty."""
    return _digest(canonical_lines(text))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (``license``, ``text``). Add rows to detect more licences."""
    identifiers, texts = zip(*iter_known_texts())
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<license>.txt`` files, as published by SPDX."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace(
        url_decode_path("_metadata.file_name"), r"\.txt\z", ""
    )
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Detect licences per document, returning ``doc_id``, ``digest``, ``license`` and ``licenses``.

    ``license`` is the licence matching the full text, or the first alphabetically if several do.
    ``licenses`` is the sorted list of licences matching the full text, a paragraph or a line.
    Texts are not truncated. Null and empty texts have no digest and no licences. Rows are
    deduplicated by id and text, and null ids are preserved. Digests are shuffled instead of texts,
    and unmatched paragraphs and lines are filtered out before aggregation.
    """
    catalogue = (
        known_licenses(documents.sparkSession) if catalogue is None else catalogue
    )
    license_digests = catalogue.select(
        "license", canonical_digest("text").alias("digest")
    )
    license_digests = broadcast_if_small(
        license_digests, 64 + F.octet_length("license")
    )

    def hash_segments(lines: Column) -> Column:
        segments = F.concat(
            F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n")
        )
        return F.transform(F.array_distinct(segments), lambda segment: _digest(segment))

    lines = F.coalesce(canonical_lines("text"), F.lit(""))
    segment_digests = documents.select(*row_key(), "doc_id", "text").select(
        *ROW_KEY,
        "doc_id",
        F.posexplode(let(lines, hash_segments)).alias("unit", "digest"),
    )
    is_full_text = F.col("unit") == 0
    return (
        segment_digests.join(license_digests, "digest", "left")
        .filter(is_full_text | F.col("license").isNotNull())
        .groupBy(*ROW_KEY, "doc_id")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_text, F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .drop(*ROW_KEY)
    )
