"""Run a text processing job on files. Tables are Parquet, and the output path must not exist."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from equitide.llm import (
    decontamination,
    language_id,
    licenses,
    packing,
    quality_classifier,
    quotations,
    search,
    simhash,
    substring_dedup,
    warc,
    warc_records,
)
from equitide.llm.vocabulary import Tokenizer
from equitide.session import build_session


def filter_languages(
    spark: SparkSession, documents: str, output: str, *, min_score: float = 0.5
) -> None:
    """Train a language identifier on the lang column and filter documents by its confidence."""
    documents_df = spark.read.parquet(documents)
    model = language_id.train_language_model(documents_df)
    language_id.filter_by_language(
        documents_df, model, min_score=min_score
    ).write.parquet(output)


def score_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    label: str = "quality",
) -> None:
    """Train a quality classifier on a binary (0/1) label column and score every document."""
    documents_df = spark.read.parquet(documents)
    labels_df = spark.read.parquet(labels).select("doc_id", F.col(label).alias("label"))
    model = quality_classifier.train_quality_model(documents_df, labels_df)
    quality_classifier.score_quality(documents_df, model).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, *, max_distance: int = 4
) -> None:
    """Deduplicate documents by SimHash, keeping one per cluster of near-duplicates."""
    documents_df = spark.read.parquet(documents)
    simhash.drop_near_duplicates(documents_df, max_distance=max_distance).write.parquet(
        output
    )


def cut_repeats(
    spark: SparkSession, documents: str, output: str, *, min_bytes: int = 400
) -> None:
    """Remove duplicated substrings from the documents."""
    documents_df = spark.read.parquet(documents)
    substring_dedup.remove_repeated_spans(documents_df, min_bytes).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    *,
    threshold: float = 0.8,
) -> None:
    """Drop documents that contain a benchmark item."""
    documents_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(
        documents_df, benchmark_df, threshold=threshold
    ).write.parquet(output)


def search_documents(
    spark: SparkSession, documents: str, queries: str, output: str, *, top: int = 10
) -> None:
    """Write the top BM25 matches for each query."""
    index = search.build_index(spark.read.parquet(documents))
    search.search(index, spark.read.parquet(queries), top).write.parquet(output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    capacity: int = 2048,
    cluster: str = "text",
) -> None:
    """Pack documents into token id sequences, with no source or cluster repeated in a sequence."""
    documents_df = spark.read.parquet(documents)
    tokenizer = Tokenizer(spark)
    placements = packing.pack_documents(
        documents_df, tokenizer, capacity, cluster=cluster
    )
    packing.build_token_sequences(placements, documents_df, tokenizer).write.parquet(
        output
    )


def derive_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Extract text and metadata from WARC files into archives and a table that includes errors."""
    records_path = f"{output}/records"
    warc.build_derivatives(warc_records.read_archives(spark, archives)).write.parquet(
        records_path
    )
    warc_records.write_archives(spark.read.parquet(records_path), f"{output}/archives")


def format_chats(
    spark: SparkSession, messages: str, output: str, *, min_share: float = 0.5
) -> None:
    """Thread messages by their quoted text and write them as conversations in reply order."""
    threaded_df = quotations.thread_messages(spark.read.parquet(messages), min_share)
    quotations.format_conversations(threaded_df).write.parquet(output)


def scan_licenses(
    spark: SparkSession, documents: str, output: str, *, catalogue: str = ""
) -> None:
    """Detect licences in each document using built-in texts and an optional catalogue directory."""
    licenses_df = licenses.known_licenses(spark)
    if catalogue:
        licenses_df = licenses_df.unionByName(licenses.read_catalogue(spark, catalogue))
    licenses.scan_licenses(spark.read.parquet(documents), licenses_df).write.parquet(
        output
    )


JOBS = (
    filter_languages,
    score_quality,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    search_documents,
    pack_sequences,
    derive_archives,
    format_chats,
    scan_licenses,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, with positional paths and keyword-only parameters as flags."""
    parser = argparse.ArgumentParser(prog="equitide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    flag, type=type(default), default=default, help=f"({default!r})"
                )
            else:
                subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    job(build_session(job.__name__), **arguments)
