"""Queries that run each operator on the tables in a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.llm import (
    decontamination,
    language_id,
    licenses,
    packing,
    quality_classifier,
    search,
    simhash,
    substring_dedup,
)
from equitide.llm.tables import read_table
from equitide.llm.vocabulary import Tokenizer


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of the string); false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language_id.train_language_model(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a SimHash Hamming distance of at most 4."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    model = quality_classifier.train_quality_model(documents, labels.filter(~held_out))
    scored = quality_classifier.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing all duplicated 400-byte substrings."""
    with_spans = substring_dedup.find_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    text, spans = F.col("text"), F.col("spans")
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduped_text = F.concat_ws("", substring_dedup.parts_outside_spans(text, spans))
    return with_spans.select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 BM25 matches in the corpus for every hundredth document."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.filter(F.col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search.search(search.build_index(documents), queries)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain at least 80% of a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, each with no duplicate source or text."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer(spark)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices that match a whole document, paragraph or line."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))
