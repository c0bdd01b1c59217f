"""The corpus operators applied to whole stored tables.

Each job takes (spark, folder), where the folder holds ``documents.parquet`` and
its fellows, and returns one row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (byte_bpe, fuzzy_lines, id_files, license_rules, line_frequency, near_duplicates, page_text,
               parity_sketches, phrase_index, token_alignment, token_counts, toxic_passages)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages shared with benchmark items."""
    return phrase_index.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return license_rules.scan_licenses(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tokens of each document, and whether it exceeds 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that an earlier one has, exactly or nearly."""
    return fuzzy_lines.drop_repeated_lines(_table(spark, folder, "documents"))


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token ids, and checks what is read back."""
    return id_files.store_and_check(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxic_passages.train(documents, labels.where(toxic_passages.in_training("doc_id")))
    return (toxic_passages.score_documents(documents.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(~toxic_passages.in_training("doc_id"), F.lit(False)).alias("held_out"),
                    "score", "predicted", "toxic_words"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each stored page."""
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and the verdict of the quality rules."""
    return line_frequency.judge_documents(_table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return parity_sketches.similar_groups(_table(spark, folder, "documents"))
