"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder), where the folder holds the stored tables
that it learns from or compares with, and returns the documents that go on.
``run`` writes the result of each stage to the shared working folder, and the
next one reads it there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake.llm import byte_bpe, fuzzy_lines, near_duplicates, phrase_index, toxic_passages
from marketlake.llm.tables import stored


def _only(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without those whose doc_id is in rejected.

    The rejected ids are stored first. Spark then knows how few they are, and
    sends them to the texts instead of shuffling these.
    """
    rejected = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, learned from all labels, doesn't call toxic."""
    known, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxic_passages.train(known, labels)
    return toxic_passages.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones have; a document of which
    nothing is left goes. n_chars follows the text."""
    lines = fuzzy_lines.drop_repeated_lines(docs)
    lines = lines.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        lines = lines.withColumn("n_chars", F.coalesce(changed, F.col("n_chars")))
    return lines.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, near_duplicates.near_duplicate_groups(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _only(docs, phrase_index.find_contamination(docs, items).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with token ids in place of their text."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
