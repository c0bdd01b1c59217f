"""Documents as compressed token ids: files for training loaders.

The files hold all documents in ascending order of doc_id. A row of a file is a
frame: some whole documents, their ids (with the end id after each) as packed
blocks, and the place of the frame in its file. Spark writes the files, so a lost
task leaves nothing behind, and any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.session import new_run_dir, ship_package

from . import byte_bpe, range_coder

END_ID = 0
#: A frame ends with the document that brings it to so many ids.
FRAME_IDS = 4_000_000

_FRAMES = "file int, start long, n_ids long, doc_ids array<long>, doc_sizes array<long>, blocks binary"


def write_id_files(docs: DataFrame, target: str, vocabulary: str | None = None) -> None:
    """Encodes every text and writes the frames below target, a new folder.

    A null text counts as empty and leaves only its end id. Rows without a
    doc_id come first; rows that repeat one stay, next to each other.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary or byte_bpe.vocabulary_path()

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_bpe.load(vocabulary)
        file, start, doc_ids, parts = TaskContext.get().partitionId(), 0, [], []

        def frame() -> pd.DataFrame:
            ids = np.concatenate(parts)
            return pd.DataFrame({"file": [file], "start": [start], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                                 "doc_sizes": [[len(p) for p in parts]], "blocks": [range_coder.pack(ids)]})

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(np.array([*codec.encode_compiled(text or ""), END_ID], np.uint16))
                held += len(parts[-1])
                if held >= FRAME_IDS:
                    yield frame()
                    start, held, doc_ids, parts = start + held, 0, [], []
        if parts:
            yield frame()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(frames, _FRAMES).write.parquet(target))


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """(doc_id, start, ids): every document of the files, with the number of ids
    of all documents before it. ids are little-endian unsigned 32-bit numbers."""
    ship_package(spark)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for frame in batch.itertuples(index=False):
                ids = range_coder.unpack(frame.blocks).astype("<u4")
                ends = np.cumsum(frame.doc_sizes, dtype=np.int64)
                starts = ends - frame.doc_sizes
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(d) else int(d) for d in frame.doc_ids], dtype="Int64"),
                                    "start": starts + frame.start + frame.before,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    frames = spark.read.schema(_FRAMES).parquet(target)
    # One row for each file: this window holds as many rows as there are files.
    files = (frames.groupBy("file").agg(F.sum("n_ids").alias("n"))
             .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before")))
    return frames.join(files, "file").mapInPandas(documents, "doc_id long, start long, ids binary")


def store_and_check(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Writes docs to new files in the shared working folder, reads them back and
    returns doc_id, start, n_tokens and the CRC-32 of the ids of each document."""
    target = new_run_dir(docs.sparkSession, "id-files") + "/frames"
    write_id_files(docs, target, vocabulary)
    return (read_documents(docs.sparkSession, target)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
