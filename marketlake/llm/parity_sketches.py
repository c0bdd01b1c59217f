"""Joining texts by the Jaccard similarity of their shingles, with parity sketches.

A parity sketch XORs the hashes of a set's items into segments, each item into
one that its hash names. What two sets have in common cancels out, so they
differ in no more segments than they have items of only one of them. Linked sets
of known size have few such items. With more segments than that, at least one is
equal, and its content is a key to join on. The number of segments depends on
the size, so sets are compared within bands of sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketlake.session import ship_package

from .linking import link_buckets, named_groups
from .near_duplicates import close_sketches, mixed, set_id, shingles, sketch
from .tables import stored

SHINGLE_WORDS = 4


def most_different(total: int, percent: int) -> int:
    """Items of only one of two sets, at most, if the sets hold total items
    together and share percent % of their union."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=10_000)
def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The bands in which a set of this size meets others, each with its largest size.

    They are the band that holds the size, and the next one if larger linked
    sets can lie there. Every band reaches half as far again as it starts, or
    further, so linked sets never lie more than one band apart.
    """
    def end(start: int) -> int:
        return max(start * 3 // 2, start * 100 // percent)

    band, start = 0, 1
    while size > end(start):
        band, start = band + 1, end(start) + 1
    after = end(start) + 1
    return [(band, after - 1)] + ([(band + 1, end(after))] if size * 100 // percent >= after else [])


def join_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a non-empty set of sorted hashes; two different sets that share
    percent % of their union have at least one in common.

    A set has keys for each band in which it meets others. An empty segment is no key, as it would bring all sets together that
    have it. Spare segments make up for a few empty ones. A set with more of them
    also has its smallest hashes as keys, enough to share one with any linked set.
    """
    keys = []
    for band, most in size_bands(len(items), percent):
        different = most_different(2 * most, percent)
        if not different:
            continue  # only equal sets are linked
        spare = 1 + different // 24
        segments = different + 1 + spare
        place = (items >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        seed = mixed(np.uint64([band + 1]))
        keys.append(mixed(np.bitwise_xor.reduceat(items, starts) + mixed(place[starts] + seed)))
        if segments - len(starts) > spare:
            keys.append(mixed(items[:len(items) + 1 + -len(items) * percent // 100] ^ seed))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _signatures(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), and join keys on the
    first row of each set in a task."""
    result = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                         StructField("keys", ArrayType(LongType()))])

    @F.pandas_udf(result)
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = set()
        for texts in batches:
            rows = []
            for text in texts:
                items = shingles(text, SHINGLE_WORDS)
                name = set_id(items) if len(items) else None
                rows.append((len(items), name, None if name in seen or name is None else join_keys(items, percent).view(np.int64)))
                seen.add(name)
            yield pd.DataFrame({"n_shingles": [r[0] for r in rows], "set_id": pd.array([r[1] for r in rows], dtype="Int64"),
                                "keys": [r[2] for r in rows]})

    return docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*")


def _full_sets(docs: DataFrame) -> DataFrame:
    """(id, items, sketch): every distinct set of the documents, by its set_id."""
    result = StructType([StructField("id", LongType()), StructField("items", ArrayType(LongType())),
                         StructField("bits", ArrayType(LongType()))])

    @F.pandas_udf(result)
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(text, SHINGLE_WORDS) for text in texts]
            yield pd.DataFrame({"id": [set_id(items) for items in sets], "items": [items.view(np.int64) for items in sets],
                                "bits": [sketch(items) for items in sets]})

    return (docs.select(full_set("text").alias("s")).select("s.*").dropDuplicates(["id"])
            .select("id", "items", F.struct("bits", F.size("items").alias("size")).alias("sketch")))


def similar_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: n_shingles, and the smallest doc_id that links lead to as component_id.

    Documents are linked if their sets of four-word shingles share at least
    percent % of their union. Equal sets count once in all comparisons. A text
    of fewer words is one shingle; one without words stands alone. Rows without
    a doc_id keep it null; they take part in groups but never name one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs, percent), "signatures")
    sets = stored(signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "sets")

    keys = signed.select(F.explode(F.array_distinct("keys")).alias("bucket"), F.col("set_id").alias("id"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(keys.join(shared, "bucket").distinct(), "members")

    candidates = sets.join(members.select(F.col("id").alias("set_id")).distinct(), "set_id").select("doc_id")
    full = stored(_full_sets(docs.join(candidates, "doc_id", "left_semi")), "full-sets")
    groups = link_buckets(members, full, close_sketches(percent), percent)
    return named_groups(signed, sets, groups)
