"""Near-duplicate documents by MinHash with tensored bands.

A document's set holds the hashes of its distinct five-word shingles. Two small
collections of MinHash groups are computed, and the keys of the hash tables are
all pairs of a group from each: 24 groups of three values give 144 tables of
six values, for 72 MinHash values instead of 864. Documents that share a key
are compared by their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketlake.session import ship_package

from .linking import different_bits, link_buckets, named_groups
from .tables import stored

SHINGLE_WORDS = 5
#: Groups in each of the two collections, and MinHash values in each group.
#: Two documents of similarity 0.75 share a key with probability 0.997.
GROUPS, GROUP_VALUES = 12, 3
#: Bits of the sketch by which candidates are compared before their full sets are.
SKETCH_BITS = 1024

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = _RANDOM.integers(0, 2**63, (2 * GROUPS * GROUP_VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, (2 * GROUPS * GROUP_VALUES, 1), dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, max(SHINGLE_WORDS, GROUP_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of width words of a text.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words is one shingle; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total += mixed(hashes[k:k + n] + np.uint64(k)) * _PLACES[k]
    return np.unique(mixed(total))


def set_id(items: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def minhash_groups(items: np.ndarray) -> np.ndarray:
    """One hash for each MinHash group of a non-empty set."""
    least = _least(items, _FACTORS) + _OFFSETS[:, 0]
    grouped = mixed(least.reshape(-1, GROUP_VALUES)) * _PLACES[:GROUP_VALUES]
    return mixed(grouped.sum(axis=1, dtype=np.uint64))


def _least(items: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest product of any item with each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(items), 1024):
        least = np.minimum(least, (items[at:at + 1024] * factors).min(axis=1))
    return least


def sketch(items: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, 64 to a number; each item flips one. So two sketches
    differ in no more bits than there are items in only one of the sets."""
    flips = np.bincount((items % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def close_sketches(percent: int) -> Callable[[Column, Column], Column]:
    """A test of two sketches (bits, size): no if their sets can't share percent % of their union."""
    def close(a: Column, b: Column) -> Column:
        return different_bits(a["bits"], b["bits"], SKETCH_BITS) * (100 + percent) <= (a["size"] + b["size"]) * (100 - percent)
    return close


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and MinHash groups."""
    result = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                         StructField("groups", ArrayType(LongType()))])

    @F.pandas_udf(result)
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                items = shingles(text)
                if len(items):
                    rows.append((len(items), set_id(items), minhash_groups(items).view(np.int64)))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame({"n_shingles": [r[0] for r in rows],
                                "set_id": pd.array([r[1] for r in rows], dtype="Int64"),
                                "groups": [r[2] for r in rows]})

    return docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*")


def _full_sets(docs: DataFrame) -> DataFrame:
    """(id, items, bits): every distinct set of the documents, by its set_id, with
    the bits of its sketch."""
    result = StructType([StructField("id", LongType()), StructField("items", ArrayType(LongType())),
                         StructField("bits", ArrayType(LongType()))])

    @F.pandas_udf(result)
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(text) for text in texts]
            yield pd.DataFrame({"id": [set_id(items) for items in sets], "items": [items.view(np.int64) for items in sets],
                                "bits": [sketch(items) for items in sets]})

    return docs.select(full_set("text").alias("s")).select("s.*").dropDuplicates(["id"])


def _table_keys(sets: DataFrame) -> DataFrame:
    """(bucket, id): the keys of all pairs of groups from the two collections."""
    first = F.slice("groups", 1, GROUPS)
    second = F.slice("groups", GROUPS + 1, GROUPS)
    return (sets.select(F.col("set_id").alias("id"), second.alias("second"), F.posexplode(first).alias("i", "g"))
            .select("id", "i", "g", F.posexplode("second").alias("j", "h"))
            .select(F.xxhash64("i", "g", "j", "h").alias("bucket"), "id"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: n_shingles, the smallest doc_id of its group as
    component_id, and whether it is that document (kept).

    Documents are linked if their sets share at least percent % of their
    union; linked documents form a group. Equal texts count once in all
    comparisons. A text without words stands alone. Rows without a doc_id keep
    it null and are kept; they take part in groups but never name one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs), "signatures")
    sets = stored(signed.where("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("groups").alias("groups")), "sets")

    keys = _table_keys(sets)
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(keys.join(shared, "bucket"), "members")

    candidates = sets.join(members.select(F.col("id").alias("set_id")).distinct(), "set_id").select("doc_id")

    full = stored(_full_sets(docs.join(candidates, "doc_id", "left_semi")), "full-sets")

    groups = link_buckets(members, full.select("id", "items", F.struct("bits", F.size("items").alias("size")).alias("sketch")),
                          close_sketches(percent), percent)
    return (named_groups(signed, sets, groups)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
