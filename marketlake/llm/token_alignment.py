"""Which tokens of two tokenizers cover the same text.

Texts are encoded by a byte-level BPE (A) and a sentencepiece model (B). Where
a token of each ends at the same byte, a group ends. Most groups hold one token
of each with the same bytes, so the B id follows from the A id by a fixed map:
these are counted in vectors as long as the vocabulary. Only the pairs of other
groups are counted one by one in a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.session import ship_package

from .byte_bpe import CHUNKS, file_alphabet, recent_letters, vocabulary_path
from .tables import stored
from .token_counts import SPACE, model_path

#: Characters of text that a task aligns at once; a longer text is aligned alone.
SLICE_CHARS = 400_000
#: Pairs whose counts every task holds (16 MB); the counts of rarer ones are joined.
HELD_PAIRS = 1_000_000
_B_RANGE = 1 << 32

_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "same_bytes array<int>, pairs array<long>")
_SCORED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "n_best long, count_sum long, rare array<long>")


class Aligner:
    """Encodes texts with both tokenizers and cuts them into groups."""

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        as_byte = file_alphabet()
        a_bytes = {i: "".join(as_byte[c] for c in token).encode("latin-1")
                   for token, i in vocabulary.items() if all(c in as_byte for c in token)}
        self._fast = tiktoken.Encoding("a", pat_str=CHUNKS.pattern, special_tokens={},
                                       mergeable_ranks={token: i for i, token in a_bytes.items()})
        self._exact = Tokenizer.from_file(a_path)
        self._exact.encode_special_tokens = True
        self._exact.no_truncation()
        self._exact.no_padding()
        self._recent = recent_letters()
        self._b = SentencePieceProcessor(model_file=b_path)
        self._a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.vocab_size())]
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in table]) for table in (self._a_bytes, self._b_bytes))
        plain = {token: i for i, token in enumerate(self._b_bytes)
                 if not (self._b.is_byte(i) or self._b.is_control(i) or self._b.is_unknown(i))}
        #: The B id with the bytes of each A id, or -1.
        self.same = np.array([plain.get(token, -1) for token in self._a_bytes])
        # Printed ids with what follows them: more of the same side, or its end.
        self._a_print, self._b_print = (
            np.array([b"%d%c" % (i, sign) for sign in signs for i in range(len(table))], dtype=object)
            for table, signs in ((self._a_bytes, b",|"), (self._b_bytes, b",;")))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if self._b.is_byte(i) else None
        return bytes.fromhex(byte[1]) if byte else piece.replace(SPACE, " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both; none if those of either don't give back the text with a space before it."""
        if not text:
            return [], []
        spaced = " " + text
        if text.isascii() or self._recent.isdisjoint(text):
            a = self._fast.encode_ordinary(spaced)
        else:
            a = self._exact.encode(spaced, add_special_tokens=False).ids
        b, whole = self._b.encode(text), spaced.encode()
        if (b"".join(map(self._a_bytes.__getitem__, a)) != whole or b"".join(map(self._b_bytes.__getitem__, b)) != whole):
            return [], []
        return a, b

    def align(self, texts: list[str]) -> dict[str, object]:
        """Columns of _ALIGNED from n_a on, arrays as (offsets, values)."""
        encoded = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in encoded], dtype=np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for pair in encoded for i in pair[side]), np.int64, total.sum())
                for side, total in ((0, n_a), (1, n_b)))
        # Every byte at which a token ends; both sides cover the same bytes, so
        # texts can lie one behind the other.
        a_ends, b_ends = self._a_sizes[a].cumsum(), self._b_sizes[b].cumsum()
        ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 0, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 2
        ends = ends[ends > 0]
        # One link for each of these: the tokens of either side that reach this end.
        a_ended, b_ended, cut = ends != 2, ends != 1, ends == 3
        of_a, of_b = a_ended.cumsum() - a_ended, b_ended.cumsum() - b_ended
        linked_a, linked_b = a[of_a], b[of_b]
        single = cut & np.concatenate(([True], cut[:-1]))[:len(cut)]
        same = single & (self.same[linked_a] == linked_b)

        a_until, b_until = of_a[cut] + 1, of_b[cut] + 1
        group = cut.cumsum() - cut
        printed = np.empty(len(a) + len(b), dtype=object)
        before = np.concatenate(([0], b_until))[group[a_ended]]
        printed[np.arange(len(a)) + before] = self._a_print[a + cut[a_ended] * len(self._a_bytes)]
        printed[np.arange(len(b)) + a_until[group[b_ended]]] = self._b_print[b + cut[b_ended] * len(self._b_bytes)]

        borders = np.concatenate(([0], (n_a + n_b).cumsum()))
        digests = [hashlib.sha256(b"".join(printed[x:y].tolist())[:-1]).hexdigest() if y > x else ""
                   for x, y in zip(borders, borders[1:])]
        # Links before each text: the last token of the text before ends with one.
        starts = np.concatenate(([0], np.flatnonzero(a_ended) + 1))[np.concatenate(([0], n_a.cumsum()))]

        def until(chosen: np.ndarray) -> np.ndarray:
            return np.concatenate(([0], chosen.cumsum()))[starts]

        return {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(until(cut)), "n_links": np.diff(starts), "groups_sha256": digests,
                "same_bytes": (until(same), linked_a[same]),
                "pairs": (until(~same), linked_a[~same] * _B_RANGE + linked_b[~same])}


@lru_cache(maxsize=1)
def load(a_path: str, b_path: str) -> Aligner:
    """The aligner of two files, made once per worker process."""
    return Aligner(a_path, b_path)


def _list_column(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about SLICE_CHARS of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()
        part = sizes.cumsum(dtype=np.int64) // SLICE_CHARS
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(borders, borders[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(a_path, b_path)
        for rows in _slices(batches):
            found = aligner.align(rows["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({
                "row": rows["row"], "doc_id": rows["doc_id"],
                **{name: pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")},
                "same_bytes": _list_column(*found["same_bytes"], pa.int32()), "pairs": _list_column(*found["pairs"], pa.int64())})

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(align, _ALIGNED))


def _pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(pair, n, best, mapped): how many links each id pair has, whether no other
    pair of its B id has more, and whether groups of this pair alone occur."""
    def same_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = load(a_path, b_path).same
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            counts += np.bincount(batch["same_bytes"].flatten().to_numpy(), minlength=len(counts))
        a = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": a * _B_RANGE + same[a], "n": counts[a]})

    mapped = aligned.select("same_bytes").mapInArrow(same_bytes, "pair long, n long").withColumn("mapped", F.lit(True))
    others = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = (mapped.unionByName(others.withColumn("mapped", F.lit(False)))
              .groupBy("pair").agg(F.sum("n").alias("n"), F.max("mapped").alias("mapped")))
    # The groups of this window are bounded by the size of A's vocabulary.
    of_b = Window.partitionBy(F.col("pair") % _B_RANGE)
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_b))


def _held(spark: SparkSession, counts: DataFrame):
    """(pair, n, best) that tasks hold, sorted by pair: all mapped ones and the
    HELD_PAIRS most frequent others; and the place of each A id's mapped pair."""
    frequent = counts.where("not mapped").orderBy(F.desc("n"), "pair").limit(HELD_PAIRS)
    rows = counts.where("mapped").unionByName(frequent).toArrow().sort_by("pair")
    pairs, n, best, mapped = (rows[name].to_numpy() for name in ("pair", "n", "best", "mapped"))
    at = np.flatnonzero(mapped)
    ids = pairs[at] // _B_RANGE
    places = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    places[ids] = at
    return spark.sparkContext.broadcast((pairs, n, best, places))


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """One row per document: tokens of both tokenizers, groups, links between
    overlapping tokens, and how common these links are in all documents.

    a_path is a byte-level vocabulary and b_path a sentencepiece model. n_best
    counts links whose id pair is the most frequent one of its B id, ties
    included; count_sum adds up the corpus count of the pair of every link.
    groups_sha256 is the digest of the groups as ``a1,a2|b1;a3|b2,b3``. Texts
    that are null or empty, or that either tokenizer changes, have no tokens:
    zeros and an empty digest. Rows that repeat a doc_id, or have none, count
    like others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    a_path, b_path = a_path or vocabulary_path(), b_path or model_path()
    aligned = stored(_aligned(docs, a_path, b_path), "aligned")
    counts = stored(_pair_counts(aligned, a_path, b_path), "pair-counts")
    held = _held(spark, counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best, places = held.value

        def sums(of: np.ndarray, column: pa.ListArray) -> np.ndarray:
            borders = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
            return np.diff(np.concatenate(([0], np.cumsum(of, dtype=np.int64)))[borders])

        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            mapped, other = batch["same_bytes"], batch["pairs"]
            wanted = other.flatten().to_numpy()
            at = np.searchsorted(pairs, wanted)
            found = np.append(pairs, -1)[at] == wanted
            at = at[found]
            totals = {}
            for name, values in (("n_best", best), ("count_sum", n)):
                of = np.zeros(len(wanted), np.int64)
                of[found] = values[at]
                totals[name] = sums(values[places[mapped.flatten().to_numpy()]], mapped) + sums(of, other)
            rare = _list_column(np.concatenate(([0], sums(~found, other).cumsum())), wanted[~found], pa.int64())
            kept = {name: batch[name] for name in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
            yield pa.RecordBatch.from_pydict({**kept, **totals, "rare": rare})

    scored = stored(aligned.mapInArrow(score, _SCORED), "scored")
    rare = (scored.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
            .groupBy("row").agg(F.sum("n").alias("n"), F.sum(F.col("best").cast("long")).alias("best")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("n", F.lit(0))).alias("count_sum"), "groups_sha256")
