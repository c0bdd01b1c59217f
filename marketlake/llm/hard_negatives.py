"""Hard negatives for contrastive training: vectors with another label that lie
close to an anchor, but not as close as its positives.

Every vector stores its angles to a few reference directions. By the triangle
inequality, these bound the angle between an anchor and a vector from both
sides, and with the lengths of the two that bounds their score. Vectors lie
sorted by angle, so the bounds are taken for many neighbours at once, and only
stretches whose bounds overlap what an anchor still looks for are scored.

Anchors are taken in slices of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from marketlake.session import new_run_dir, ship_package

from .tables import stored

#: Components are scored as floor(SCALE * x).
SCALE = 256
REFERENCES = 16
#: Vectors from which the reference directions are picked, and from which each
#: anchor gets its first idea of what scores to look for.
SAMPLE_ROWS = 4096
#: Numbers in the vectors of a slice of anchors, on average (8 MB).
SLICE_NUMBERS = 1_000_000
#: Neighbouring vectors whose scores are bounded together.
STRETCH = 256
#: More than the rounding errors of two stored angles.
_SLACK = 2e-6
_LONG = np.iinfo(np.int64)


@dataclass
class Vectors:
    """Labelled vectors of whole numbers, with lengths and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray

    def part(self, chosen) -> Vectors:
        return Vectors(self.ids[chosen], self.labels[chosen], self.numbers[chosen], self.lengths[chosen], self.angles[chosen])


def whole_numbers(column: pa.ListArray, width: int) -> np.ndarray:
    """One row of floor(SCALE * x) for each vector; shorter vectors end in zeros."""
    values, sizes = column.flatten().to_numpy().astype(np.float64), column.value_lengths().to_numpy()
    numbers = np.zeros((len(sizes), width))
    numbers[np.arange(width) < sizes[:, None]] = np.floor(SCALE * values)
    return numbers


def angles_to(numbers: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and directions; a right angle for a vector of zeros."""
    unit = numbers / np.where(lengths > 0, lengths, 1)[:, None]
    return np.arccos(np.clip(unit @ references.T, -1, 1))


def pick_references(numbers: np.ndarray) -> np.ndarray:
    """Up to REFERENCES directions of the given vectors, each far from those before."""
    lengths = np.linalg.norm(numbers, axis=1)
    unit = numbers[lengths > 0] / lengths[lengths > 0, None]
    chosen = [unit[0]] if len(unit) else [np.eye(1, numbers.shape[1])[0]]
    closest = unit @ chosen[0]
    while len(chosen) < min(REFERENCES, len(unit)):
        chosen.append(unit[closest.argmin()])
        closest = np.maximum(closest, unit @ chosen[-1])
    return np.array(chosen)


def score_bounds(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any of the rows."""
    low, high = rows.angles.min(axis=0) - _SLACK, rows.angles.max(axis=0) + _SLACK
    nearest = np.maximum(low - anchors.angles, anchors.angles - high).max(axis=1, initial=0)
    farthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1, initial=np.pi)
    short, long = anchors.lengths * rows.lengths.min(), anchors.lengths * rows.lengths.max()
    least, greatest = np.cos(farthest), np.cos(nearest)
    room = 1 + 1e-9 * long
    return (np.where(least < 0, long, short) * least - room, np.where(greatest < 0, short, long) * greatest + room)


def scores(anchors: Vectors, rows: Vectors) -> np.ndarray:
    """Exact inner products; beyond the range of a long, its limit."""
    largest = anchors.lengths.max() * rows.lengths.max()
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.longdouble
    products = anchors.numbers.astype(kind) @ rows.numbers.astype(kind).T
    if kind is np.longdouble:
        products = np.clip(products, kind(_LONG.min), kind(_LONG.max))
    return products.astype(np.int64)


class Search:
    """The best rows of every anchor within its windows of scores.

    low and high: one row for each anchor, one column for each window. Of all
    rows added, the take highest scores of each window stay, ties by smaller id.
    """

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, take: int, same_label: bool):
        self._anchors, self._low, self._high, self.take, self._same = anchors, low.copy(), high, take, same_label
        self.windows, self.ids, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def add(self, rows: Vectors) -> None:
        """Looks at all rows; those next to each other should be alike."""
        for at in range(0, len(rows.ids), STRETCH):
            self._add(rows.part(slice(at, at + STRETCH)))

    def _add(self, rows: Vectors) -> None:
        least, greatest = score_bounds(self._anchors, rows)
        low, high = self._low.min(axis=1), self._high.max(axis=1)
        open_ = np.flatnonzero(~(greatest < low) & ~(least > high))
        if not len(open_):
            return
        anchors = self._anchors.part(open_)
        found = scores(anchors, rows)
        fits = ((found >= low[open_, None]) & (found <= high[open_, None]) & (anchors.ids[:, None] != rows.ids)
                & ((anchors.labels[:, None] == rows.labels) == self._same))
        a, x = np.nonzero(fits)
        found, a = found[a, x], open_[a]
        inside, window = np.nonzero((found[:, None] >= self._low[a]) & (found[:, None] <= self._high[a]))
        if len(inside):
            self._keep(a[inside] * self._low.shape[1] + window, rows.ids[x[inside]], found[inside])

    def _keep(self, windows: np.ndarray, ids: np.ndarray, found: np.ndarray) -> None:
        windows, ids, found = (np.concatenate(pair) for pair in ((self.windows, windows), (self.ids, ids), (self.scores, found)))
        order = np.lexsort((ids, ~found, windows))
        windows, ids, found = windows[order], ids[order], found[order]
        rank = np.arange(len(windows)) - np.searchsorted(windows, windows)
        last = rank == self.take - 1
        self._low.reshape(-1)[windows[last]] = found[last]  # lower scores are of no more use
        kept = rank < self.take
        self.windows, self.ids, self.scores = windows[kept], ids[kept], found[kept]

    def fresh(self) -> Search:
        """A search without rows that leaves out all scores which this one has no more use for."""
        return Search(self._anchors, self._low, self._high, self.take, self._same)


def _vectors(rows: pa.RecordBatch | pa.Table, width: int) -> Vectors:
    def column(name: str) -> pa.Array:
        values = rows[name]
        return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values

    angles = column("angles").flatten().to_numpy()
    return Vectors(column("vec_id").to_numpy(), column("label").to_numpy(), whole_numbers(column("embedding"), width),
                   column("length").to_numpy(), angles.reshape(rows.num_rows, -1) if rows.num_rows else angles.reshape(0, REFERENCES))


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """The rows with length and angles, sorted by angle to the nearest reference."""
    width = references.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["embedding"], width)
            lengths = np.linalg.norm(numbers, axis=1)
            angles = angles_to(numbers, lengths, references)
            columns = {name: batch[name] for name in ("vec_id", "label", "embedding")}
            yield pa.RecordBatch.from_pydict({
                **columns, "length": lengths, "nearest": angles.argmin(axis=1).astype(np.int32), "angle": angles.min(axis=1),
                "angles": pa.ListArray.from_arrays(np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1],
                                                   pa.array(angles.reshape(-1).astype(np.float32)))})

    kind = rows.schema["embedding"].dataType.simpleString()
    return (rows.mapInArrow(measure, f"vec_id long, label long, embedding {kind}, length double, nearest int, angle double, angles array<float>")
            .repartitionByRange("nearest", "angle", "vec_id").sortWithinPartitions("nearest", "angle", "vec_id")
            .drop("nearest", "angle"))


def _best(rows: DataFrame, search: Search, width: int) -> DataFrame:
    """(window, vec_id, score, rank): the best rows of each window of the search."""
    start = rows.sparkSession.sparkContext.broadcast(search)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = start.value.fresh()
        for batch in batches:
            mine.add(_vectors(batch, width))
        yield pa.RecordBatch.from_pydict({"window": mine.windows, "vec_id": mine.ids, "score": mine.scores})

    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(best, "window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.take))


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives by rank.

    vectors: (vec_id, embedding, label). Anchors are the rows whose vec_id is
    divisible by anchor_every. A score is the inner product of two vectors of
    floor(256 * x). An anchor's positives are the other rows of its label with
    the highest scores; the hard negatives of a positive are the rows of other
    labels with the highest scores between percent % of the positive's score,
    limits included. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without hard negatives gives no row. Rows without
    a vec_id or label take no part, nor do those without a vector or with a
    component that is null or not finite. Of rows that share a vec_id, the
    one with the smallest label and vector counts. Shorter vectors count as if
    they ended in zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
                  .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors")
    width = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    references = pick_references(whole_numbers(sample.toArrow()["embedding"].combine_chunks(), width))
    rows = stored(_with_angles(rows, references), "vectors-by-angle")
    sample = _vectors(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow(), width)

    all_anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    slices = all_anchors.count() * width // SLICE_NUMBERS + 1
    target = new_run_dir(spark, "hard-negatives")
    for number in range(slices):
        anchors = _vectors(all_anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == number).toArrow(), width)
        everything = np.full((len(anchors.ids), 1), _LONG.min), np.full((len(anchors.ids), 1), _LONG.max)
        search = Search(anchors, *everything, positives, same_label=True)
        search.add(sample)
        found = _best(rows, search, width).toArrow()
        anchor, positive, score, rank = (found[name].to_numpy() for name in ("window", "vec_id", "score", "rank"))

        low, high = (np.full((len(anchors.ids), positives), limit) for limit in (_LONG.max, _LONG.min))
        low[anchor, rank - 1] = [-(-percent[0] * s // 100) for s in score.tolist()]
        high[anchor, rank - 1] = [percent[1] * s // 100 for s in score.tolist()]
        search = Search(anchors, low, high, negatives, same_label=False)
        search.add(sample)
        pairs = spark.createDataFrame(pa.table({"window": anchor * positives + rank - 1, "anchor_id": anchors.ids[anchor],
                                                "positive_id": positive, "positive_score": score}))
        (_best(rows, search, width).join(pairs, "window")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{target}/slice={number}"))
    return spark.read.parquet(target).drop("slice")
