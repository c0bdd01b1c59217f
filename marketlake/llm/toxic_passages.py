"""Toxic passages: segments of a text whose words speak for the toxic class.

Every word has a log-odds weight, learned from labelled documents under a
Dirichlet prior; all other words count slightly against. One linear scan finds
every segment of maximal sum. Extreme-value statistics tell how far a segment
exceeds the best one expected by chance in a text of that length, and the sum
of these excesses, calibrated on the training documents, scores the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from marketlake.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word's beginning that give the prior of rare and unseen words.
STEM = 4
#: Weight of a word that tells nothing, and pseudo-documents of the prior.
NEUTRAL, PRIOR = -0.5, 2.0
#: A text of n words has, by chance, a best segment of about log(n * CHANCE).
CHANCE = 0.1


@dataclass
class ToxicModel:
    """Weights of telling words and stems, and the calibration of scores."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = -5.0

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """(first word, last word, excess) of every significant segment."""
        words, stems = self.words, self.stems
        tokens = WORD.findall(text.lower())
        hits = [(k, w) for k, t in enumerate(tokens)
                if (w := words.get(t) if t in words else stems.get(t[:STEM])) is not None and w > 0]
        expected = math.log(max(1.0, len(tokens) * CHANCE))
        return [(a, b, s - expected) for a, b, s in maximal_segments(hits) if s > expected]

    def evidence(self, text: str | None) -> float:
        """Sum of the excesses, on a logarithmic scale."""
        return math.log1p(sum(s for _, _, s in self.passages(text or "")))

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a row of words, in linear time.

    hits: position and positive weight of the telling words, in order; each
    position between them weighs NEUTRAL. A candidate keeps the sums before and
    after it; a new one is merged with earlier ones as long as that pays.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, expected = 0.0, 0
    for at, weight in hits:
        before = total + NEUTRAL * (at - expected)
        total, expected = before + weight, at + 1
        first, left = at, before
        waiting = []
        while found:
            if found[-1][2] < left:
                if found[-1][3] >= total:
                    break
                first, left = found[-1][0], found[-1][2]
                found.pop()
                waiting.clear()
            else:
                waiting.append(found.pop())
        found.extend(reversed(waiting))
        found.append((first, at, left, total))
    return [(a, b, after - before) for a, b, before, after in found]


def _weights(counts: pd.DataFrame, toxic: int, clean: int, prior: dict[str, tuple[float, float]] | None) -> dict[str, tuple]:
    """Log-odds of tokens by the number of documents of each class with them,
    where they exceed zero beyond three standard deviations."""
    found = {}
    for token, t, c in counts.itertuples(index=False):
        a, b = (prior or {}).get(token[:STEM], (0.25, 0.25))
        odds = math.log((t + a) / (toxic + PRIOR)) - math.log((c + b) / (clean + PRIOR))
        if odds - 3 * math.sqrt(1 / (t + a) + 1 / (c + b)) > 0:
            found[token] = odds
    return found


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 50_000, min_documents: int = 3) -> ToxicModel:
    """Learns from labelled documents (labels: doc_id, toxic).

    Uses about max_documents of them, chosen by a hash of doc_id. Only tokens in
    at least min_documents toxic ones can matter, which bounds the vocabulary
    that reaches the driver. Without labels of both classes nothing is toxic.
    """
    ship_package(documents.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # At most about max_documents pairs of numbers are broadcast, so no text moves.
    rows = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicModel()
    words = rows.select("toxic", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words"))

    def counted(tokens) -> pd.DataFrame:
        return (words.select("toxic", F.explode(tokens).alias("token")).where("token <> ''").groupBy("token")
                .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
                .where((F.col("t") >= min_documents) & (F.col("t") * clean > 2 * F.col("c") * toxic)).toPandas())

    stems = counted(F.array_distinct(F.transform("words", lambda w: F.left(w, F.lit(STEM)))))
    prior = {s: (0.25 + PRIOR * t / toxic, 0.25 + PRIOR * c / clean) for s, t, c in stems.itertuples(index=False)}
    model = ToxicModel(_weights(counted(F.col("words")), toxic, clean, prior), _weights(stems, toxic, clean, None))
    evidence = (rows.select("toxic", _evidence(model)("text").alias("e")).groupBy("toxic", F.round("e", 2).alias("e"))
                .agg(F.count("*").alias("n")).toPandas())
    model.slope, model.offset = _calibrated(evidence["e"].to_numpy(float), evidence["toxic"].to_numpy(float),
                                            evidence["n"].to_numpy(float))
    return model


def _calibrated(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, lightly held towards zero."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
    return max(0.0, float(beta[0])), float(beta[1])


def _evidence(model: ToxicModel):
    @F.pandas_udf(DoubleType())
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.evidence(t) for t in texts], dtype=float)

    return evidence


def score_documents(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """docs with score (0 to 1), predicted (1 if toxic) and toxic_words, the
    (first, last) word numbers of the passages. A null text counts as empty;
    columns of docs with these names are replaced."""
    ship_package(docs.sparkSession)
    result = StructType([StructField("score", DoubleType()), StructField("toxic_words", ArrayType(ArrayType(IntegerType())))])

    @F.pandas_udf(result)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.passages(t or "") for t in texts]
            yield pd.DataFrame({"score": [model.score(math.log1p(sum(s for _, _, s in p))) for p in found],
                                "toxic_words": [[[a, b] for a, b, _ in p] for p in found]})

    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted", "toxic_words", "_toxicity")]
    return (docs.select(*kept, scored("text").alias("_toxicity"))
            .select(*kept, "_toxicity.score", (F.col("_toxicity.score") >= 0.5).cast("int").alias("predicted"),
                    "_toxicity.toxic_words"))


def without_toxic(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """The rows of docs that the model doesn't call toxic, unchanged."""
    ship_package(docs.sparkSession)
    return docs.where(_evidence(model)("text") * model.slope + model.offset < 0)


def in_training(doc_id) -> "F.Column":
    """Whether a document may be learned from; a fifth is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0
