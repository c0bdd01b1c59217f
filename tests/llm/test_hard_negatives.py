"""Hard negatives against a sort of all scores, on vectors made up for the test."""

import numpy as np
import pytest

from marketlake.llm import hard_negatives


def by_sorting(rows):
    """Anchors, positives and negatives by the plain definition."""
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    numbers = {i: [int(np.floor(256.0 * np.float32(x))) for x in v] for i, (_, v) in usable.items()}
    found = []
    for anchor in (i for i in usable if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(numbers[anchor], numbers[i])) for i in usable}
        order = sorted((i for i in usable if i != anchor), key=lambda i: (-score[i], i))
        same = [i for i in order if usable[i][0] == usable[anchor][0]]
        for positive in same[:5]:
            p = score[positive]
            fitting = [i for i in order if i not in same and 30 * p <= 100 * score[i] <= 90 * p][:10]
            found += [(anchor, positive, rank, i, p, score[i]) for rank, i in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_numbers, scale", [(10**6, 1.0), (40, 1.0), (10**6, 3e4)])
def test_equal_to_sorting_all_scores(spark, monkeypatch, slice_numbers, scale):
    monkeypatch.setattr(hard_negatives, "SLICE_NUMBERS", slice_numbers)
    made = np.random.default_rng(1)
    centres = made.normal(size=(4, 8))
    rows = []
    for i in range(0, 1500, 5):
        label = int(made.integers(4))
        vector = (centres[label if made.random() < 0.7 else made.integers(4)] + 0.6 * made.normal(size=8)) * scale
        rows.append((i, np.float32(vector).tolist(), label))
    rows += [(2000, rows[3][1], 1), (2001, rows[3][1], 1), (2002, rows[3][1], 2),  # ties
             (2100, None, 1), (2101, [1.0] * 7 + [None], 1), (2102, [float("nan")] * 8, 1), (2103, [float("inf")] * 8, 1),
             (2200, [0.0] * 8, 1), (2201, [1.0, 2.0], 1), (2202, [], 2), (None, [1.0] * 8, 1), (2203, [1.0] * 8, None), rows[0]]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    got = hard_negatives.mine_hard_negatives(vectors)
    assert sorted(map(tuple, got.collect())) == by_sorting(rows) != []


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(empty).count() == 0


def test_scores_beyond_exact_doubles():
    big = np.array([[2.0**31, 1.0]])
    one = hard_negatives.Vectors(np.array([1]), np.array([1]), big, np.linalg.norm(big, axis=1), np.zeros((1, 1)))
    assert hard_negatives.scores(one, one)[0, 0] == 2**62 + 1
