"""Groups of similar texts against brute force, on texts made up for the test."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlake.llm import near_duplicates, parity_sketches


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_by_brute_force(docs, width, percent):
    sets = [shingle_set(text, width) for _, text in docs]
    parent, holders = list(range(len(docs))), defaultdict(list)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, items in enumerate(sets):
        for j, both in Counter(j for item in items for j in holders[item]).items():
            if 100 * both >= percent * (len(items) + len(sets[j]) - both):
                parent[root(i)] = root(j)
        for item in items:
            holders[item].append(i)
    names = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            names[root(i)] = min(names.get(root(i), doc_id), doc_id)
    return sorted(((doc_id, len(sets[i]), names.get(root(i))) for i, (doc_id, _) in enumerate(docs)), key=str)


@pytest.fixture(scope="module")
def docs():
    made = random.Random(3)
    words = [f"w{k}" for k in range(2000)]
    texts = []
    # Copies with edits of their own, many of them just above or below the limits; one group is large.
    for length, copies in [(n, 5) for n in (1, 3, 4, 5, 6, 7, 8, 12, 20, 33, 60, 150, 400)] + [(120, 150)]:
        for _ in range(4 if copies == 5 else 1):
            original = [made.choice(words) for _ in range(length)]
            texts.append(" ".join(original))
            for _ in range(copies):
                copy = list(original)
                for _ in range(made.randint(0, max(1, length // 18))):
                    copy[made.randrange(length)] = made.choice(words)
                texts.append(" ".join(copy))
    texts += [None, "", " \n ", texts[-1].upper(), "x" * 100_000]
    return [*enumerate(texts), (None, texts[0]), (7, texts[7])]


@pytest.mark.parametrize("group, width, percent", [(parity_sketches.similar_groups, 4, 85), (near_duplicates.near_duplicate_groups, 5, 75)])
def test_groups_equal_brute_force(spark, docs, group, width, percent):
    rows = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], "doc_id long, text string, set_id string, bucket int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in group(rows).collect()), key=str)
    assert got == groups_by_brute_force(docs, width, percent)


def test_no_documents(spark):
    assert parity_sketches.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [60, 85, 95])
def test_linked_sets_always_share_a_key(percent):
    made, linked = np.random.default_rng(percent), 0
    for _ in range(3000):
        a = np.unique(made.integers(0, 2**63, int(np.exp(made.uniform(0, 6.5))), dtype=np.uint64) * np.uint64(2))
        different = parity_sketches.most_different(2 * len(a), percent)
        gone = made.integers(0, different // 2 + 1)
        more = made.integers(0, 2**63, made.integers(0, different - gone + 1), dtype=np.uint64)
        b = np.unique(np.concatenate([a[made.permutation(len(a))[gone:]], more]))
        both = len(np.intersect1d(a, b))
        if len(b) and both < max(len(a), len(b)) and 100 * both >= percent * (len(a) + len(b) - both):
            linked += 1
            assert len(np.intersect1d(parity_sketches.join_keys(a, percent), parity_sketches.join_keys(b, percent)))
    assert linked > 500
