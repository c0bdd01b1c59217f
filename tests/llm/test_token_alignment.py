"""Alignment of two tokenizers against a walk over their tokens."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.llm import byte_bpe, token_alignment, token_counts

#: Texts made up for the test: scripts, emoji, special strings, bytes without a token, white space.
TEXTS = [None, "", " ", "The quick brown fox jumps over the lazy dog, twice: 12345.", "Größe 漢字とかな 한국어 👩‍🚀 ℵ₀", "a ▁b", "x  \n\n\ty \x00z",
         "<|endoftext|> and </s> are text here", "aaaaaaaaaaaaaaaaaaaaaaaaa", "The quick brown fox", "tokenization " * 500]


def walk(a, b, a_bytes, b_bytes):
    """Groups and links, token by token."""
    groups, links, i, j, a_end, b_end, group = [], [], 0, 0, len(a_bytes[0]) if a else 0, len(b_bytes[0]) if b else 0, ([], [])
    while i < len(a):
        links.append((a[i], b[j]))
        next_a, next_b = a_end <= b_end, b_end <= a_end
        if next_a:
            group[0].append(a[i])
            i += 1
            a_end += len(a_bytes[i]) if i < len(a) else 0
        if next_b:
            group[1].append(b[j])
            j += 1
            b_end += len(b_bytes[j]) if j < len(b) else 0
        if next_a and next_b:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
    return groups, links


@pytest.mark.parametrize("held", [1_000_000, 3])
def test_equal_to_a_walk_over_the_tokens(spark, monkeypatch, held):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held)  # with few held pairs, most counts are joined
    a_path, b_path = byte_bpe.vocabulary_path(), token_counts.model_path()
    first, second = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    table = token_alignment.load(a_path, b_path)
    walked = []
    for text in TEXTS:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes, b_bytes = [table._a_bytes[i] for i in a], [table._b_bytes[i] for i in b]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + (text or "")).encode()}:
            a, b = [], []
        walked.append((len(a), len(b), *walk(a, b, a_bytes, b_bytes)))
    counts = Counter(link for *_, links in walked for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = [(i, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for i, (n_a, n_b, groups, links) in enumerate(walked)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    assert sorted(map(tuple, token_alignment.align_tokens(docs).collect())) == expected
    assert sum(n_a > 0 for _, n_a, *_ in expected) >= 7


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
