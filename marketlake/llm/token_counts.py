"""Exact token counts of texts and of all their prefixes, for a sentencepiece
BPE vocabulary.

A text is cut where no token can reach across. In each piece, a dynamic program
over prefixes stores how many tokens every prefix has, so the length of a text,
the cost of cutting it anywhere and the longest part that fits a budget all
follow from one pass, without encoding anything again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from marketlake.session import ship_package

from .prefix_bpe import ChunkCache, PrefixEncoder

SPACE = "▁"


class TokenCounter:
    """Counts tokens as one sentencepiece BPE model makes them."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self._spaces = {len(p): s for p, s in score.items() if set(p) == {SPACE}}
        self._rest = [len(self._merged_spaces(n)) for n in range(max(self._spaces))]
        words = {p: -s for p, s in score.items() if set(p) != {SPACE}}
        if any(SPACE in p[1:] for p in words):
            raise ValueError("tokens of this model reach across words")
        self._encoder = PrefixEncoder({p: r for p, r in words.items() if len(p) > 1},
                                      {p for p in words if len(p) == 1} | {SPACE})
        known = "".join(map(re.escape, sorted(p for p in words if len(p) == 1)))
        #: spaces with the word after them, or characters without a token.
        self._chunks = re.compile(f"{SPACE}*[{known}]+|{SPACE}+|[^{SPACE}{known}]+")
        self._known = re.compile(f"[{SPACE}{known}]")
        self._counts = ChunkCache(lambda chunk: self._prefix_counts(chunk)[-1])

    def _prefix_counts(self, chunk: str) -> list[int]:
        """Tokens of every prefix of a chunk, from the empty prefix on."""
        if not self._known.match(chunk):  # characters without a token cost one for each byte
            counts = [0]
            for c in chunk:
                counts.append(counts[-1] + len(c.encode()))
            return counts
        word = chunk.lstrip(SPACE)
        spaces = len(chunk) - len(word)
        if spaces < 2:
            return self._encoder.prefix_counts(chunk)
        # Runs of spaces merge after everything else. The last space belongs to
        # the word if it merged with it, and to the run if it did not.
        alone, run = self._run_counts(spaces), self._encoder.prefix_counts(SPACE + word)
        firsts = self._first_is_space(SPACE + word)
        return alone + [(alone[spaces] - 1 if firsts[k] else alone[spaces - 1]) + run[k]
                        for k in range(2, len(run))]

    def _first_is_space(self, chunk: str) -> list[bool]:
        """For every prefix, whether its first token is the lone space."""
        first = [False]
        for end, token in enumerate(self._encoder.last_tokens(chunk), 1):
            first.append(token == SPACE if end == len(token) else first[end - len(token)])
        return first

    def _run_counts(self, n: int) -> list[int]:
        """Tokens of runs of 0 to n spaces."""
        longest = max(self._spaces)
        counts = [0]
        for length in range(1, n + 1):
            full, rest = divmod(length, longest)
            counts.append(full + self._rest[rest])
        return counts

    def _merged_spaces(self, n: int) -> list[int]:
        """Lengths of the tokens of a short run of spaces: the best merge first, leftmost of equals."""
        runs = [1] * n
        while True:
            merges = [(-self._spaces[a + b], k) for k, (a, b) in enumerate(zip(runs, runs[1:])) if a + b in self._spaces]
            if not merges:
                return runs
            k = min(merges)[1]
            runs[k:k + 2] = [runs[k] + runs[k + 1]]

    def pieces(self, text: str) -> list[str]:
        """The parts of a text, with the leading space that the model adds."""
        return self._chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(map(self._counts.__getitem__, self.pieces(text)))

    def fitting_length(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix of at most budget tokens."""
        used, at = 0, -1  # the added space is no character of the text
        for piece in self.pieces(text):
            tokens = self._counts[piece]
            if used + tokens > budget:
                break
            used, at = used + tokens, at + len(piece)
        else:
            return len(text)
        # A longer prefix may have fewer tokens, so the last fitting one is taken.
        counts = self._prefix_counts(piece)
        return max(0, at + max(k for k, c in enumerate(counts) if used + c <= budget))


@lru_cache(maxsize=2)
def load(path: str) -> TokenCounter:
    """The counter of a model file, made once per worker process."""
    return TokenCounter(path)


def model_path(folder: str | None = None) -> str:
    """The sentencepiece model in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, path: str | None = None, budget: int = 4096) -> DataFrame:
    """One row per document: bytes and tokens of its text, whether it exceeds
    the budget, and how many characters of it fit. A null text counts as empty."""
    ship_package(docs.sparkSession)
    path = path or model_path()
    result = StructType([StructField("n_tokens", LongType()), StructField("fitting_chars", LongType())])

    @F.pandas_udf(result)
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = load(path)
        for texts in batches:
            rows = []
            for text in texts:
                n = counter.count(text or "")
                rows.append((n, len(text or "") if n <= budget else counter.fitting_length(text, budget)))
            yield pd.DataFrame(rows, columns=result.names)

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        counts("text").alias("c"))
            .select("doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > budget).alias("over_limit"),
                    "c.fitting_chars"))
