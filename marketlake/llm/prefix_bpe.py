"""Byte-pair encoding by dynamic programming over the prefixes of a chunk.

The encoding of a prefix ends in exactly one token. That token is the only one
that ends at the prefix and fits after the last token of the prefix before it,
where two tokens fit if encoding their joined text gives the two again. One
pass from left to right therefore stores the last token of every prefix, and
following these back from the end gives the encoding.
"""

from __future__ import annotations

import ahocorasick

_FOREVER = float("inf")


class PrefixEncoder:
    """Encodes chunks of text, given as strings of symbols.

    ranks: every merged token with its place in the merge order, smallest
    first. symbols: the single symbols; a chunk may hold no others.
    """

    def __init__(self, ranks: dict[str, float], symbols: set[str]):
        self._ranks = ranks
        self._symbols = symbols
        self._edges: dict[str, tuple[list, list]] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        # The automaton's suffix links list every token that ends at a position.
        self._tokens = ahocorasick.Automaton()
        for token in [*ranks, *symbols]:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()

    def last_tokens(self, chunk: str) -> list[str]:
        """The last token of every prefix, from the one-symbol prefix on."""
        last = [""] * (len(chunk) + 1)
        for end, token in self._tokens.iter(chunk):
            if not last[end + 1]:
                start = end + 1 - len(token)
                if self.fits(last[start], token):
                    last[end + 1] = token
        return last[1:]

    def encode(self, chunk: str) -> list[str]:
        """The tokens of the whole chunk."""
        last, end, tokens = self.last_tokens(chunk), len(chunk), []
        while end:
            tokens.append(last[end - 1])
            end -= len(last[end - 1])
        return tokens[::-1]

    def prefix_counts(self, chunk: str) -> list[int]:
        """The number of tokens of every prefix, from the empty one on."""
        counts = [0]
        for end, token in enumerate(self.last_tokens(chunk), 1):
            counts.append(counts[end - len(token)] + 1)
        return counts

    def fits(self, left: str, right: str) -> bool:
        """Whether encoding left + right gives these two tokens again."""
        if not left:
            return bool(self._token_edges(right))
        pair = (left, right)
        found = self._fits.get(pair)
        if found is None:
            if len(self._fits) >= 500_000:
                self._fits.clear()
            found = self._fits[pair] = (bool(self._token_edges(right))
                                        and not self._crossed(left, right, pair))
        return found

    def _crossed(self, left: str, right: str, allowed: tuple[str, str] | None) -> bool:
        """Whether some merge joins the end of left with the start of right.

        It does if two parts lie side by side at the border while their merge
        comes first: before the left part is merged leftwards, and no later
        than the right part is merged rightwards, as ties go to the left.
        """
        ranks = self._ranks
        for a, a_until in self._token_edges(left)[1]:
            for b, b_until in self._token_edges(right)[0]:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    if allowed is None and a == left and b == right:
                        continue
                    return True
        return False

    def _token_edges(self, token: str) -> tuple[list, list] | None:
        """Parts that start, and parts that end, the token while it is being
        merged, each with the rank of the merge that absorbs it; None for a
        token that merging never produces."""
        if token in self._edges:
            return self._edges[token]
        edges = None
        if len(token) == 1:
            edges = [(token, _FOREVER)], [(token, _FOREVER)]
        else:
            rank = self._ranks[token]
            for cut in range(1, len(token)):
                a, b = token[:cut], token[cut:]
                if not (self._earlier(a, rank) and self._earlier(b, rank)):
                    continue
                if self._token_edges(a) and self._token_edges(b) and not self._crossed(a, b, None):
                    starts, ends = self._token_edges(a)[0], self._token_edges(b)[1]
                    edges = ([(token, _FOREVER), (a, rank), *starts[1:]],
                             [(token, _FOREVER), (b, rank), *ends[1:]])
                    break
        self._edges[token] = edges
        return edges

    def _earlier(self, part: str, rank: float) -> bool:
        return part in self._symbols if len(part) == 1 else self._ranks.get(part, _FOREVER) < rank


class ChunkCache(dict):
    """Remembers what a function gave for a chunk; starts anew when full."""

    def __init__(self, make, limit: int = 300_000):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, chunk):
        if len(self) >= self._limit:
            self.clear()
        value = self._make(chunk)
        if len(chunk) <= 64:
            self[chunk] = value
        return value
