"""Byte-level BPE: exact token ids of whole texts, and texts from ids.

Reads the vocabulary file of a byte-level tokenizer (JSON with ``vocab`` and
``merges``). Texts are cut into chunks at the usual word borders; every chunk
is encoded by :class:`~marketlake.llm.prefix_bpe.PrefixEncoder`.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from marketlake.session import ship_package

from .prefix_bpe import ChunkCache, PrefixEncoder

#: Word borders of byte-level BPE: contractions, words, numbers, other signs, spaces.
CHUNKS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The compiled search for word borders gives up on some million spaces in a row.
_LONG_SPACE = regex.compile(r"\s{100000}")


def file_alphabet() -> dict[str, str]:
    """Vocabulary files write each byte as a printable character: printable
    Latin-1 bytes as themselves, the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(other)}


def recent_letters() -> frozenset[str]:
    """Letters and digits younger than Unicode 3.2: libraries of different age
    disagree on whether these are letters."""
    known = unicodedata.ucd_3_2_0.category
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if known(c)[0] not in "LN")


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte = file_alphabet()
        self._ids = {"".join(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                     if all(c in as_byte for c in token)}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        ranks = {"".join(as_byte[c] for c in a + b): rank for rank, (a, b) in enumerate(merges)}
        self._encoder = PrefixEncoder(ranks, {t for t in self._ids if len(t) == 1})
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._bytes = {i: t.encode("latin-1") for t, i in self._ids.items()}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}
        self._special_at = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._borders = Tokenizer.from_file(path).pre_tokenizer
        self._recent = recent_letters()
        self._cache = ChunkCache(self._chunk_ids)
        self._compiled: tiktoken.Encoding | None = None

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids = self._ids
        return tuple(ids[t] for t in self._encoder.encode(chunk.encode().decode("latin-1")))

    def _chunks(self, text: str) -> list[str]:
        if not text.isascii() and not self._recent.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self._borders.pre_tokenize_str(text)]
        return CHUNKS.findall(text)

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; special strings in it become their ids."""
        parts = self._special_at.split(text) if self._special_at and any(s in text for s in self._special) else [text]
        ids: list[int] = []
        for k, part in enumerate(parts):
            if k % 2:
                ids.append(self._special[part])
            else:
                ids.extend(chain.from_iterable(map(self._cache.__getitem__, self._chunks(part))))
        return ids

    def encode_compiled(self, text: str) -> list[int]:
        """As encode, several times as fast: by compiled code wherever that cuts texts alike."""
        alike = text.isascii() or self._recent.isdisjoint(text)
        if not alike or any(s in text for s in self._special) or len(text) > 100_000 and _LONG_SPACE.search(text):
            return self.encode(text)
        if self._compiled is None:
            self._compiled = tiktoken.Encoding("bytes", pat_str=CHUNKS.pattern, special_tokens={},
                                               mergeable_ranks={t.encode("latin-1"): i for t, i in self._ids.items()})
        return self._compiled.encode_ordinary(text)

    def decode(self, ids) -> str:
        """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, made once per worker process."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in a folder of tokenizer files."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """The columns of docs with ``token_ids`` array<int> in place of their text.

    A null text counts as empty and gets no ids. Columns of docs that bear a
    name of the result are replaced.
    """
    ship_package(docs.sparkSession)
    path = path or vocabulary_path()

    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load(path)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn("token_ids", ids(F.col(text))).drop(text)


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encodes and decodes every text: one row per document with the number of
    its tokens, and SHA-256 digests of its ids (decimal, joined by commas) and
    of the text that the ids decode to. A null text counts as empty."""
    ship_package(docs.sparkSession)
    path = path or vocabulary_path()
    result = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                         StructField("decoded_sha256", StringType())])

    @F.pandas_udf(result)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load(path)
        decimal = {i: str(i) for i in codec._bytes}
        for texts in batches:
            rows = []
            for t in texts:
                ids = codec.encode(t or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=result.names)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
