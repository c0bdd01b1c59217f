"""Quality rules for documents, with the frequency of lines across a host.

Plain counts reject texts that are too short or repeat themselves. Then every
line is hashed and counted over the documents of its host: lines in more than a
few documents are page furniture. They are taken out of the texts, and a document
that mostly consists of such lines is rejected as depleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

#: Documents of one host that may hold a line before it counts as furniture,
#: and the share of words, in percent, that must be left without such lines.
LINE_LIMIT, LEFT_PERCENT = 10, 50
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Each window becomes a number: its place in the low bits, as many as the
    places need, and its hash above. Sorted, equal windows stand side by side.
    """
    def shifted(name: str, value: Column, bits: Column) -> Column:
        return F.call_function(name, value, bits)

    def count(ws: Column) -> Column:
        bits = F.ceil(F.log2(F.size(ws) + 1)).cast("int")

        def window(_: Column, k: Column) -> Column:
            hashed = F.xxhash64(F.get(ws, k), F.get(ws, k + 1), F.get(ws, k + 2))
            return shifted("shiftleft", shifted("shiftrightunsigned", hashed, bits), bits) + k

        def repeated(codes: Column) -> Column:
            def same(code: Column, other: Column) -> Column:
                return F.coalesce(shifted("shiftright", code.bitwiseXOR(other), bits) == 0, F.lit(False))
            return F.filter(codes, lambda c, k: same(c, F.get(codes, k - 1)) | same(c, F.get(codes, k + 1)))

        windows = F.transform(F.slice(ws, F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0))), window)
        places = F.sort_array(F.transform(_let(F.sort_array(windows), repeated),
                                          lambda c: c - shifted("shiftleft", shifted("shiftright", c, bits), bits)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")), lambda acc: acc["n"])

    return _let(words, count)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of
    every text. A null text has no words, lines or symbols."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", _words(text).alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).alias("n_repeat_words")))


def _line_key(host: Column, line: Column) -> Column:
    """The same for lines of a host with the same words in any case and spacing."""
    return F.xxhash64(host, _words(F.lower(line)))


def furniture_lines(docs: DataFrame, host: str, limit: int = LINE_LIMIT) -> DataFrame:
    """(doc_id, n_line_words, n_furniture, furniture): words of each document's
    distinct lines, and words and keys of those lines that more than limit
    documents of its host have. Rows with the same doc_id count as one document."""
    distinct = F.array_distinct(F.split(F.lower("text"), "\n"))
    lines = (docs.where("doc_id is not null").select("doc_id", F.col(host).alias("host"), F.explode(distinct).alias("line"))
             .select("doc_id", _line_key(F.col("host"), F.col("line")).alias("line"), F.size(_words(F.col("line"))).alias("n"))
             .where("n > 0").groupBy("doc_id", "line").agg(F.sum("n").alias("n")))
    lines = stored(lines, "line-hashes")
    common = lines.groupBy("line").agg(F.count("*").alias("docs")).where(F.col("docs") > limit).select("line", F.lit(True).alias("common"))
    return (lines.join(common, "line", "left").groupBy("doc_id")
            .agg(F.sum("n").alias("n_line_words"), F.sum(F.when(F.col("common"), F.col("n")).otherwise(0)).alias("n_furniture"),
                 F.collect_list(F.when(F.col("common"), F.col("line"))).alias("furniture")))


def _depleted() -> Column:
    """Whether too few words are left in a document's distinct lines without the furniture."""
    return (F.col("n_line_words") - F.col("n_furniture")) * 100 < F.col("n_line_words") * LEFT_PERCENT


def drop_furniture(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """docs with the lines that more than limit documents of a host have taken out
    of ``text``, and depleted: whether too little is left.

    Null texts and rows without a doc_id stay as they are.
    """
    docs = docs.drop("depleted")
    found = furniture_lines(docs, host, limit).select("doc_id", _depleted().alias("depleted"), F.col("furniture").alias("_furniture"))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_furniture", _line_key(F.col(host), line)))
    return (docs.join(found, "doc_id", "left")
            .withColumn("text", F.when(F.size("_furniture") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
            .select(*docs.columns, F.coalesce("depleted", F.lit(False)).alias("depleted")))


def judge_documents(docs: DataFrame, host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """One row per document: the counts of its text, base_failed (too few words,
    or too many in repeated windows), the words in lines common on its host, and
    kept, which is false for failed and for depleted documents.

    Documents without a host count as one host. Rows without a doc_id are judged
    by their own text only.
    """
    furniture = furniture_lines(docs, host, limit).select("doc_id", "n_furniture", _depleted().alias("depleted"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return (text_counts(docs).join(furniture, "doc_id", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.coalesce("n_furniture", F.lit(0)).alias("n_furniture_words")))
