"""Benchmark contamination by a positional inverted index of the documents.

Ten consecutive words of a benchmark item that occur in a document make a hit.
Of each such window only the rarest word is looked up: the index holds, for the
rarest words, every document and position with the words around it. Laying an
item over the document so that the rare word meets itself, and comparing the
neighbours outwards, gives the whole shared passage. The index also holds the two
rarest words of every item; their lists answer which documents have both close
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

#: Words that make a hit; shorter items must occur whole.
WINDOW = 10
#: Distance in words at which two rare words of an item count as close.
NEAR = 20
#: Words looked up in one pass over the documents. A word is at most a text of
#: the benchmark, so this bounds what a pass may broadcast.
TERMS_PER_PASS = 200_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: digits, letters a-z (A-Z are lower-cased) and all
    characters beyond ASCII. Null has no words."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def _item_words(items: DataFrame) -> DataFrame:
    """(item_no, item_id, words): the items with words; item_no tells equal ids apart."""
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
            .where(F.size("words") > 0).distinct()
            .withColumn("item_no", F.xxhash64("item_id", "words")))


def _term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): occurrences in all documents of the given terms."""
    found = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(terms, "term")
             .groupBy("term").agg(F.count("*").alias("n")))
    return terms.join(found, "term", "left").select("term", F.coalesce("n", F.lit(0)).alias("n"))


def rare_places(items: DataFrame, counts: DataFrame) -> DataFrame:
    """(item_no, item_id, words, at, term, n): the places in each item whose word
    is the rarest of some window."""
    places = (items.select("item_no", F.posexplode("words").alias("at", "term")).join(counts, "term"))
    lists = places.groupBy("item_no").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("places"))
    size = F.size("places")
    chosen = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), size - WINDOW + 1)),
        lambda start: F.array_min(F.transform(F.slice("places", start, WINDOW),
                                              lambda p: F.struct(p["n"].alias("n"), p["at"].alias("at"))))))
    return (lists.select("item_no", F.explode(chosen).alias("p")).join(items, "item_no")
            .select("item_no", "item_id", "words", "p.at", F.get("words", F.col("p.at")).alias("term"), "p.n"))


def rare_pairs(items: DataFrame, counts: DataFrame) -> DataFrame:
    """(item_no, item_id, rank, term, n): the two rarest words, ranks 0 and 1, of
    every item with two different words or more."""
    terms = items.select("item_no", "item_id", F.explode(F.array_distinct("words")).alias("term")).join(counts, "term")
    rarest = terms.groupBy("item_no", "item_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "term"))), 1, 2).alias("rarest"))
    return (rarest.where(F.size("rarest") == 2).select("item_no", "item_id", F.posexplode("rarest").alias("rank", "word"))
            .select("item_no", "item_id", "rank", "word.term", "word.n"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, at, before, after): every position of the given terms in
    the documents, with the nine words on each side, the nearest first."""
    spoken = docs.select("doc_id", words(F.col("text")).alias("words"))
    positions = spoken.select("doc_id", "words", F.posexplode("words").alias("at", "term"))
    reach = WINDOW - 1
    before = F.reverse(F.slice("words", F.greatest(F.lit(1), F.col("at") + 1 - reach), F.least(F.lit(reach), F.col("at"))))
    return (positions.join(F.broadcast(terms), "term")
            .select("term", "doc_id", "at", before.alias("before"), F.slice("words", F.col("at") + 2, reach).alias("after")))


def _run(words_a: str, words_b: str) -> Column:
    """Number of leading places at which two lists agree."""
    length = F.lit(WINDOW - 1)
    for k in reversed(range(WINDOW - 1)):
        same = F.coalesce(F.get(words_a, F.lit(k)) == F.get(words_b, F.lit(k)), F.lit(False))
        length = F.when(~same, F.lit(k)).otherwise(length)
    return length


def phrase_matches(index: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, item_id, first, last): passages shared by a document and an item."""
    reach = WINDOW - 1
    sides = places.select(
        "term", "item_id", F.least(F.lit(WINDOW), F.size("words")).alias("needed"),
        F.reverse(F.slice("words", F.greatest(F.lit(1), F.col("at") + 1 - reach), F.least(F.lit(reach), F.col("at")))).alias("item_before"),
        F.slice("words", F.col("at") + 2, reach).alias("item_after"))
    return (index.join(sides, "term")
            .select("doc_id", "item_id", "at", "needed", _run("before", "item_before").alias("left"),
                    _run("after", "item_after").alias("right"))
            .where("left + right + 1 >= needed")
            .select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last")))


def proximity_matches(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, item_id): documents in which the two rarest words of an item
    stand at most NEAR words apart, in any order."""
    found = index.select("term", "doc_id", "at").join(pairs, "term")
    # Equal or neighbouring stretches of NEAR words: an equality join on the stretch.
    first = found.where("rank = 0").select("doc_id", "item_no", "item_id", F.col("at").alias("a"),
                                           F.explode(F.array(*[F.floor(F.col("at") / NEAR) + d for d in (-1, 0, 1)])).alias("stretch"))
    second = found.where("rank = 1").select("doc_id", "item_no", F.col("at").alias("b"), F.floor(F.col("at") / NEAR).alias("stretch"))
    return (first.join(second, ["doc_id", "item_no", "stretch"]).where(F.abs(F.col("a") - F.col("b")) <= NEAR)
            .select("doc_id", "item_id").distinct())


def _covered(spans: Column) -> Column:
    """Number of places inside any of the sorted (first, last) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("until"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(acc["until"], s["first"] - 1))).cast("long").alias("n"),
        F.greatest(acc["until"], s["last"].cast("long")).alias("until")), lambda acc: acc["n"])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: words of its text, words inside passages shared
    with items, the number of those items, a digest of their sorted ids, whether
    there is any, and the number of items whose rarest words stand close.

    docs: doc_id, text; items: item_id, text. Null texts have no words. Rows that
    repeat a doc_id share their hits; a row without a doc_id has none.
    """
    docs = docs.select("doc_id", "text")
    items = stored(_item_words(items), "items")
    vocabulary = items.select(F.explode("words").alias("term")).distinct()
    counts = stored(_term_counts(docs, vocabulary), "term-counts")
    places = stored(rare_places(items, counts), "rare-places")
    # A word that no document has rules out its whole pair.
    pairs = rare_pairs(items, counts)
    absent = pairs.where("n = 0").select("item_no").distinct()
    pairs = stored(pairs.join(absent, "item_no", "left_anti"), "rare-pairs")
    terms = places.where("n > 0").select("term").union(pairs.select("term")).distinct()
    passes = -(-terms.count() // TERMS_PER_PASS)
    index = build_index(docs, terms.where("false"))
    for k in range(passes):
        part = build_index(docs, terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k))
        index = part if k == 0 else index.union(part)
    index = stored(index, "word-positions")

    hits = (phrase_matches(index, places).distinct().groupBy("doc_id")
            .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
                 F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    near = proximity_matches(index, pairs).groupBy("doc_id").agg(F.count("*").alias("n_near"))
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(_ANY_CASE_WORDS)), F.lit(0)).cast("long").alias("n_words"))
    return (counted.join(hits, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("item_ids").isNotNull().alias("contaminated"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near_items")))
