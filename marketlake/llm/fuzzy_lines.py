"""Removes lines that repeat, exactly or nearly, anywhere in a corpus.

Exact copies have the same words. For near copies, the words of each line are cut into
blocks such that an edited word leaves some of them intact, and lines that share
such blocks meet. Pairs whose SimHashes differ in many bits are left out, and the
edit distance of the texts decides about the rest. Of every connected group, the
first line stays.

In each set of lines that share a block, all are first compared with one of them, which
connects most copies. Those that this leaves apart are then compared pair by pair, so
no link between lines that share a block is missed. Pairs grow with a group of near
copies, but with the square of a set of unlike lines that share half of their words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .linking import connected_components
from .tables import stored

#: Shorter lines say too little to be called near copies; only exact copies of them go.
MIN_WORDS = 5
#: Lines of up to so many words meet if they have all words but one in common, longer ones by halves.
SHORT_WORDS = 12
#: Bits in which the hashes, and percent of characters in which the texts, may differ.
#: One word in ten changes nine bits on average, and hardly ever more than twenty.
MAX_BITS, MAX_EDIT_PERCENT = 24, 10
#: So many lines of a set, at most, are compared with all others of it in one task.
TILE_LINES = 2000
#: A character of a script that is written without spaces, with its marks, is a word.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"


def _lines(docs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """(doc_id, line_no, line_key, words) of every line that isn't blank, or of
    those at the given places (doc_id, line_no).

    Words are runs of letters and digits in lower case. A line without any is one word."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    if places is not None:
        lines = lines.join(places, ["doc_id", "line_no"], "left_semi")
    lower = F.lower("line")
    spaced = F.when(lower.rlike(_UNSPACED), F.regexp_replace(lower, f"({_UNSPACED})", " $1 ")).otherwise(lower)
    # Plain ASCII, most of a usual corpus, has simpler patterns with the same words.
    words = F.when(F.octet_length("line") == F.length("line"), F.split(lower, "[^a-z0-9]+")).otherwise(
        F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"))
    marks = F.array_remove(F.array(F.regexp_replace("line", r"(?U)\s+", "")), "")
    # Taken out of an array of one, the words are split once, not again in each expression that uses them.
    return (lines.select("doc_id", "line_no", "line", F.explode(F.array(F.array_remove(words, ""))).alias("words"))
            .withColumn("words", F.when(F.size("words") > 0, F.col("words")).otherwise(marks))
            .where(F.size("words") > 0)
            .select("doc_id", "line_no", F.xxhash64("words").alias("line_key"), "words"))


def _text(words: Column) -> Column:
    """The words as a text, with spaces only in scripts that have them."""
    text = F.array_join(words, " ")
    return F.when(text.rlike(_UNSPACED), F.regexp_replace(text, f" ?({_UNSPACED}) ?", "$1")).otherwise(text)


def _differing_parts(a: Column, b: Column) -> tuple[Column, Column]:
    """Both lists of words without those that they have in common at the start and the end.

    One common word stays on either side, so the texts of the parts have the same
    edit distance as the whole texts, spaces included."""
    def common(x: Column, y: Column) -> Column:
        first = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(first > 0, first - 1).otherwise(F.size(x)).cast("int")

    start = F.greatest(common(a, b) - 1, F.lit(0))
    rest_a, rest_b = (F.slice(words, start + 1, F.size(words)) for words in (a, b))
    end = F.greatest(common(F.reverse(rest_a), F.reverse(rest_b)) - 1, F.lit(0))
    return F.slice(rest_a, F.lit(1), F.size(rest_a) - end), F.slice(rest_b, F.lit(1), F.size(rest_b) - end)


def _all_but_one(words: Column) -> Column:
    """Keys of all the words and of the words without each one: lines share one if
    a single word is replaced, added or missing."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    whole = F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    return F.array_distinct(F.flatten(F.transform(
        F.array(whole), lambda x: F.concat(F.array(x), F.transform(hashes, lambda h: x.bitwiseXOR(h))))))


def _halves(words: Column) -> Column:
    """Keys of the first half, the last half and the outer quarters of the words.

    Counted from both ends, they stay the same if words are replaced, added or
    missing elsewhere. A quarter is rounded down; where one word less makes it
    shorter, the keys of shorter quarters come along."""
    def keys(quarter: Column) -> list[Column]:
        def first(n: Column) -> Column:
            return F.slice(words, F.lit(1), n)

        def last(n: Column) -> Column:
            return F.slice(words, F.size(words) - n + 1, n)

        return [F.xxhash64(F.lit(0), first(quarter * 2)), F.xxhash64(F.lit(1), last(quarter * 2)),
                F.xxhash64(F.lit(2), first(quarter), last(quarter))]

    quarter = F.floor(F.size(words) / 4).cast("int")
    return F.when(F.size(words) % 4 == 0, F.array(*keys(quarter), *keys(quarter - 1))).otherwise(F.array(*keys(quarter)))


def _blocks(words: Column) -> Column:
    """Keys of which two lines share one if a word of either is replaced, added or missing."""
    size, none = F.size(words), F.array().cast("array<bigint>")
    return (F.when(size < MIN_WORDS, none).when(size < SHORT_WORDS, _all_but_one(words))
            .when(size > SHORT_WORDS, _halves(words)).otherwise(F.concat(_all_but_one(words), _halves(words))))


def _with_simhash(lines: DataFrame) -> DataFrame:
    """(id, words) with a 64-bit hash whose bits are those that more than half of the words have.

    Each sum counts two bits of the word hashes, 32 apart."""
    lanes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(1 << 32 | 1))).alias(f"lane{k}") for k in range(32)]
    counted = (lines.select("id", F.explode("words").alias("word")).select("id", F.xxhash64("word").alias("h"))
               .groupBy("id").agg(*lanes, F.count("*").alias("n")))
    counts = [F.shiftrightunsigned(f"lane{k % 32}", k // 32 * 32).bitwiseAND(F.lit((1 << 32) - 1)) for k in range(64)]
    bits = [F.when(count * 2 > F.col("n"), F.lit((1 << k) - (1 << 64) if k == 63 else 1 << k)).otherwise(F.lit(0))
            for k, count in enumerate(counts)]
    return lines.join(counted.select("id", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("simhash")), "id")


def _shared(keys: DataFrame) -> DataFrame:
    """The rows of keys (bucket, id) whose bucket holds several lines, with their number n."""
    counts = keys.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).where("n > 1")
    counts = stored(counts, "shared-buckets")
    twos = counts.where("n = 2").select("bucket", F.explode(F.array("low", "high")).alias("id"), "n")
    return stored(twos.union(keys.join(counts.where("n > 2").select("bucket", "n"), "bucket").select("bucket", "id", "n")), "line-buckets")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """(a, b): each line with the hub of each of its buckets, the line that shares
    buckets with most others. Among edited copies that is the original, or what comes nearest to it."""
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (members.where("n > 2").join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("hub"))
            .select("bucket", F.col("hub.id").alias("hub")))
    twos = members.where("n = 2").groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).select("a", "b")
    more = (members.where("n > 2").join(hubs, "bucket").where("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")))
    return twos.union(more).distinct()


def _may_link(a: str, b: str) -> Column:
    """Whether the hashes and lengths of two lines allow a link; a and b end the names of their columns."""
    hashes, lengths = ([F.col(f"{name}_{x}") for x in (a, b)] for name in ("simhash", "length"))
    return ((F.bit_count(hashes[0].bitwiseXOR(hashes[1])) <= MAX_BITS)
            & (F.abs(lengths[0] - lengths[1]) <= _allowed_edits(*lengths)))


def _allowed_edits(length_a: Column | str, length_b: Column | str) -> Column:
    return F.floor(F.greatest(length_a, length_b) * MAX_EDIT_PERCENT / 100).cast("int")


def _pairs_across(members: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): all lines that share a bucket but no component, and that may be linked.

    The lines outside the largest component of a bucket meet all others of it. They
    are dealt over tiles, so that no task compares a large bucket alone."""
    known = members.where("n > 2").join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("part"))
    parts = known.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    split = (parts.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
             .where("others > 0").select("bucket", "main", F.ceil(F.col("others") / TILE_LINES).alias("tiles")))
    known = stored(known.join(split, "bucket").join(texts.select("id", "simhash", "length"), "id"), "split-buckets")

    def side(x: str) -> list[Column]:
        return [F.col(name).alias(f"{name}_{x}") for name in ("id", "part", "simhash", "length")]

    a = known.where("part <> main").select("bucket", F.pmod(F.xxhash64("id"), "tiles").alias("tile"), *side("a"))
    b = known.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), "main", *side("b"))
    return (a.join(b, ["bucket", "tile"]).where("part_a <> part_b and (part_b = main or id_a < id_b)").where(_may_link("a", "b"))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _linked_lines(members: DataFrame, texts: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of the lines that confirmed links connect.

    members: (bucket, id, n). texts: (id, simhash, length) of these lines. confirm: takes
    pairs (a, b) and returns those that are linked.
    """
    links = stored(confirm(_hub_pairs(members)), "links")
    across = _pairs_across(members, texts, connected_components(links))
    return connected_components(links.union(stored(confirm(across), "links")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one.

    Earlier means a smaller doc_id, then a smaller number of the line.
    """
    lines = stored(_lines(docs).select("doc_id", "line_no", "line_key", _blocks(F.col("words")).alias("blocks")), "lines")
    distinct = stored(lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no", "blocks")).alias("first"))
                      .select("line_key", F.struct("first.doc_id", "first.line_no").alias("place"), "first.blocks"), "distinct-lines")
    members = _shared(distinct.select(F.explode("blocks").alias("bucket"), F.col("line_key").alias("id")))

    places = stored(distinct.join(members.select(F.col("id").alias("line_key")).distinct(), "line_key", "left_semi")
                    .select("place.*"), "line-places")
    found = stored(_lines(docs, places).select(F.col("line_key").alias("id"), "words").dropDuplicates(["id"]), "line-words")
    texts = stored(_with_simhash(found).withColumn("length", F.length(_text(F.col("words")))), "line-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("id").alias(x), *(F.col(name).alias(f"{name}_{x}") for name in ("words", "length", "simhash")))
                for x in "ab")
        near = pairs.join(b, "b").join(a, "a").where(_may_link("a", "b"))
        # Taken out of an array of one, the parts are found once, not again in each expression that uses them.
        parts = near.select("a", "b", _allowed_edits("length_a", "length_b").alias("allowed"), F.explode(F.array(F.struct(
            *_differing_parts(F.col("words_a"), F.col("words_b"))))).alias("part"))
        distance = F.call_function("levenshtein", _text(F.col("part.col1")), _text(F.col("part.col2")), F.col("allowed"))
        return parts.where(distance >= 0).select("a", "b")  # -1 beyond allowed

    groups = _linked_lines(members, texts, confirm).select(F.col("id").alias("line_key"), "component")
    grouped = distinct.join(groups, "line_key", "left").select("line_key", "place", F.coalesce("component", "line_key").alias("component"))
    first = grouped.groupBy("component").agg(F.min("place").alias("first"))
    kept = grouped.join(first, "component").select("line_key", "first")
    return (lines.join(kept, "line_key").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("line_no") != F.col("first.line_no")))
            .select("doc_id", "line_no"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with repeated lines taken out of ``text``, and n_removed_lines.

    Blank lines, null texts and rows without a doc_id stay as they are. Rows with the same doc_id count as one document.
    """
    docs = docs.drop("n_removed_lines")
    docs = docs.select(*docs.columns)
    gone = "_removed"
    while gone in [name.lower() for name in docs.columns]:
        gone += "_"
    removed = stored(repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id")
                     .agg(F.collect_set("line_no").alias(gone)), "removed-lines")
    left = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains(gone, k))
    return (docs.join(removed, "doc_id", "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .withColumn("n_removed_lines", F.coalesce(F.size(gone), F.lit(0)))
            .select(*docs.columns, "n_removed_lines"))
