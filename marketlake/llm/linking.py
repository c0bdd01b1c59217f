"""Groups of linked items, from buckets of items that may be linked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored


#: Buckets of up to so many sets are compared pair by pair.
SMALL_BUCKET = 4


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the smallest
    id that can be reached.

    Every round hangs an item's larger neighbours, then its smaller ones, on
    its smallest neighbour, until nothing changes: then each item hangs on the
    smallest one of its component. Rounds grow with the logarithm of the size.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least).distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def different_bits(a: Column, b: Column, bits: int) -> Column:
    """In how many bits two sketches, arrays of long, differ."""
    counts = [F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(bits // 64)]
    return sum(counts[1:], counts[0])


def _rarest_items(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, id): the rarest items of each set, enough that two sets which
    share percent % of their union have one of them in common.

    Sets that are that similar differ in so few items that the rarest ones, in
    one order for all sets, can't all be missing from the other. Items that one
    set alone has come first in this order and lead to nobody.
    """
    items = sets.select("id", F.size("items").alias("size"), F.explode("items").alias("bucket"))
    counts = items.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = items.join(counts, "bucket").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "bucket"))).alias("shared"))
    needed = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    taken = F.greatest(needed - (F.col("size") - F.size("shared")), F.lit(0)).cast("int")
    return shared.select(F.explode(F.slice("shared.bucket", F.lit(1), taken)).alias("bucket"), "id")


def link_buckets(members: DataFrame, sets: DataFrame, close: Callable[[Column, Column], Column],
                 percent: int) -> DataFrame:
    """(id, component) of the sets that are linked: those that share at least
    percent % of their union with each other, directly or through others.

    members: (bucket, id), one row each; linked sets share a bucket. sets: (id, items, sketch) of these sets, with distinct items.
    close: whether two sketches may belong to linked sets.

    Few pairs of a bucket need a test. First each set is tested against one hub,
    a set that shares many buckets with others; in a group of edited copies that
    is the original or what comes nearest to it. Buckets that then still hold
    several components are looked at again: small ones pair by pair, and the sets
    of larger ones by their rarest items, which copies that differ by their own
    edits seldom have in common. So the
    pairs grow with a group of near copies, not with its square, and no link
    between two components is missed.
    """
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    items_a, items_b = (sets.select(F.col("id").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab")

    def linked(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("items_a", "items_b"))
        return stored(pairs.join(items_b, "b").join(items_a, "a")
                      .select("a", "b", common.alias("both"), (F.size("items_a") + F.size("items_b")).alias("sum"))
                      .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent).select("a", "b"), "links")

    near = close(F.col("sketch_a"), F.col("sketch_b"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    weights = members.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = (members.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("hub"))
            .select("bucket", F.col("hub.id").alias("hub")))
    choice = (members.join(hubs, "bucket").where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
              .groupBy("id").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub")))
    first = choice.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    first = stored(first.join(of_a, "a").join(of_b, "b").where(near).select("a", "b"), "hub-pairs")
    links = linked(first)
    groups = connected_components(links)

    known = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("part"))
    split = (known.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n"))
             .where("low < high").select("bucket", (F.col("n") <= SMALL_BUCKET).alias("small")))
    known = stored(known.join(split, "bucket"), "split-buckets")
    few = known.where("small")
    few = (few.select("bucket", F.col("id").alias("a"), F.col("part").alias("part_a"))
           .join(few.select("bucket", F.col("id").alias("b"), F.col("part").alias("part_b")), "bucket")
           .where("a < b and part_a <> part_b").select("a", "b").distinct()
           .join(of_a, "a").join(of_b, "b").where(near).select("a", "b"))
    open_sets = stored(sets.join(known.where("not small").select("id", "part").distinct(), "id"), "open-sets")

    known = stored(_rarest_items(open_sets, percent).join(open_sets.select("id", "part", "sketch"), "id"), "rarest-items")
    parts = known.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    main = (parts.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("k"))
            .where("k > 1").select("bucket", "main"))
    split = known.join(main, "bucket")
    a = split.where("part <> main").select("bucket", F.col("id").alias("a"), F.col("part").alias("part_a"), F.col("sketch").alias("sketch_a"))
    b = split.select("bucket", F.col("id").alias("b"), F.col("part").alias("part_b"), F.col("sketch").alias("sketch_b"), "main")
    new = (F.col("part_a") != F.col("part_b")) & ((F.col("part_b") == F.col("main")) | (F.col("a") < F.col("b")))
    across = stored(a.join(b, "bucket").where(new & near)
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(few).distinct()
                    .join(first, ["a", "b"], "left_anti"), "cross-pairs")
    return connected_components(links.union(linked(across)))


def named_groups(signed: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of its group, for
    every row of signed (doc_id, n_shingles, set_id).

    sets: (set_id, doc_id) with the smallest doc_id of each distinct set. groups:
    (id, component) of linked sets. A row without a set stands alone.
    """
    named = sets.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(names, "component").select("set_id", "component_id")
    return (signed.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
