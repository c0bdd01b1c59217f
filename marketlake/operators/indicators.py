"""Moving averages over time ranges, and golden / dead cross flags.

An average over N steps at time t is the mean close of the series' candles
with log_dt in (t - N*step, t]: a time range, not N rows, so gaps shrink the
sample and a short history still gets a value.

Per-candle averages come from running sums: the exact decimal sum of closes
up to t minus the one up to t - N*step, over the count difference. Both are
"unbounded preceding" frames, which Spark evaluates incrementally, so nine
horizons cost nine linear passes inside one Window operator instead of
re-aggregating up to 800 rows for every candle.

A series is windowed in chunks of CHUNK_STEPS steps. Each chunk also reads
the longest horizon (plus one step, for the previous row) before it, so
every average and cross flag still sees its whole range while a long or busy
series spreads over many tasks. Rows that close to a chunk's end are read
twice: about a tenth of them for the 800-step horizon.
"""

from __future__ import annotations



from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import exact
from marketlake.functions.timecols import GRAIN_SECONDS, grain_step

# Horizons, in steps of the candle grain, of the stored averages.
HORIZONS = (10, 20, 34, 50, 100, 144, 200, 400, 800)

SERIES = ["venue", "grain", "market"]

# Steps per window chunk of a series; must cover the longest horizon.
CHUNK_STEPS = 8000

# Every grain length divides one day, so scaling epoch seconds by
# day / step turns any horizon of N steps into N days of the same key.
_DAY = 86400


def step_seconds(grain_col: str = "grain") -> Column:
    """Step length in seconds of each row's grain."""
    m = F.create_map(*[x for g, s in GRAIN_SECONDS.items() for x in (F.lit(g), F.lit(s))])
    return m[F.col(grain_col)]


def _order_key(time_col: str = "log_dt") -> Column:
    # Exact integer key in which every grain's step is one day of units.
    return F.unix_seconds(F.col(time_col)) * (F.lit(_DAY) / step_seconds()).cast("bigint")


def _chunked(keyed: DataFrame, reach_steps: int, chunk_steps: int) -> DataFrame:
    """Places every row in its own chunk (_own true) and, when it lies within
    ``reach_steps`` of that chunk's end, once more as look-back of the next."""
    if reach_steps > chunk_steps:
        raise ValueError("chunk_steps must cover the longest horizon")
    width = chunk_steps * _DAY
    own = F.floor(F.col("_k") / F.lit(width)).cast("bigint")
    near_end = (F.col("_k") - own * F.lit(width)) >= F.lit((chunk_steps - reach_steps) * _DAY)
    return (keyed.withColumn("_own_chunk", own)
            .withColumn("_chunk", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
            .withColumn("_own", F.col("_chunk").eqNullSafe(F.col("_own_chunk")))
            .drop("_own_chunk"))


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,18)")


def _with_range_means(df: DataFrame, w: Window, price: Column, horizons) -> DataFrame:
    """Adds ma_N columns from running sums; the running total up to the
    current row is computed once and shared by every horizon."""
    now = w.rangeBetween(Window.unboundedPreceding, 0)
    out = df.select("*", F.sum(exact(price)).over(now).alias("_s_now"),
                    F.count(price).over(now).alias("_c_now"))
    extra = []
    for n in horizons:
        old = w.rangeBetween(Window.unboundedPreceding, -n * _DAY)
        extra += [F.sum(exact(price)).over(old).alias(f"_s_{n}"), F.count(price).over(old).alias(f"_c_{n}")]
    out = out.select("*", *extra)
    means = []
    for n in horizons:
        total = F.coalesce(F.col("_s_now"), _zero()) - F.coalesce(F.col(f"_s_{n}"), _zero())
        count = F.col("_c_now") - F.coalesce(F.col(f"_c_{n}"), F.lit(0))
        means.append(F.when(count > 0, total.cast("double") / count.cast("double")).alias(f"ma_{n}"))
    helpers = ["_s_now", "_c_now"] + [f"_{x}_{n}" for n in horizons for x in ("s", "c")]
    return out.select("*", *means).drop(*helpers)


def moving_averages(candles: DataFrame, horizons=HORIZONS, price_col: str = "trade_price",
                    previous=(), chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Adds ma_N for each horizon to deduplicated candles of any grains.

    With ``previous`` column names, also adds has_prev and prev_<col> as
    :func:`with_previous` does, inside the same window.
    """
    keyed = _chunked(candles.withColumn("_k", _order_key()), max(horizons) + 1, chunk_steps)
    w = Window.partitionBy(*SERIES, "_chunk").orderBy("_k")
    out = _with_range_means(keyed, w, F.col(price_col), horizons)
    if previous:
        out = _add_previous(out, w, previous)
    return out.where("_own").drop("_k", "_chunk", "_own")


def with_previous(indicators: DataFrame, cols=("ma_10", "ma_34")) -> DataFrame:
    """Adds prev_<col> from the series row exactly one step earlier.

    has_prev is false when the preceding row is further back (a gap) or
    absent; prev values are then 0.
    """
    return _add_previous(indicators, Window.partitionBy(*SERIES).orderBy("log_dt"), cols)


def _add_previous(indicators: DataFrame, w: Window, cols) -> DataFrame:
    prev_t = F.lag("log_dt").over(w)
    adjacent = F.coalesce(
        (F.unix_seconds(F.col("log_dt")) - F.unix_seconds(prev_t)) == step_seconds(), F.lit(False))
    out = indicators.withColumn("has_prev", adjacent)
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("has_prev"), F.lag(c).over(w)).otherwise(F.lit(0.0)))
    return out


def cross_flags(prev_fast: Column, prev_slow: Column, fast: Column, slow: Column,
                has_prev: Column) -> tuple[Column, Column]:
    """Golden: fast rises to or above slow; dead: falls to or below. Never NULL."""
    golden = F.coalesce(has_prev & (prev_fast < prev_slow) & (fast >= slow), F.lit(False))
    dead = F.coalesce(has_prev & (prev_fast > prev_slow) & (fast <= slow), F.lit(False))
    return golden.cast("int"), dead.cast("int")


def flags_from_previous(prev: DataFrame) -> DataFrame:
    """Replaces has_prev, prev_ma_10 and prev_ma_34 by golden_cross_10_34 and
    dead_cross_10_34."""
    g, d = cross_flags(F.col("prev_ma_10"), F.col("prev_ma_34"), F.col("ma_10"), F.col("ma_34"),
                       F.col("has_prev"))
    return (prev.withColumn("golden_cross_10_34", g).withColumn("dead_cross_10_34", d)
            .drop("prev_ma_10", "prev_ma_34", "has_prev"))


def with_cross_signals(indicators: DataFrame) -> DataFrame:
    """Adds golden_cross_10_34 and dead_cross_10_34 to per-candle averages."""
    return flags_from_previous(with_previous(indicators))


def cross_signals(candles: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Averages and cross flags for every deduplicated candle, in one window."""
    return flags_from_previous(moving_averages(candles, horizons, previous=("ma_10", "ma_34")))


def indicators(candles: DataFrame, created_at=None) -> DataFrame:
    """Nine averages and cross flags for every deduplicated candle."""
    out = cross_signals(candles)
    stamp = F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp")
    return out.select(*SERIES, "log_dt", *[f"ma_{n}" for n in HORIZONS],
                      "golden_cross_10_34", "dead_cross_10_34", stamp.alias("created_at"))


def averages_at(candles: DataFrame, anchor, grain: str, horizons=HORIZONS) -> DataFrame:
    """Averages per market at one anchor, as one wide row.

    Candles after the anchor are ignored; a horizon holding no candle is
    NULL. One grouped aggregate computes every horizon from a single scan.
    """
    step = grain_step(grain)
    a = F.lit(anchor).cast("timestamp")
    upto = candles.where(F.col("log_dt") <= a).withColumn("_age", F.unix_seconds(a) - F.unix_seconds("log_dt"))
    aggs = []
    for n in horizons:
        inside = F.col("_age") < n * step
        num = F.sum(F.when(inside, exact(F.col("trade_price")))).cast("double")
        den = F.count(F.when(inside, F.col("trade_price")))
        aggs.append(F.when(den > 0, num / den.cast("double")).alias(f"ma_{n}"))
    return (upto.groupBy(*SERIES).agg(*aggs)
            .select(*SERIES, a.alias("log_dt"), *[f"ma_{n}" for n in horizons]))


def replay(candles: DataFrame, grain: str, start, end, horizons=HORIZONS,
           chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Averages and flags at every slot from start to end, idle slots included.

    Equivalent to running the anchored job once per slot, each run comparing
    with the stored row of the slot before: a dense grid of slots per market
    (from its first candle on) is unioned with the candles and the same
    running-sum frames are evaluated over both; grid rows carry the result.
    """
    step = grain_step(grain)
    longest = max(horizons) * step
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    relevant = candles.where((F.col("log_dt") <= e)
                             & (F.unix_seconds("log_dt") > F.unix_seconds(s) - longest - step))
    firsts = candles.where(F.col("log_dt") <= e).groupBy(*SERIES).agg(F.min("log_dt").alias("_first"))
    # First grid slot: the earliest slot >= the market's first candle, one
    # step before start at the earliest so the first flag can compare.
    s_sec = F.unix_seconds(s)
    f_sec = F.unix_seconds("_first")
    first_slot = s_sec + F.greatest(F.lit(-1), F.ceil((f_sec - s_sec) / F.lit(step)).cast("bigint")) * step
    grid = (firsts
            .withColumn("_g0", first_slot)
            .where(F.col("_g0") <= F.unix_seconds(e))
            .select(*SERIES, F.explode(F.sequence(F.col("_g0"), F.unix_seconds(e), F.lit(step))).alias("_sec"))
            .select(*SERIES, F.timestamp_seconds("_sec").alias("log_dt"),
                    F.lit(None).cast("double").alias("trade_price"), F.lit(True).alias("_slot")))
    events = relevant.select(*SERIES, "log_dt", "trade_price", F.lit(False).alias("_slot"))
    both = _chunked(grid.unionByName(events).withColumn("_k", _order_key()), max(horizons) + 1, chunk_steps)
    w = Window.partitionBy(*SERIES, "_chunk").orderBy("_k")
    ma = _with_range_means(both, w, F.col("trade_price"), horizons)
    slots = ma.where("_slot")
    wp = Window.partitionBy(*SERIES, "_chunk").orderBy("log_dt")
    p10, p34 = F.lag("ma_10").over(wp), F.lag("ma_34").over(wp)
    g, d = cross_flags(p10, p34, F.col("ma_10"), F.col("ma_34"), F.lit(True))
    return (slots.select(*SERIES, "log_dt", *[f"ma_{n}" for n in horizons],
                         g.alias("golden_cross_10_34"), d.alias("dead_cross_10_34"), "_own")
            .where(F.col("_own") & (F.col("log_dt") >= s)).drop("_own"))


