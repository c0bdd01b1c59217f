"""Per-market profiles, trend fits, correlations and rolling statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.numbers import EXACT, exact, ratio
from marketlake.operators.candles import with_metrics
from marketlake.session import ship_package

PROFILE_COLUMNS = ["opening_price", "trade_price", "high_price", "low_price", "volume", "amount", "price_range"]


def _with_abs_range(candles: DataFrame) -> DataFrame:
    return with_metrics(candles).drop("range", "diff")


def mean_profile(candles: DataFrame, keys=("market",)) -> DataFrame:
    """Mean of each numeric candle column and of price_range per group."""
    return (_with_abs_range(candles).groupBy(*keys)
            .agg(*[F.avg(c).alias(c) for c in PROFILE_COLUMNS]))


def exact_median(values: DataFrame, keys, value_col: str, accuracy: int = 100000) -> DataFrame:
    """Exact median of ``value_col`` per group, NULLs skipped; with an even
    count, the mean of the two middle values. Groups without values are absent.

    No task holds a whole group. A quantile sketch per group (bounded memory)
    gives values just below and above the middle ranks, with a margin three
    times its rank error; the values below the lower one are only counted
    (map-side combined), and only the distinct values inside the bracket, a
    few in every 100,000 plus ties collapsed to (value, count), are ranked.
    """
    keys = list(keys)
    v = values.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    sketch = (v.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"))
              .select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")).alias("s"))
    tagged = (v.alias("v").join(sketch, _same_keys("v", "s", keys))
              .select(*[F.col(f"v.{k}").alias(k) for k in keys], "v._v", "s._lo", "s._hi"))
    counted = (tagged.where(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_x"))
               .agg(F.count(F.lit(1)).alias("_c")))
    # _x is NULL for the values below the bracket: they sort first and only
    # shift the ranks of the values inside it.
    w = Window.partitionBy(*keys).orderBy(F.col("_x").asc_nulls_first())
    ranked = counted.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.alias("r").join(sketch, _same_keys("r", "s", keys)).select(
        *[F.col(f"r.{k}").alias(k) for k in keys], "r._x", "r._c", "r._upto", "s._n")
    r1, r2 = F.floor((F.col("_n") - 1) / 2) + 1, F.floor(F.col("_n") / 2) + 1

    def at(rank):
        return F.max(F.when((F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto")), F.col("_x")))

    return (ranked.groupBy(*keys).agg(at(r1).alias("_m1"), at(r2).alias("_m2"))
            .select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(value_col)))


def median_profile(candles: DataFrame, keys=("market",)) -> DataFrame:
    """Exact median per group of each numeric candle column and price_range
    (NULLs skipped; even counts average the two middle values).

    The columns are stacked into one (group, column, value) table so a single
    :func:`exact_median` pass serves all of them, then spread back.
    """
    keys = list(keys)
    wide = _with_abs_range(candles)
    long = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val")) for c in PROFILE_COLUMNS
    ])).alias("_e")).select(*keys, "_e._col", "_e._val")
    med = exact_median(long, keys + ["_col"], "_val")
    spread = med.groupBy(*keys).agg(*[F.max(F.when(F.col("_col") == c, F.col("_val"))).alias(c)
                                      for c in PROFILE_COLUMNS]).alias("m")
    groups = wide.select(*keys).distinct().alias("g")
    return (groups.join(spread, _same_keys("g", "m", keys), "left")
            .select(*[F.col(f"g.{k}").alias(k) for k in keys], *[F.col(f"m.{c}").alias(c) for c in PROFILE_COLUMNS]))


def approx_median_profile(candles: DataFrame, keys=("venue", "grain", "market"),
                          accuracy: int = 10000) -> DataFrame:
    """Approximate medians with a bounded-memory quantile sketch.

    ``percentile_approx`` returns an actual value whose rank is within
    n / accuracy of the median rank, whatever the group size.
    """
    return (_with_abs_range(candles).groupBy(*keys)
            .agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in PROFILE_COLUMNS]))


def row_positions(rows: DataFrame, keys, order_col: str, name: str = "t",
                  chunk_seconds: int = 86400) -> DataFrame:
    """Numbers each group's rows 1..n in ``order_col`` order (NULL times first).

    No task sees a whole group: rows are counted per (group, time chunk), a
    window over those counts gives each chunk's first number, and a row
    number within the chunk is added to it.
    """
    keys = list(keys)
    staged = rows.withColumn("_chunk", F.floor(F.unix_seconds(F.col(order_col)) / chunk_seconds))
    counts = staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = (staged.alias("r").join(starts.alias("c"), _same_keys("r", "c", keys + ["_chunk"]))
              .select("r.*", "c._start"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    return (joined.withColumn(name, (F.col("_start") + F.row_number().over(within)).cast("int"))
            .drop("_chunk", "_start"))


def rebase(candles: DataFrame, keys=("market",)) -> DataFrame:
    """Numbers each group's candles t = 1..n by time; y = close / first close."""
    keys = list(keys)
    first_key = F.struct(F.col("log_dt").isNotNull(), F.col("log_dt"))
    firsts = candles.groupBy(*keys).agg(F.min_by("trade_price", first_key).alias("_first")).alias("f")
    numbered = row_positions(candles, keys, "log_dt").alias("p")
    return (numbered.join(firsts, _same_keys("p", "f", keys)).select("p.*", "f._first")
            .withColumn("y", ratio("trade_price", "_first")).drop("_first"))


def quadratic_fit(points: DataFrame, keys=("market",)) -> DataFrame:
    """Least-squares y = a*t^2 + b*t + c per group for t = 1..n.

    Orthogonal polynomials over 1..n give a closed form from three grouped
    sums, so the fit is one aggregate with map-side combine, no solver.
    Coefficients are NULL with fewer than 3 points or any NULL y.
    """
    t = F.col("t").cast("double")
    agg = (points.groupBy(*keys)
           .agg(F.count(F.lit(1)).cast("int").alias("n"),
                F.count_if(F.col("y").isNull()).alias("_nulls"),
                F.sum("y").alias("_sy"), F.sum(F.col("y") * t).alias("_syt"),
                F.sum(F.col("y") * t * t).alias("_sytt")))
    n = F.col("n").cast("double")
    m = (n + 1) / 2
    k = (n * n - 1) / 12
    s_yu = F.col("_syt") - m * F.col("_sy")
    s_yp2 = F.col("_sytt") - 2 * m * F.col("_syt") + (m * m - k) * F.col("_sy")
    a = s_yp2 / (n * (n * n - 1) * (n * n - 4) / 180)
    s = s_yu / (n * k)
    ok = (F.col("n") >= 3) & (F.col("_nulls") == 0)
    return (agg.withColumn("a", F.when(ok, a)).withColumn("_s", F.when(ok, s))
            .withColumn("b", F.col("_s") - 2 * F.col("a") * m)
            .withColumn("c", F.col("_sy") / n - F.col("_s") * m + F.col("a") * (m * m - k))
            .select(*keys, "n", "a", "b", "c"))


def fitted_values(points: DataFrame, fits: DataFrame, keys=("market",)) -> DataFrame:
    """Joins each point to its group's fit and adds fitted = a*t^2 + b*t + c."""
    t = F.col("t").cast("double")
    return (points.join(fits.drop("n") if "n" in points.columns else fits, list(keys), "left")
            .withColumn("fitted", F.col("a") * t * t + F.col("b") * t + F.col("c")))


_PAIR_SCHEMA = T.StructType([
    T.StructField("market_a", T.StringType()), T.StructField("market_b", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()), T.StructField("syy", T.DoubleType()),
    T.StructField("sxy", T.DoubleType()),
    T.StructField("min_x", T.DoubleType()), T.StructField("max_x", T.DoubleType()),
    T.StructField("min_y", T.DoubleType()), T.StructField("max_y", T.DoubleType()),
])


def _chunk_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise-complete moment sums of one time chunk, as Gram products."""
    wide = pdf.pivot_table(index="log_dt", columns="market", values="x", aggfunc="first")
    names = np.array(wide.columns, dtype=object)
    vals = wide.to_numpy(dtype="float64")
    mask = ~np.isnan(vals)
    mf = mask.astype("float64")
    x = np.where(mask, vals, 0.0)
    n = mf.T @ mf
    sx = x.T @ mf
    sxx = (x * x).T @ mf
    sxy = x.T @ x
    # min/max of market a's values over the rows market b is also present,
    # one time row at a time so memory stays at markets^2.
    k = len(names)
    mins = np.full((k, k), np.inf)
    maxs = np.full((k, k), -np.inf)
    for row_mask, row_x in zip(mask, x):
        both = np.outer(row_mask, row_mask)
        col = np.broadcast_to(row_x[:, None], (k, k))
        np.minimum(mins, np.where(both, col, np.inf), out=mins)
        np.maximum(maxs, np.where(both, col, -np.inf), out=maxs)
    ia, ib = np.triu_indices(len(names), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame({
        "market_a": names[ia], "market_b": names[ib], "n": n[ia, ib].astype("int64"),
        "sx": sx[ia, ib], "sy": sx[ib, ia], "sxx": sxx[ia, ib], "syy": sxx[ib, ia], "sxy": sxy[ia, ib],
        "min_x": mins[ia, ib], "max_x": maxs[ia, ib], "min_y": mins[ib, ia], "max_y": maxs[ib, ia],
    })


def pairwise_correlation(values: DataFrame, chunk_seconds: int) -> DataFrame:
    """Sample Pearson correlation of every market pair over shared times.

    ``values`` holds (market, log_dt, x). Each market is first centred on its
    own mean (correlation is shift-invariant; this keeps the sums well
    conditioned). Times are cut into chunks; each chunk's moment sums for all
    pairs come from matrix products in one task, and the per-chunk sums are
    added per pair. Pairs are never materialised per timestamp. NULL when
    n < 2 or a side has no variance on the shared times.
    """
    ship_package(values.sparkSession)
    means = values.groupBy("market").agg(F.avg("x").alias("_mu"))
    centred = (values.join(means, "market")
               .select("market", "log_dt", (F.col("x") - F.col("_mu")).alias("x"),
                       F.floor(F.unix_seconds("log_dt") / F.lit(chunk_seconds)).alias("_chunk")))
    parts = centred.groupBy("_chunk").applyInPandas(
        lambda pdf: _chunk_pair_sums(pdf[["market", "log_dt", "x"]]), schema=_PAIR_SCHEMA)
    s = (parts.groupBy("market_a", "market_b")
         .agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
              F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
              F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
              F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y")))
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (F.col("n") >= 2) & (F.col("max_x") > F.col("min_x")) & (F.col("max_y") > F.col("min_y"))
    corr = F.when(defined & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    corr = F.when(corr > 1, 1.0).when(corr < -1, -1.0).otherwise(corr)
    return s.select("market_a", "market_b", F.col("n").cast("bigint").alias("n"), corr.alias("corr"))


def _same_keys(left: str, right: str, keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def rolling_stats(rows: DataFrame, keys, order_col: str, value_col: str, size: int = 12,
                  chunk_seconds: int = 86400) -> DataFrame:
    """Mean and sample deviation over each row and the size-1 rows before it.

    NULL unless the frame holds ``size`` rows and no NULL value.

    A key's rows are cut into time chunks (a day by default) so that a busy
    key spreads over many tasks. Each chunk also needs the size-1 rows before
    it, which may lie in several earlier chunks when those are sparse: the
    last size-1 rows of every chunk (a row-number limit, planned as a partial
    top-k before the shuffle) are numbered per key, each chunk knows how many
    of them precede it, and an equi-join on that count ships every tail row
    to the at most size-1 later chunks that read it. The window then runs
    per (key, chunk) and the borrowed rows are dropped.
    """
    keys = list(keys)
    halo_n = size - 1
    mean_c, std_c = f"mean_{size}", f"std_{size}"

    def stats(df: DataFrame, w) -> DataFrame:
        full = (F.count(F.lit(1)).over(w) == size) & (F.count(value_col).over(w) == size)
        return (df.withColumn(mean_c, F.when(full, F.avg(value_col).over(w)))
                .withColumn(std_c, F.when(full, F.stddev_samp(value_col).over(w))))

    staged = rows.withColumn("_chunk", F.floor(F.unix_seconds(F.col(order_col)) / chunk_seconds))
    if halo_n == 0:
        w = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(0, 0)
        return stats(staged, w).drop("_chunk")

    last = Window.partitionBy(*keys, "_chunk").orderBy(F.col(order_col).desc())
    tails = (staged.select(*keys, "_chunk", order_col, value_col, F.row_number().over(last).alias("_r"))
             .where(F.col("_r") <= halo_n)
             .withColumn("_q", F.row_number().over(Window.partitionBy(*keys).orderBy("_chunk", order_col)) - 1))
    # Tail rows before a chunk = the smallest tail number inside it.
    starts = tails.groupBy(*keys, "_chunk").agg(F.min("_q").alias("_t")).alias("c")
    wanted = tails.select(*keys, order_col, value_col,
                          F.explode(F.sequence(F.col("_q") + 1, F.col("_q") + halo_n)).alias("_t")).alias("w")
    halo = (wanted.join(starts, _same_keys("w", "c", keys) & (F.col("w._t") == F.col("c._t")))
            .select(*[F.col(f"w.{k}").alias(k) for k in keys], F.col("c._chunk").alias("_chunk"),
                    F.col(f"w.{order_col}").alias(order_col), F.col(f"w.{value_col}").alias(value_col),
                    F.lit(True).alias("_halo")))
    both = staged.withColumn("_halo", F.lit(False)).unionByName(halo, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(-halo_n, 0)
    return stats(both, w).where(~F.col("_halo")).drop("_chunk", "_halo")


def rolling_stats_latest(rows: DataFrame, keys, order_col: str, value_col: str, size: int = 12) -> DataFrame:
    """Per key, the rolling mean and deviation at the newest row only.

    Same values as the newest row of :func:`rolling_stats`, from the newest
    ``size`` rows per key (a partial top-k before the shuffle) and one
    grouped aggregate.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    top = rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= size)
    full = (F.count(F.lit(1)) == size) & (F.count(value_col) == size)
    return top.groupBy(*keys).agg(F.when(full, F.avg(value_col)).alias(f"mean_{size}"),
                                  F.when(full, F.stddev_samp(value_col)).alias(f"std_{size}"))


def surge(rows: DataFrame, keys, order_col: str, value_col: str) -> DataFrame:
    """Per group: newest value over the mean of the other non-null values.

    One grouped aggregate: the newest row via max_by, and the others' mean
    from the total minus the newest.
    """
    agg = (rows.groupBy(*keys)
           .agg(F.max(order_col).alias("last_log_dt"),
                F.max_by(value_col, order_col).alias("last_volume"),
                F.sum(exact(value_col)).alias("_sum"), F.count(value_col).alias("_cnt")))
    last_present = F.col("last_volume").isNotNull()
    other_sum = F.col("_sum") - F.when(last_present, exact("last_volume")).otherwise(F.lit(0).cast(EXACT))
    other_cnt = F.col("_cnt") - F.when(last_present, 1).otherwise(0)
    mean_other = F.when(other_cnt > 0, other_sum.cast("double") / other_cnt)
    return agg.withColumn("surge_ratio", ratio("last_volume", mean_other)).drop("_sum", "_cnt")


def feed_latency(timings: DataFrame, block: int = 1000) -> DataFrame:
    """Mean latencies of every complete block of ``block`` messages per feed,
    and the cumulative message rate at the block's last message."""
    one = timings.dropDuplicates(["feed", "seq"])
    b = F.floor((F.col("seq") - 1) / block) + 1
    agg = (one.where(F.col("seq") >= 1).withColumn("_block", b)
           .groupBy("feed", "_block")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.avg("recv_time").alias("avg_recv"), F.avg("process_time").alias("avg_process"),
                F.avg("total_time").alias("avg_total"),
                F.max(F.when(F.col("seq") == F.col("_block") * block, F.col("elapsed"))).alias("_elapsed")))
    end = (F.col("_block") * block).cast("bigint")
    return (agg.where(F.col("_n") == block)
            .select("feed", end.alias("block_end"), "avg_recv", "avg_process", "avg_total",
                    ratio(end.cast("double"), "_elapsed").alias("msgs_per_sec")))
