"""Jobs over the stored candle table: dedup, slices, rollups, profiles,
trends, correlations and the volatility alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import grain_step
from marketlake.operators import alerts as al
from marketlake.operators import analytics as an
from marketlake.operators import candles as cd
from marketlake.plans.common import latest_time, stored_candles
from marketlake.schemas import CANDLE_COLUMNS
from marketlake.session import new_run_dir
from marketlake.sinks import insert_ignore_table, write_replace
from marketlake.sources.tables import read_table

# Default watch list: the most traded coins on every venue.
DEFAULT_WATCHLIST = ("KRW-ZRT", "KRW-VEL", "KRW-OKU", "ZRTUSDT", "VELUSDT", "OKUUSDT")


def dedup_candles(spark: SparkSession, root: str) -> DataFrame:
    """One row per venue, grain, market and time, the newest fetch winning."""
    return stored_candles(spark, root)


def distinct_markets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct market codes per venue and grain, with the smallest and largest."""
    c = read_table(spark, root, "candles")
    return (c.groupBy("venue", "grain")
            .agg(F.count_distinct("market").alias("markets"),
                 F.min("market").alias("first_market"), F.max("market").alias("last_market")))


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of candle rows that are identical in all columns."""
    c = read_table(spark, root, "candles")
    counted = c.groupBy(*CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # One output row per stored copy, without re-reading the table.
    return counted.select(*CANDLE_COLUMNS, "copies",
                          F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_c")).drop("_c")


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored time per series, and per venue and grain."""
    c = read_table(spark, root, "candles")
    per_series = c.groupBy("venue", "grain", "market").agg(F.max("log_dt").alias("max_log_dt"))
    w = Window.partitionBy("venue", "grain")
    return per_series.withColumn("venue_max_log_dt", F.max("max_log_dt").over(w))


def candles_at_time(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1h",
                    t=None) -> DataFrame:
    """All markets' candles at exactly one time (default: the latest)."""
    base = cd.series(read_table(spark, root, "candles"), venue, grain)
    if t is None:
        t = latest_time(base)
    return cd.dedup_candles(cd.at_time(base, t)) if t is not None else cd.dedup_candles(base.limit(0))


def candles_in_range(spark: SparkSession, root: str, venue: str = "spot_a", grain: str = "1h",
                     lo=None, hi=None) -> DataFrame:
    """Candles with lo <= log_dt <= hi (either end may be open)."""
    base = cd.in_range(cd.series(read_table(spark, root, "candles"), venue, grain), lo, hi)
    return cd.dedup_candles(base)


def watchlist_candles(spark: SparkSession, root: str, markets=DEFAULT_WATCHLIST) -> DataFrame:
    """Candles of the listed markets, any venue and grain."""
    return cd.dedup_candles(cd.for_markets(read_table(spark, root, "candles"), markets))


def resample_candles(spark: SparkSession, root: str) -> DataFrame:
    """5-minute candles rolled up to 1h, 4h and 1d per venue and market."""
    five = stored_candles(spark, root, grain="5m")
    outs = [cd.rollup(five, g) for g in ("1h", "4h", "1d")]
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def korean_day_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles rolled into Korean calendar days (15:00 to 15:00 UTC)."""
    hourly = stored_candles(spark, root, grain="1h")
    return cd.rollup(hourly, "1d_kst", slot_seconds=86400, offset_seconds=15 * 3600)


def candle_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Range, change and absolute range ratio for every candle."""
    return cd.with_metrics(stored_candles(spark, root)).select(
        "venue", "grain", "market", "log_dt", "range", "diff", "price_range")


def volatility_screen(spark: SparkSession, root: str, venue: str = "perp_a", hour=None,
                      threshold: float = 0.1) -> DataFrame:
    """Hourly candles of one hour whose range is at least the threshold."""
    base = cd.series(read_table(spark, root, "candles"), venue, "1h")
    if hour is None:
        hour = latest_time(base)
    if hour is None:
        base = base.limit(0)
    else:
        base = cd.at_time(base, hour)
    return al.volatility_hits(cd.dedup_candles(base), threshold).select("market", "log_dt", "range", "diff")


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """One digest text per hour listing every volatile perpetual market."""
    hits = al.volatility_hits(stored_candles(spark, root, "perp_a", "1h"))
    return al.volatility_digest(hits).select("log_dt", "text", "hits")


def volatility_alert(spark: SparkSession, root: str, hour=None, outbox: str | None = None) -> DataFrame:
    """Digest of one hour's volatile perpetual markets, stored in the alert outbox.

    The outbox is keyed by (rule, log_dt); an existing alert is never rewritten.
    """
    hits = volatility_screen(spark, root, "perp_a", hour)
    rows = al.outbox_rows(al.volatility_digest(hits), al.VOLATILITY_RULE)
    return insert_ignore_table(spark, rows, ["rule", "log_dt"], target=outbox, name="alert_outbox")


def volatility_feed(spark: SparkSession, root: str, outbox: str | None = None, image_url: str = "", link_url: str = "") -> DataFrame:
    """One feed message per hour of perpetual candles, stored in the alert outbox
    unless that holds the hour already. Returns all messages of the outbox."""
    rows = al.volatility_messages(stored_candles(spark, root, "perp_a", "1h"), image_url, link_url)
    rows = rows.withColumn("rule", F.lit(al.FEED_RULE))
    return insert_ignore_table(spark, rows, ["rule", "log_dt"], target=outbox, name="feed_outbox").select(
        "log_dt", "title", "description", "hits", "payload")


def newest_rows(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """The newest N candle rows by time, as stored (top-k, not a sample)."""
    return read_table(spark, root, "candles").orderBy(F.col("log_dt").desc()).limit(n)


#: The tables that a market data folder holds.
STORED_TABLES = ("api_responses", "candles", "coin_supply", "feed_timings", "landed_polls", "listings",
                 "market_snapshots", "trade_frames")


def table_replication(spark: SparkSession, root: str, n: int = 10000, target: str | None = None,
                      tables=STORED_TABLES) -> DataFrame:
    """Copies every stored table into a replaced target: the newest N rows by
    ``log_dt``, or all rows of a table without it.

    Returns the candle copy as read back from the target.
    """
    target = target or new_run_dir(spark, "replica")
    for name in tables:
        src = read_table(spark, root, name)
        copy = src.orderBy(F.col("log_dt").desc()).limit(n) if "log_dt" in src.columns else src
        write_replace(copy, f"{target}/{name}")
    return spark.read.schema(read_table(spark, root, "candles").schema).parquet(f"{target}/candles")


def market_mean_profile(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1d") -> DataFrame:
    """Per market mean of every numeric candle column and of price_range."""
    return an.mean_profile(stored_candles(spark, root, venue, grain))


def market_median_profile(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1d") -> DataFrame:
    """Per market exact median of every numeric candle column and of price_range."""
    return an.median_profile(stored_candles(spark, root, venue, grain))


def approx_median_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians per venue, grain and market from a quantile sketch."""
    return an.approx_median_profile(stored_candles(spark, root))


def rebase_series(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1d") -> DataFrame:
    """Candles numbered 1..n per market with closes rebased to the first."""
    return an.rebase(stored_candles(spark, root, venue, grain)).select("market", "log_dt", "t", "y")


def quadratic_trend(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1d") -> DataFrame:
    """Least-squares quadratic of each market's rebased closes."""
    return an.quadratic_fit(an.rebase(stored_candles(spark, root, venue, grain)))


def trend_curve(spark: SparkSession, root: str, venue: str = "perp_a", grain: str = "1d") -> DataFrame:
    """Fitted quadratic trend and residual beside each rebased close."""
    points = an.rebase(stored_candles(spark, root, venue, grain)).select("market", "log_dt", "t", "y")
    fits = an.quadratic_fit(points)
    return (an.fitted_values(points, fits.drop("n"))
            .withColumn("residual", F.col("y") - F.col("fitted"))
            .select("market", "log_dt", "t", "y", "fitted", "residual"))


def trend_fit_report(spark: SparkSession, root: str, last: int = 200) -> DataFrame:
    """Quadratic trend of each perpetual market's latest ``last`` daily closes."""
    daily = stored_candles(spark, root, "perp_a", "1d")
    newest = Window.partitionBy("market").orderBy(F.col("log_dt").desc())
    recent = daily.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= last).drop("_rn")
    points = an.rebase(recent).select("market", "log_dt", "t", "y")
    fits = an.quadratic_fit(points)
    return (points.join(fits, "market", "left")
            .withColumn("fitted", F.col("a") * F.col("t") * F.col("t") + F.col("b") * F.col("t") + F.col("c"))
            .select("market", "log_dt", "t", "y", "n", "a", "b", "c", "fitted"))


def price_pivot(spark: SparkSession, root: str, venue: str = "spot_a", grain: str = "1h") -> DataFrame:
    """Time by market matrix of opening prices (one column per market)."""
    c = stored_candles(spark, root, venue, grain)
    return c.groupBy("log_dt").pivot("market").agg(F.first("opening_price")).orderBy("log_dt")


def price_correlation(spark: SparkSession, root: str, venue: str = "spot_a", grain: str = "1h",
                      chunk_steps: int = 256) -> DataFrame:
    """Pearson correlation of opening prices for every market pair on shared times."""
    c = stored_candles(spark, root, venue, grain).select("market", "log_dt", F.col("opening_price").alias("x"))
    return an.pairwise_correlation(c, grain_step(grain) * chunk_steps)


# DuckDB statements of what some of these jobs return, over views named
# after the stored tables; the tests compare the jobs with them.
DEDUP_CANDLES_SQL = """
SELECT venue, grain, market, log_dt, opening_price, trade_price, high_price, low_price, volume, amount, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY venue, grain, market, log_dt ORDER BY fetched_at DESC) AS rn
      FROM candles) WHERE rn = 1"""

DISTINCT_MARKETS_SQL = """
SELECT venue, grain, count(DISTINCT market) AS markets, min(market) AS first_market, max(market) AS last_market
FROM candles GROUP BY venue, grain
"""

HIGH_WATER_MARKS_SQL = """
SELECT venue, grain, market, max(log_dt) AS max_log_dt,
       max(max(log_dt)) OVER (PARTITION BY venue, grain) AS venue_max_log_dt
FROM candles GROUP BY venue, grain, market
"""

DUPLICATE_AUDIT_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY venue, grain, market, log_dt, opening_price, trade_price,
                                     high_price, low_price, volume, amount, fetched_at) AS copies FROM candles)
SELECT venue, grain, market, log_dt, opening_price, trade_price, high_price, low_price, volume, amount,
       fetched_at, copies FROM c WHERE copies > 1
"""

CANDLE_METRICS_SQL = """
WITH d AS (""" + DEDUP_CANDLES_SQL + """)
SELECT venue, grain, market, log_dt,
       CASE WHEN low_price <> 0 THEN (high_price - low_price) / low_price END AS range,
       CASE WHEN opening_price <> 0 THEN (trade_price - opening_price) / opening_price END AS diff,
       CASE WHEN low_price <> 0 THEN abs(1 - high_price / low_price) END AS price_range
FROM d
"""

MARKET_MEAN_PROFILE_SQL = """
WITH d AS (""" + DEDUP_CANDLES_SQL + """)
SELECT market, avg(opening_price) AS opening_price, avg(trade_price) AS trade_price, avg(high_price) AS high_price,
       avg(low_price) AS low_price, avg(volume) AS volume, avg(amount) AS amount,
       avg(CASE WHEN low_price <> 0 THEN abs(1 - high_price / low_price) END) AS price_range
FROM d WHERE venue = 'perp_a' AND grain = '1d' GROUP BY market
"""

MARKET_MEDIAN_PROFILE_SQL = """
WITH d AS (""" + DEDUP_CANDLES_SQL + """)
SELECT market, median(opening_price) AS opening_price, median(trade_price) AS trade_price,
       median(high_price) AS high_price, median(low_price) AS low_price, median(volume) AS volume,
       median(amount) AS amount, median(CASE WHEN low_price <> 0 THEN abs(1 - high_price / low_price) END) AS price_range
FROM d WHERE venue = 'perp_a' AND grain = '1d' GROUP BY market
"""

_ROLLUP = """
SELECT venue, '{grain}' AS grain, market, to_timestamp(slot) AS log_dt,
       arg_min(opening_price, log_dt) AS opening_price, arg_max(trade_price, log_dt) AS trade_price,
       max(high_price) AS high_price, min(low_price) AS low_price, sum(volume) AS volume,
       CASE WHEN count(amount) = count(*) THEN sum(amount) END AS amount, count(*) AS parts
FROM (SELECT *, (floor((epoch(log_dt) - {offset}) / {seconds}) * {seconds} + {offset})::BIGINT AS slot
      FROM ({source}))
GROUP BY venue, market, slot
"""

RESAMPLE_CANDLES_SQL = " UNION ALL ".join(
    _ROLLUP.format(grain=g, seconds=sec, offset=0, source=DEDUP_CANDLES_SQL + " AND grain = '5m'")
    for g, sec in (("1h", 3600), ("4h", 14400), ("1d", 86400)))

KOREAN_DAY_CANDLES_SQL = _ROLLUP.format(grain="1d_kst", seconds=86400, offset=15 * 3600,
                                        source=DEDUP_CANDLES_SQL + " AND grain = '1h'")

REBASE_SERIES_SQL = """
SELECT market, log_dt, row_number() OVER w::INTEGER AS t,
       CASE WHEN first_value(trade_price) OVER w <> 0 THEN trade_price / first_value(trade_price) OVER w END AS y
FROM (""" + DEDUP_CANDLES_SQL + """) WHERE venue = 'perp_a' AND grain = '1d'
WINDOW w AS (PARTITION BY market ORDER BY log_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ALERT_DIGEST_SQL = """
WITH h AS (SELECT market, log_dt, (high_price - low_price) / low_price AS r,
                  CASE WHEN opening_price <> 0 THEN (trade_price - opening_price) / opening_price END AS d
           FROM (""" + DEDUP_CANDLES_SQL + """)
           WHERE venue = 'perp_a' AND grain = '1h' AND low_price <> 0
             AND abs((high_price - low_price) / low_price) >= 0.1)
SELECT log_dt, '- 지난 1시간동안 10%이상 변동 -' || chr(10) ||
       string_agg(market || ') ' || printf('%.1f', r * 100) || '%, ' || printf('%.1f', d * 100) || '%', chr(10)
                  ORDER BY market) AS text,
       count(*) AS hits
FROM h GROUP BY log_dt
"""

_DEDUP_SERIES = "(" + DEDUP_CANDLES_SQL + " AND venue = '{venue}' AND grain = '{grain}')"

CANDLES_AT_TIME_SQL = ("SELECT * FROM " + _DEDUP_SERIES.format(venue="perp_a", grain="1h")
                       + " WHERE log_dt = (SELECT max(log_dt) FROM candles WHERE venue = 'perp_a' AND grain = '1h')")

CANDLES_IN_RANGE_SQL = "SELECT * FROM " + _DEDUP_SERIES.format(venue="spot_a", grain="1h")

WATCHLIST_CANDLES_SQL = ("SELECT * FROM (" + DEDUP_CANDLES_SQL + " AND market IN ("
                         + ", ".join(f"'{m}'" for m in DEFAULT_WATCHLIST) + "))")

VOLATILITY_SCREEN_SQL = """
SELECT market, log_dt, (high_price - low_price) / low_price AS range,
       CASE WHEN opening_price <> 0 THEN (trade_price - opening_price) / opening_price END AS diff
FROM """ + _DEDUP_SERIES.format(venue="perp_a", grain="1h") + """
WHERE log_dt = (SELECT max(log_dt) FROM candles WHERE venue = 'perp_a' AND grain = '1h')
  AND low_price <> 0 AND abs((high_price - low_price) / low_price) >= 0.1
"""

# Normal equations of y = a t^2 + b t + c solved by Cramer's rule.
_FIT = """
SELECT market, count(*)::INTEGER AS n, count(*) FILTER (WHERE y IS NULL) AS nulls,
       sum(t::DOUBLE) AS s1, sum(t::DOUBLE ^ 2) AS s2, sum(t::DOUBLE ^ 3) AS s3, sum(t::DOUBLE ^ 4) AS s4,
       sum(y) AS y0, sum(y * t) AS y1, sum(y * t::DOUBLE ^ 2) AS y2
FROM ({points}) GROUP BY market
"""

_SOLVE = """
SELECT market, n,
       CASE WHEN n >= 3 AND nulls = 0 THEN
         (y2 * (s2 * n - s1 * s1) - s3 * (y1 * n - s1 * y0) + s2 * (y1 * s1 - s2 * y0)) / det END AS a,
       CASE WHEN n >= 3 AND nulls = 0 THEN
         (s4 * (y1 * n - s1 * y0) - y2 * (s3 * n - s1 * s2) + s2 * (s3 * y0 - y1 * s2)) / det END AS b,
       CASE WHEN n >= 3 AND nulls = 0 THEN
         (s4 * (s2 * y0 - y1 * s1) - s3 * (s3 * y0 - y1 * s2) + y2 * (s3 * s1 - s2 * s2)) / det END AS c
FROM (SELECT *, s4 * (s2 * n - s1 * s1) - s3 * (s3 * n - s1 * s2) + s2 * (s3 * s1 - s2 * s2) AS det
      FROM ({fit}))
"""

QUADRATIC_TREND_SQL = _SOLVE.format(fit=_FIT.format(points=REBASE_SERIES_SQL))

TREND_CURVE_SQL = """
SELECT p.market, p.log_dt, p.t, p.y, f.a * p.t * p.t + f.b * p.t + f.c AS fitted,
       p.y - (f.a * p.t * p.t + f.b * p.t + f.c) AS residual
FROM (""" + REBASE_SERIES_SQL + """) p JOIN (""" + QUADRATIC_TREND_SQL + """) f USING (market)
"""

_RECENT_POINTS = """
SELECT market, log_dt, row_number() OVER w::INTEGER AS t,
       CASE WHEN first_value(trade_price) OVER w <> 0 THEN trade_price / first_value(trade_price) OVER w END AS y
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market ORDER BY log_dt DESC) AS k
                     FROM """ + _DEDUP_SERIES.format(venue="perp_a", grain="1d") + """) WHERE k <= 200)
WINDOW w AS (PARTITION BY market ORDER BY log_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TREND_FIT_REPORT_SQL = """
SELECT p.market, p.log_dt, p.t, p.y, f.n, f.a, f.b, f.c, f.a * p.t * p.t + f.b * p.t + f.c AS fitted
FROM (""" + _RECENT_POINTS + """) p JOIN (""" + _SOLVE.format(fit=_FIT.format(points=_RECENT_POINTS)) + """) f
USING (market)
"""

PRICE_CORRELATION_SQL = """
WITH d AS """ + _DEDUP_SERIES.format(venue="spot_a", grain="1h") + """,
p AS (SELECT a.market AS market_a, b.market AS market_b, a.opening_price AS x, b.opening_price AS y
      FROM d a JOIN d b ON a.log_dt = b.log_dt AND a.market < b.market)
SELECT market_a, market_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS corr
FROM p GROUP BY market_a, market_b
"""
