"""10-second snapshot jobs: collection, dense grids, foreign prices,
premiums, momentum, rolling volume statistics, movers and price loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_json
from marketlake.functions.numbers import exact_mean, number, ratio
from marketlake.functions.timecols import poll_bucket
from marketlake.operators import alerts as al
from marketlake.operators import analytics as an
from marketlake.operators import snapshots as sn
from marketlake.plans.common import scalar, stored_candles
from marketlake.schemas import SNAPSHOT_COLUMNS, SPOT_TICKER_BODY
from marketlake.session import new_run_dir
from marketlake.sinks import insert_ignore, insert_ignore_table, upsert, upsert_columns, write_replace
from marketlake.sources import decoders as dec
from marketlake.sources import responses as rsp
from marketlake.sources import trades as tr
from marketlake.sources.tables import read_table


def _responses(spark, root):
    return read_table(spark, root, "api_responses")


def listed_markets(spark: SparkSession, root: str, venue: str = "spot_a", active_only: bool = True,
                   prefix: str = "KRW-") -> DataFrame:
    """KRW-quoted listings of a venue (optionally only those not delisted)."""
    lst = read_table(spark, root, "listings").where((F.col("venue") == venue) & F.col("market").startswith(prefix))
    if active_only:
        lst = lst.where(F.col("delisted_at").isNull())
    return lst.dropDuplicates(["market"]).select("market", "gecko_id")


def usable_polls(responses: DataFrame, venue: str, endpoint: str) -> DataFrame:
    """Polls with status 200 and a parsable body, labelled with their bucket."""
    src = responses.where((F.col("venue") == venue) & (F.col("endpoint") == endpoint))
    src = src.where((F.col("status") == 200) & is_json(F.col("body"))).dropDuplicates(["response_id"])
    return src.withColumn("log_dt", poll_bucket("fetched_at"))


def poll_prices(polls: DataFrame) -> DataFrame:
    """Price per market in each poll body; a repeated market's later element wins."""
    el = polls.select(F.col("response_id").alias("poll_id"),
                      F.posexplode(F.from_json("body", SPOT_TICKER_BODY)).alias("pos", "e"))
    el = el.select("poll_id", "pos", F.col("e.market").alias("market"),
                   number("e.trade_price").alias("price")).where(F.col("market").isNotNull())
    return el.groupBy("poll_id", "market").agg(F.max_by("price", "pos").alias("price"))


def with_foreign_price(rows: DataFrame, buckets: DataFrame, responses: DataFrame, last) -> DataFrame:
    """Adds price_foreign to rows of (log_dt, gecko_id): that of the last usable
    foreign poll at or before the bucket. buckets holds each log_dt of the rows
    once; last is the newest of them."""
    polls = usable_polls(responses, "spot_a", "simple/price").where(F.col("log_dt") <= F.lit(last).cast("timestamp"))
    asof = sn.asof_latest(buckets, ["log_dt"], "log_dt", polls, "log_dt", ["fetched_at", "response_id"], "response_id")
    prices = dec.foreign_prices(dec.foreign_price_polls(responses)).select(
        F.col("response_id").alias("fp_id"), F.col("coin_id").alias("gecko_id"), F.col("price_krw").alias("price_foreign"))
    return (rows.join(asof.select("log_dt", F.col("asof_value").alias("fp_id")), "log_dt", "left")
            .join(prices, ["fp_id", "gecko_id"], "left"))


def assemble_snapshots(markets: DataFrame, volumes: DataFrame, responses: DataFrame, lo=None, hi=None):
    """Snapshot rows of every listed market in every polled bucket.

    ``volumes`` holds (market, log_dt, volume) per 10-second bucket;
    ``responses`` the landed spot_a ticker and foreign price polls. Only
    buckets with lo < log_dt <= hi are built when bounds are given (the
    streaming form emits closed ranges). Returns None without polls.
    """
    polls = usable_polls(responses, "spot_a", "ticker")
    if lo is not None:
        polls = polls.where(F.col("log_dt") > F.lit(lo).cast("timestamp"))
    if hi is not None:
        polls = polls.where(F.col("log_dt") <= F.lit(hi).cast("timestamp"))
    chosen = sn.latest_poll_per_bucket(polls)
    chosen = chosen.select("log_dt", F.col("response_id").alias("poll_id"), "fetched_at", "body")
    last = scalar(polls, F.max("log_dt"))
    if last is None:
        return None
    grid = chosen.select("log_dt", "poll_id").crossJoin(markets)
    prices = poll_prices(chosen.withColumnRenamed("poll_id", "response_id"))
    rows = (grid.join(volumes.select("market", "log_dt", "volume"), ["market", "log_dt"], "left")
            .join(prices, ["poll_id", "market"], "left"))
    rows = with_foreign_price(rows, chosen.select("log_dt"), responses, last)
    return sn.with_amount(rows).select(F.lit("spot_a").alias("venue"), "log_dt", "market", "price", "volume",
                                       "amount", "price_foreign")


def _snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    vols = sn.bucket_volume(tr.decode_trades(read_table(spark, root, "trade_frames")))
    return assemble_snapshots(listed_markets(spark, root), vols, _responses(spark, root))


def snapshot_collection(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """10-second spot_a snapshots of every listed KRW market in every polled
    bucket, written to the snapshot table partitioned by date (a rerun
    overwrites the same keys)."""
    rows = _snapshot_rows(spark, root)
    path = target or f"{new_run_dir(spark, 'snapshots')}/market_snapshots"
    if rows is None:
        return read_table(spark, root, "market_snapshots").limit(0)
    responses = _responses(spark, root)
    bad = rsp.load_quarantine(responses.where((F.col("venue") == "spot_a")
                                         & F.col("endpoint").isin("ticker", "simple/price")))
    insert_ignore(spark, f"{path}_quarantine", bad, ["response_id"])
    upsert(spark, path, rows.withColumn("date", F.to_date("log_dt")), ["venue", "market", "log_dt"], ["date"])
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def market_snapshot(spark: SparkSession, root: str, start=None, end=None, zero_fill: bool = False) -> DataFrame:
    """Dense grid: every listed KRW market in every 10-second bucket of a range."""
    responses = _responses(spark, root)
    markets = listed_markets(spark, root)
    vols = sn.bucket_volume(tr.decode_trades(read_table(spark, root, "trade_frames")))
    if start is None:
        start = scalar(vols, F.min("log_dt"))
    if end is None:
        end = scalar(vols, F.max("log_dt"))
    chosen = sn.latest_poll_per_bucket(usable_polls(responses, "spot_a", "ticker"))
    prices = poll_prices(chosen).join(chosen.select(F.col("response_id").alias("poll_id"), "log_dt"), "poll_id")
    if start is None or end is None:
        grid = sn.time_grid(markets.limit(0), "1970-01-01", "1970-01-01")
    else:
        grid = sn.time_grid(markets, start, end)
    rows = (grid.join(vols.select("market", "log_dt", "volume"), ["market", "log_dt"], "left")
            .join(prices.select("log_dt", "market", "price"), ["log_dt", "market"], "left"))
    rows = sn.with_amount(rows)
    if zero_fill:
        rows = sn.zero_fill(rows)
    return rows.select("log_dt", "market", "price", "volume", "amount")


def foreign_price_lookup(spark: SparkSession, root: str, response_id=None) -> DataFrame:
    """Each listed KRW market's foreign KRW price through its coin id."""
    polls = dec.foreign_price_polls(_responses(spark, root))
    if response_id is None:
        response_id = scalar(polls.where("good"), F.max_by("response_id", F.struct("fetched_at", "response_id")))
    prices = dec.foreign_prices(polls.where(F.col("response_id") == F.lit(response_id)))
    markets = listed_markets(spark, root, active_only=False)
    return (markets.join(prices.select(F.col("coin_id").alias("gecko_id"), "price_krw"), "gecko_id", "left")
            .select("market", "gecko_id", F.col("price_krw").alias("price_foreign")))


def foreign_price_asof(spark: SparkSession, root: str) -> DataFrame:
    """Per poll and listed market: the KRW price of the latest good poll at or
    before it (a failed poll reuses the last good response whole)."""
    polls = dec.foreign_price_polls(_responses(spark, root))
    good = polls.where("good").select("response_id", "fetched_at", F.col("response_id").alias("good_id"))
    asof = sn.asof_latest(polls.select("response_id", "fetched_at"), ["response_id"], "fetched_at",
                          good, "fetched_at", ["response_id"], "good_id")
    markets = listed_markets(spark, root, active_only=False).where(F.col("gecko_id").isNotNull())
    lo, hi = scalar(polls, F.min("log_dt")), scalar(polls, F.max("log_dt"))
    if lo is None:
        return spark.createDataFrame([], "response_id bigint, log_dt timestamp, market string, price_foreign double")
    grid = sn.time_grid(markets, lo, hi).join(polls.select("response_id", "log_dt"), "log_dt")
    prices = dec.foreign_prices(polls).select(F.col("response_id").alias("good_id"),
                                              F.col("coin_id").alias("gecko_id"), "price_krw")
    return (grid.join(asof.select("response_id", F.col("asof_value").alias("good_id")), "response_id", "left")
            .join(prices, ["good_id", "gecko_id"], "left")
            .select("response_id", "log_dt", "market", F.col("price_krw").alias("price_foreign")))


def _snapshots(spark: SparkSession, root: str, venue: str | None = None) -> DataFrame:
    s = read_table(spark, root, "market_snapshots")
    if venue is not None:
        s = s.where(F.col("venue") == venue)
    return s.dropDuplicates(["venue", "market", "log_dt"])


def domestic_premium(spark: SparkSession, root: str) -> DataFrame:
    """Premium of the domestic price over the foreign KRW price per snapshot."""
    return sn.premium(_snapshots(spark, root)).select("venue", "market", "log_dt", "premium")


def latest_snapshot(spark: SparkSession, root: str, venue: str = "spot_b") -> DataFrame:
    """The newest snapshot row per market."""
    return sn.latest_row(_snapshots(spark, root, venue), ["venue", "market"]).select(*SNAPSHOT_COLUMNS)


def _momentum(spark: SparkSession, root: str, venue: str) -> DataFrame:
    priced = _snapshots(spark, root, venue).where(F.col("price").isNotNull())
    start = scalar(priced, F.min("log_dt"))
    if start is None:
        return priced.select("market", F.lit(None).cast("double").alias("baseline_price"),
                             F.lit(None).cast("double").alias("latest_price")).limit(0)
    base_t = F.lit(start).cast("timestamp") + F.expr("INTERVAL 10 SECONDS")
    baseline = priced.where(F.col("log_dt") == base_t).select("market", F.col("price").alias("baseline_price"))
    latest = priced.groupBy("market").agg(F.max_by("price", "log_dt").alias("latest_price"))
    return baseline.join(latest, "market")


def price_momentum(spark: SparkSession, root: str, venue: str = "spot_b") -> DataFrame:
    """Latest price over the price ten seconds after the earliest snapshot."""
    m = _momentum(spark, root, venue)
    return m.withColumn("price_ratio", ratio("latest_price", "baseline_price"))


def _daily_ma200(spark: SparkSession, root: str, venue: str) -> DataFrame:
    daily = stored_candles(spark, root, venue, "1d")
    w = Window.partitionBy("market")
    recent = (daily.withColumn("_l", F.max("log_dt").over(w))
              .where(F.unix_seconds("_l") - F.unix_seconds("log_dt") < 200 * 86400))
    return recent.groupBy("market").agg(exact_mean("trade_price").alias("ma_200"))


def price_vs_ma(spark: SparkSession, root: str, venue: str = "spot_b") -> DataFrame:
    """Latest snapshot price over the newest daily 200-day average."""
    priced = _snapshots(spark, root, venue).where(F.col("price").isNotNull())
    latest = priced.groupBy("market").agg(F.max_by("price", "log_dt").alias("price"))
    return (latest.join(_daily_ma200(spark, root, venue), "market", "left")
            .withColumn("diff_200", ratio("price", "ma_200")))


def momentum_report(spark: SparkSession, root: str, venue: str = "spot_b") -> DataFrame:
    """Momentum against the window start and against the daily 200-day average."""
    m = _momentum(spark, root, venue).join(_daily_ma200(spark, root, venue), "market", "left")
    return m.select("market", "baseline_price", "latest_price",
                    ratio("latest_price", "baseline_price").alias("price_ratio"), "ma_200",
                    ratio("latest_price", "ma_200").alias("diff_200"))


def rolling_volume_stats(spark: SparkSession, root: str, venue: str = "spot_a") -> DataFrame:
    """12-row rolling mean and sample deviation of snapshot volume per market."""
    s = _snapshots(spark, root, venue)
    return an.rolling_stats(s, ["market"], "log_dt", "volume", 12).select(
        "market", "log_dt", "volume", "mean_12", "std_12")


def _in_range(df: DataFrame, lo, hi) -> DataFrame:
    if lo is not None:
        df = df.where(F.col("log_dt") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        df = df.where(F.col("log_dt") <= F.lit(hi).cast("timestamp"))
    return df


def volume_surge(spark: SparkSession, root: str, venue: str = "spot_a", lo=None, hi=None) -> DataFrame:
    """Newest volume over the mean of the other volumes per market in a range."""
    s = _in_range(_snapshots(spark, root, venue), lo, hi)
    return an.surge(s, ["market"], "log_dt", "volume").select(
        "market", "last_log_dt", F.col("surge_ratio").alias("surge"))


def volume_surge_report(spark: SparkSession, root: str, venue: str = "spot_a", lo=None, hi=None) -> DataFrame:
    """Surge ratio plus the 12-row rolling mean and deviation at the newest row."""
    s = _in_range(_snapshots(spark, root, venue), lo, hi)
    surge = an.surge(s, ["market"], "log_dt", "volume")
    roll = an.rolling_stats_latest(s, ["market"], "log_dt", "volume", 12)
    return (surge.join(roll.select("market", F.col("mean_12").alias("rolling_mean_12"),
                                   F.col("std_12").alias("rolling_std_12")), "market", "left")
            .select("market", "last_log_dt", "last_volume", "surge_ratio", "rolling_mean_12", "rolling_std_12"))


def price_movers(spark: SparkSession, root: str, venue: str = "spot_a", t=None, threshold: float = 0.05) -> DataFrame:
    """Markets whose price moved at least 5% against five minutes before ``t``."""
    s = _snapshots(spark, root, venue)
    if t is None:
        t = scalar(s, F.max("log_dt"))
    if t is None:
        return spark.createDataFrame([], "market string, now_price double, last_price double, diff double")
    tt = F.lit(t).cast("timestamp")
    window = s.where((F.col("log_dt") == tt) | (F.col("log_dt") == tt - F.expr("INTERVAL 300 SECONDS")))
    moves = al.price_moves(window).where(F.col("log_dt") == tt)
    return al.movers(moves, threshold).select("market", "now_price", "last_price", "diff")


def movers_alert(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Per snapshot time, a digest of markets that moved 5% within five minutes,
    stored in the alert outbox keyed by rule and time."""
    hits = al.movers(al.price_moves(_snapshots(spark, root, "spot_a")))
    digest = al.movers_digest(hits)
    insert_ignore_table(spark, al.outbox_rows(digest, al.MOVERS_RULE), ["rule", "log_dt"],
                        target=outbox, name="alert_outbox")
    return digest.select("log_dt", "text", "movers")


def spot_price_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Price-only spot_b snapshots against the catalog current at each poll.

    Each bucket's latest usable poll picks the latest usable catalog fetched
    at or before it (or the stored listings before any catalog), so new
    listings appear as soon as a catalog lists them.
    """
    responses = _responses(spark, root)
    polls = responses.where((F.col("venue") == "spot_b") & (F.col("endpoint") == "ticker")
                            & (F.col("status") == 200))
    polls = polls.where(F.json_array_length("body").isNotNull()).dropDuplicates(["response_id"])
    polls = polls.withColumn("log_dt", poll_bucket("fetched_at"))
    chosen = sn.latest_poll_per_bucket(polls)
    catalogs = dec.spot_catalog_responses(responses, ["spot_b"]).dropDuplicates(["response_id"])
    asof = sn.asof_latest(chosen.select("response_id", "fetched_at"), ["response_id"], "fetched_at",
                          catalogs.select("response_id", "fetched_at", F.col("response_id").alias("cat_id")),
                          "fetched_at", ["response_id"], "cat_id")
    entries = dec.spot_catalog_entries(catalogs).select("response_id", "market")
    entries = entries.select(F.col("response_id").alias("cat_id"), "market")
    fallback = listed_markets(spark, root, "spot_b").select(F.lit(-1).cast("bigint").alias("cat_id"), "market")
    versions = entries.unionByName(fallback)
    rows = (chosen.select("response_id", "log_dt")
            .join(asof.select("response_id", F.coalesce("asof_value", F.lit(-1).cast("bigint")).alias("cat_id")),
                  "response_id")
            .join(versions, "cat_id")
            .join(poll_prices(chosen).withColumnRenamed("poll_id", "response_id"), ["response_id", "market"], "left"))
    out = rows.select(F.lit("spot_b").alias("venue"), "log_dt", "market", "price")
    path = target or f"{new_run_dir(spark, 'snapshots')}/spot_prices"
    bad = rsp.load_quarantine(responses.where((F.col("venue") == "spot_b") & (F.col("endpoint") == "ticker")))
    insert_ignore(spark, f"{path}_quarantine", bad, ["response_id"])
    upsert(spark, path, out.withColumn("date", F.to_date("log_dt")), ["venue", "market", "log_dt"], ["date"])
    return spark.read.parquet(path).select("venue", "log_dt", "market", "price")


def futures_ticker_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Perpetual ticker polls as futures snapshots; a repeated key updates only price."""
    responses = _responses(spark, root)
    rows = dec.futures_snapshots(dec.futures_ticker_elements(responses, require="code"))
    path = target or f"{new_run_dir(spark, 'futures')}/futures_snapshots"
    bad = rsp.load_quarantine(responses.where((F.col("venue") == "perp_a") & (F.col("endpoint") == "tickers")))
    insert_ignore(spark, f"{path}_quarantine", bad, ["response_id"])
    upsert_columns(spark, path, rows.withColumn("date", F.to_date("log_dt")), ["venue", "market", "log_dt"],
                   ["price"], ["volume", "funding_rate"], ["date"])
    return spark.read.parquet(path).select("venue", "log_dt", "market", "price", "volume", "funding_rate")


def snapshot_price_upsert(spark: SparkSession, root: str, cut=None, target: str | None = None) -> DataFrame:
    """Merges later futures polls into stored snapshots: only price is updated
    on a clash; volume and funding rate keep the stored values."""
    el = dec.futures_ticker_elements(_responses(spark, root), require="code")
    if cut is None:
        lo, hi = scalar(el, F.min("fetched_at")), scalar(el, F.max("fetched_at"))
        if lo is None:
            return spark.createDataFrame([], "market string, log_dt timestamp, price double, volume double, "
                                             "funding_rate double")
        cut = lo + (hi - lo) / 2
    c = F.lit(cut).cast("timestamp")

    def side(df: DataFrame) -> DataFrame:
        w = Window.partitionBy("market", "log_dt").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
        return (df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select("market", "log_dt", "price", "volume", "funding_rate"))

    stored, incoming = side(el.where(F.col("fetched_at") < c)), side(el.where(F.col("fetched_at") >= c))
    path = target or f"{new_run_dir(spark, 'futures')}/futures_snapshots"
    write_replace(stored.withColumn("date", F.to_date("log_dt")), path, ["date"])
    upsert_columns(spark, path, incoming.withColumn("date", F.to_date("log_dt")), ["market", "log_dt"],
                   ["price"], ["volume", "funding_rate"], ["date"])
    return spark.read.parquet(path).select("market", "log_dt", "price", "volume", "funding_rate")


# DuckDB statements of what some of these jobs return.
DOMESTIC_PREMIUM_SQL = """
SELECT DISTINCT venue, market, log_dt,
       CASE WHEN price_foreign <> 0 THEN price / price_foreign - 1 END AS premium
FROM market_snapshots
"""

LATEST_SNAPSHOT_SQL = """
SELECT venue, market, log_dt, price, volume, amount, price_foreign
FROM (SELECT *, row_number() OVER (PARTITION BY venue, market ORDER BY log_dt DESC) AS rn
      FROM (SELECT DISTINCT * FROM market_snapshots WHERE venue = 'spot_b'))
WHERE rn = 1
"""

ROLLING_VOLUME_STATS_SQL = """
WITH s AS (SELECT DISTINCT * FROM market_snapshots WHERE venue = 'spot_a'),
w AS (SELECT market, log_dt, volume,
             count(*) OVER f AS n, count(volume) OVER f AS nv, avg(volume) OVER f AS m, stddev_samp(volume) OVER f AS sd
      FROM s WINDOW f AS (PARTITION BY market ORDER BY log_dt ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT market, log_dt, volume, CASE WHEN n = 12 AND nv = 12 THEN m END AS mean_12,
       CASE WHEN n = 12 AND nv = 12 THEN sd END AS std_12
FROM w
"""

_LABEL = "to_timestamp(floor(epoch(fetched_at) / 10) * 10 - 10)"
_TRADES = """
SELECT trade_id, any_value(market) AS market, any_value(tms) AS tms, any_value(volume) AS volume
FROM (SELECT json_extract(payload, '$.sid')::BIGINT AS trade_id, json_extract_string(payload, '$.cd') AS market,
             json_extract(payload, '$.tms')::BIGINT AS tms,
             TRY_CAST(json_extract_string(payload, '$.tp') AS DOUBLE) AS price,
             TRY_CAST(json_extract_string(payload, '$.tv') AS DOUBLE) AS volume
      FROM trade_frames
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_extract_string(payload, '$.ty') = 'trade' AND json_type(payload, '$.cd') = 'VARCHAR'
        AND json_type(payload, '$.tms') IN ('BIGINT', 'UBIGINT')
        AND json_type(payload, '$.sid') IN ('BIGINT', 'UBIGINT'))
WHERE price IS NOT NULL AND volume IS NOT NULL GROUP BY trade_id
"""

SNAPSHOT_COLLECTION_SQL = f"""
WITH markets AS (SELECT DISTINCT ON (market) market, gecko_id FROM listings
                 WHERE venue = 'spot_a' AND starts_with(market, 'KRW-') AND delisted_at IS NULL),
polls AS (SELECT *, {_LABEL} AS b FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
          WHERE venue = 'spot_a' AND endpoint = 'ticker' AND status = 200 AND json_valid(body)),
chosen AS (SELECT b, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS poll_id
           FROM polls GROUP BY b),
prices AS (SELECT response_id AS poll_id, json_extract_string(e, '$.market') AS market,
                  arg_max(TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE), pos) AS price
           FROM (SELECT response_id, unnest(json_extract(body, '$[*]')) AS e,
                        generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
                 FROM polls WHERE json_type(body) = 'ARRAY' AND response_id IN (SELECT poll_id FROM chosen))
           WHERE json_extract_string(e, '$.market') IS NOT NULL GROUP BY ALL),
vols AS (SELECT market, epoch_ms((tms // 10000) * 10000) AS b, sum(volume) AS volume FROM ({_TRADES}) GROUP BY ALL),
fp AS (SELECT *, {_LABEL} AS b FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
       WHERE venue = 'spot_a' AND endpoint = 'simple/price' AND status = 200 AND json_valid(body)),
fp_last AS (SELECT b, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS fp_id
            FROM fp GROUP BY b),
inforce AS (SELECT c.b, f.fp_id FROM chosen c ASOF LEFT JOIN fp_last f ON c.b >= f.b),
fprice AS (SELECT response_id AS fp_id, k AS gecko_id,
                  TRY_CAST(json_extract_string(body, '$."' || k || '".krw') AS DOUBLE) AS price_krw
           FROM (SELECT response_id, body, unnest(json_keys(body)) AS k FROM fp WHERE json_type(body) = 'OBJECT'))
SELECT 'spot_a' AS venue, c.b AS log_dt, m.market, p.price, v.volume, v.volume * p.price AS amount,
       fx.price_krw AS price_foreign
FROM chosen c CROSS JOIN markets m
LEFT JOIN prices p ON p.poll_id = c.poll_id AND p.market = m.market
LEFT JOIN vols v ON v.market = m.market AND v.b = c.b
LEFT JOIN inforce a ON a.b = c.b
LEFT JOIN fprice fx ON fx.fp_id = a.fp_id AND fx.gecko_id = m.gecko_id
"""

FOREIGN_PRICE_LOOKUP_SQL = """
WITH fp AS (SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
            WHERE venue = 'spot_a' AND endpoint = 'simple/price' AND status = 200 AND json_valid(body)
              AND json_type(body) = 'OBJECT'
              AND len(list_filter(json_extract(body, '$.*'), lambda v: json_type(v) <> 'OBJECT')) = 0),
latest AS (SELECT arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS id FROM fp),
px AS (SELECT k AS gecko_id, TRY_CAST(json_extract_string(body, '$."' || k || '".krw') AS DOUBLE) AS price
       FROM (SELECT body, unnest(json_keys(body)) AS k FROM fp WHERE response_id = (SELECT id FROM latest)))
SELECT m.market, m.gecko_id, px.price AS price_foreign
FROM (SELECT DISTINCT ON (market) market, gecko_id FROM listings
      WHERE venue = 'spot_a' AND starts_with(market, 'KRW-')) m
LEFT JOIN px ON px.gecko_id = m.gecko_id
"""

FOREIGN_PRICE_ASOF_SQL = f"""
WITH polls AS (SELECT *, {_LABEL} AS log_dt,
                      CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                           THEN len(list_filter(json_extract(body, '$.*'), lambda v: json_type(v) <> 'OBJECT')) = 0
                           ELSE false END AS good
               FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
               WHERE venue = 'spot_a' AND endpoint = 'simple/price'),
good AS (SELECT response_id AS good_id, fetched_at, body FROM polls WHERE good),
inforce AS (SELECT p.response_id, p.log_dt, g.good_id FROM polls p
         ASOF LEFT JOIN good g ON p.fetched_at >= g.fetched_at),
px AS (SELECT good_id, k AS gecko_id,
              TRY_CAST(json_extract_string(body, '$."' || k || '".krw') AS DOUBLE) AS price
       FROM (SELECT good_id, body, unnest(json_keys(body)) AS k FROM good))
SELECT a.response_id, a.log_dt, m.market, px.price AS price_foreign
FROM inforce a CROSS JOIN (SELECT DISTINCT ON (market) market, gecko_id FROM listings
                        WHERE venue = 'spot_a' AND starts_with(market, 'KRW-') AND gecko_id IS NOT NULL) m
LEFT JOIN px ON px.good_id = a.good_id AND px.gecko_id = m.gecko_id
"""

_PERP_ELEMENTS = f"""
SELECT response_id, fetched_at, {_LABEL} AS log_dt, json_extract_string(e, '$.symbol') AS market,
       TRY_CAST(replace(json_extract_string(e, '$.markPrice'), ',', '') AS DOUBLE) AS price,
       TRY_CAST(replace(json_extract_string(e, '$.quoteVolume'), ',', '') AS DOUBLE) AS volume,
       TRY_CAST(replace(json_extract_string(e, '$.fundingRate'), ',', '') AS DOUBLE) AS funding_rate, pos
FROM (SELECT response_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e,
             generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
      FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
      WHERE venue = 'perp_a' AND endpoint = 'tickers' AND status = 200 AND json_valid(body)
        AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.code') = '00000'
        AND json_type(body, '$.data') = 'ARRAY')
"""

_PERP_ROWS = f"""
SELECT response_id, fetched_at, log_dt, market, arg_max(price, pos) AS price, arg_max(volume, pos) AS volume,
       arg_max(funding_rate, pos) AS funding_rate
FROM ({_PERP_ELEMENTS}) WHERE market IS NOT NULL GROUP BY response_id, fetched_at, log_dt, market
"""

FUTURES_TICKER_LOAD_SQL = f"""
SELECT 'perp_a' AS venue, log_dt, market,
       arg_max(price, struct_pack(f := fetched_at, r := response_id)) AS price,
       arg_min(volume, struct_pack(f := fetched_at, r := response_id)) AS volume,
       arg_min(funding_rate, struct_pack(f := fetched_at, r := response_id)) AS funding_rate
FROM ({_PERP_ROWS}) GROUP BY log_dt, market
"""

SNAPSHOT_PRICE_UPSERT_SQL = f"""
WITH r AS ({_PERP_ROWS}),
cut AS (SELECT min(fetched_at) + (max(fetched_at) - min(fetched_at)) / 2 AS c FROM r),
side AS (SELECT r.*, r.fetched_at < (SELECT c FROM cut) AS stored FROM r),
last AS (SELECT stored, market, log_dt,
                arg_max(price, struct_pack(f := fetched_at, r := response_id)) AS price,
                arg_max(volume, struct_pack(f := fetched_at, r := response_id)) AS volume,
                arg_max(funding_rate, struct_pack(f := fetched_at, r := response_id)) AS funding_rate
         FROM side GROUP BY ALL),
o AS (SELECT * FROM last WHERE stored), n AS (SELECT * FROM last WHERE NOT stored)
SELECT coalesce(n.market, o.market) AS market, coalesce(n.log_dt, o.log_dt) AS log_dt,
       CASE WHEN n.market IS NOT NULL THEN n.price ELSE o.price END AS price,
       CASE WHEN o.market IS NOT NULL THEN o.volume ELSE n.volume END AS volume,
       CASE WHEN o.market IS NOT NULL THEN o.funding_rate ELSE n.funding_rate END AS funding_rate
FROM o FULL OUTER JOIN n ON o.market = n.market AND o.log_dt = n.log_dt
"""

_SNAPS = "(SELECT DISTINCT * FROM market_snapshots WHERE venue = '{v}')"

PRICE_MOMENTUM_SQL = """
WITH s AS (SELECT * FROM """ + _SNAPS.format(v="spot_b") + """ WHERE price IS NOT NULL),
b AS (SELECT market, price AS baseline_price FROM s
      WHERE log_dt = (SELECT min(log_dt) FROM s) + INTERVAL 10 SECOND),
l AS (SELECT market, arg_max(price, log_dt) AS latest_price FROM s GROUP BY market)
SELECT b.market, baseline_price, latest_price,
       CASE WHEN baseline_price <> 0 THEN latest_price / baseline_price END AS price_ratio
FROM b JOIN l USING (market)
"""

_MA200 = """
SELECT market, (sum(trade_price::DECIMAL(38,18)))::DOUBLE / count(trade_price) AS ma_200
FROM (SELECT *, max(log_dt) OVER (PARTITION BY market) AS l
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue, grain, market, log_dt
                                                        ORDER BY fetched_at DESC) AS rn FROM candles)
            WHERE rn = 1 AND venue = 'spot_b' AND grain = '1d'))
WHERE epoch(l) - epoch(log_dt) < 200 * 86400 GROUP BY market
"""

PRICE_VS_MA_SQL = """
WITH s AS (SELECT * FROM """ + _SNAPS.format(v="spot_b") + """ WHERE price IS NOT NULL),
l AS (SELECT market, arg_max(price, log_dt) AS price FROM s GROUP BY market)
SELECT l.market, l.price, m.ma_200, CASE WHEN m.ma_200 <> 0 THEN l.price / m.ma_200 END AS diff_200
FROM l LEFT JOIN (""" + _MA200 + """) m USING (market)
"""

MOMENTUM_REPORT_SQL = """
SELECT p.market, baseline_price, latest_price, price_ratio, m.ma_200,
       CASE WHEN m.ma_200 <> 0 THEN latest_price / m.ma_200 END AS diff_200
FROM (""" + PRICE_MOMENTUM_SQL + """) p LEFT JOIN (""" + _MA200 + """) m USING (market)
"""

VOLUME_SURGE_SQL = """
WITH s AS """ + _SNAPS.format(v="spot_a") + """,
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY log_dt DESC) AS rn FROM s),
agg AS (SELECT market, max(log_dt) FILTER (WHERE rn = 1) AS last_log_dt,
               max(volume) FILTER (WHERE rn = 1) AS last_volume,
               avg(volume) FILTER (WHERE rn > 1) AS other_mean FROM r GROUP BY market)
SELECT market, last_log_dt, CASE WHEN other_mean <> 0 THEN last_volume / other_mean END AS surge FROM agg
"""

PRICE_MOVERS_SQL = """
WITH s AS (SELECT * FROM """ + _SNAPS.format(v="spot_a") + """ WHERE price IS NOT NULL),
t AS (SELECT max(log_dt) AS t FROM """ + _SNAPS.format(v="spot_a") + """)
SELECT a.market, a.price AS now_price, b.price AS last_price, (a.price - b.price) / b.price AS diff
FROM s a JOIN s b ON a.market = b.market AND b.log_dt = a.log_dt - INTERVAL 300 SECOND
WHERE a.log_dt = (SELECT t FROM t) AND b.price <> 0 AND abs((a.price - b.price) / b.price) >= 0.05
"""

MARKET_SNAPSHOT_SQL = f"""
WITH markets AS (SELECT DISTINCT ON (market) market FROM listings
                 WHERE venue = 'spot_a' AND starts_with(market, 'KRW-') AND delisted_at IS NULL),
vols AS (SELECT market, epoch_ms((tms // 10000) * 10000) AS b, sum(volume) AS volume FROM ({_TRADES}) GROUP BY ALL),
grid AS (SELECT b FROM (SELECT unnest(generate_series(min(b), max(b), INTERVAL 10 SECOND)) AS b FROM vols)),
polls AS (SELECT *, {_LABEL} AS b FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
          WHERE venue = 'spot_a' AND endpoint = 'ticker' AND status = 200 AND json_valid(body)),
chosen AS (SELECT b, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS poll_id
           FROM polls GROUP BY b),
prices AS (SELECT response_id AS poll_id, json_extract_string(e, '$.market') AS market,
                  arg_max(TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE), pos) AS price
           FROM (SELECT response_id, unnest(json_extract(body, '$[*]')) AS e,
                        generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
                 FROM polls WHERE json_type(body) = 'ARRAY' AND response_id IN (SELECT poll_id FROM chosen))
           WHERE json_extract_string(e, '$.market') IS NOT NULL GROUP BY ALL)
SELECT g.b AS log_dt, m.market, p.price, v.volume, v.volume * p.price AS amount
FROM grid g CROSS JOIN markets m
LEFT JOIN chosen c ON c.b = g.b
LEFT JOIN prices p ON p.poll_id = c.poll_id AND p.market = m.market
LEFT JOIN vols v ON v.market = m.market AND v.b = g.b
"""

SPOT_PRICE_LOAD_SQL = f"""
WITH polls AS (SELECT *, {_LABEL} AS b FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
               WHERE venue = 'spot_b' AND endpoint = 'ticker' AND status = 200 AND json_valid(body)
                 AND json_type(body) = 'ARRAY'),
chosen AS (SELECT b, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS poll_id,
                  max(fetched_at) AS t FROM polls GROUP BY b),
cats AS (SELECT response_id AS cat_id, fetched_at FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
         WHERE venue = 'spot_b' AND endpoint = 'market/all' AND status = 200 AND json_valid(body)
           AND json_type(body) = 'ARRAY'),
inforce AS (SELECT c.b, c.poll_id, coalesce(k.cat_id, -1) AS cat_id FROM chosen c
            ASOF LEFT JOIN cats k ON c.t >= k.fetched_at),
entries AS (SELECT DISTINCT response_id AS cat_id, json_extract_string(e, '$.market') AS market
            FROM (SELECT response_id, unnest(json_extract(body, '$[*]')) AS e FROM api_responses
                  WHERE response_id IN (SELECT cat_id FROM cats))
            WHERE starts_with(json_extract_string(e, '$.market'), 'KRW-')
            UNION ALL
            SELECT DISTINCT -1 AS cat_id, market FROM listings
            WHERE venue = 'spot_b' AND starts_with(market, 'KRW-') AND delisted_at IS NULL),
prices AS (SELECT response_id AS poll_id, json_extract_string(e, '$.market') AS market,
                  arg_max(TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE), pos) AS price
           FROM (SELECT response_id, unnest(json_extract(body, '$[*]')) AS e,
                        generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
                 FROM polls WHERE response_id IN (SELECT poll_id FROM chosen))
           WHERE json_extract_string(e, '$.market') IS NOT NULL GROUP BY ALL)
SELECT 'spot_b' AS venue, i.b AS log_dt, en.market, p.price
FROM inforce i JOIN entries en ON en.cat_id = i.cat_id
LEFT JOIN prices p ON p.poll_id = i.poll_id AND p.market = en.market
"""

MOVERS_ALERT_SQL = """
WITH s AS (SELECT * FROM """ + _SNAPS.format(v="spot_a") + """ WHERE price IS NOT NULL),
m AS (SELECT a.log_dt, a.market, (a.price - b.price) / b.price AS diff
      FROM s a JOIN s b ON a.market = b.market AND b.log_dt = a.log_dt - INTERVAL 300 SECOND
      WHERE b.price <> 0 AND abs((a.price - b.price) / b.price) >= 0.05)
SELECT log_dt, string_agg(market || ': 5분전 대비 ' || printf('%.1f', diff * 100) || '%', chr(10) ORDER BY market)
         AS text, count(*) AS movers
FROM m GROUP BY log_dt
"""

VOLUME_SURGE_REPORT_SQL = """
WITH s AS """ + _SNAPS.format(v="spot_a") + """,
r AS (SELECT *, row_number() OVER (PARTITION BY market ORDER BY log_dt DESC) AS rn FROM s),
agg AS (SELECT market, max(log_dt) FILTER (WHERE rn = 1) AS last_log_dt,
               max(volume) FILTER (WHERE rn = 1) AS last_volume,
               avg(volume) FILTER (WHERE rn > 1) AS other_mean,
               count(*) FILTER (WHERE rn <= 12) AS n12, count(volume) FILTER (WHERE rn <= 12) AS v12,
               avg(volume) FILTER (WHERE rn <= 12) AS m12, stddev_samp(volume) FILTER (WHERE rn <= 12) AS s12
        FROM r GROUP BY market)
SELECT market, last_log_dt, last_volume, CASE WHEN other_mean <> 0 THEN last_volume / other_mean END AS surge_ratio,
       CASE WHEN n12 = 12 AND v12 = 12 THEN m12 END AS rolling_mean_12,
       CASE WHEN n12 = 12 AND v12 = 12 THEN s12 END AS rolling_std_12
FROM agg
"""
