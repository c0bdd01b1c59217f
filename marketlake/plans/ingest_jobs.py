"""Ingest jobs: landed trade frames and REST responses to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import floor_time
from marketlake.operators import analytics as an
from marketlake.operators import candles as cd
from marketlake.operators import snapshots as sn
from marketlake.session import new_run_dir
from marketlake.sinks import write_replace
from marketlake.sources import decoders as dec
from marketlake.sources import responses as rsp
from marketlake.sources import trades as tr
from marketlake.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def krw_markets(spark: SparkSession, root: str, prefix: str = "KRW-") -> DataFrame:
    """Listed markets quoted in Korean won, names as stored."""
    lst = read_table(spark, root, "listings").where(F.col("market").startswith(prefix))
    return (lst.dropDuplicates(["venue", "market"])
            .select("venue", "market", "symbol", "korean_name", "english_name",
                    F.col("delisted_at").isNotNull().alias("delisted")))


def ingest_trades(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed trades, one per trade id, written partitioned by trade date;
    invalid frames go to a quarantine table with the reason."""
    frames = read_table(spark, root, "trade_frames")
    target = target or new_run_dir(spark, "trades")
    trades = tr.decode_trades(frames).select(*tr.TRADE_COLUMNS).withColumn("date", F.to_date("ts"))
    write_replace(trades, f"{target}/trades", ["date"])
    write_replace(tr.trade_quarantine(frames), f"{target}/trade_quarantine")
    return spark.read.parquet(f"{target}/trades").select(*tr.TRADE_COLUMNS)


def bucket_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per market and half-open 10-second bucket."""
    trades = tr.decode_trades(read_table(spark, root, "trade_frames"))
    return sn.bucket_volume(trades).select("market", "log_dt", "volume")


def candles_from_trades(spark: SparkSession, root: str, grain: str = "5m") -> DataFrame:
    """OHLCV candles per market from decoded trades."""
    trades = tr.decode_trades(read_table(spark, root, "trade_frames"))
    return cd.from_trades(trades, grain)


def approx_active_markets(spark: SparkSession, root: str, lg_config_k: int = 12) -> DataFrame:
    """Per UTC hour: estimated distinct traded markets (HLL sketch) and exact trades.

    The sketch keeps memory per hour constant however many markets trade,
    and sketches of hours can be merged into days.
    """
    trades = tr.decode_trades(read_table(spark, root, "trade_frames"))
    return (trades.withColumn("log_dt", floor_time("ts", 3600))
            .groupBy("log_dt")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("market", lg_config_k))).cast("bigint")
                 .alias("active_markets"),
                 F.count(F.lit(1)).alias("trades")))


def response_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reason per response (NULL when usable); rejected rows are written to a
    quarantine table and usable ones passed on unchanged."""
    target = target or new_run_dir(spark, "responses")
    flagged = rsp.with_reason(rsp.distinct_responses(_responses(spark, root)))
    write_replace(flagged.where(F.col("reason").isNotNull())
                  .select("response_id", "venue", "endpoint", "status", "reason", "fetched_at", "body"),
                  f"{target}/quarantine")
    write_replace(flagged.where(F.col("reason").isNull()).drop("reason"), f"{target}/usable")
    return flagged.select("response_id", "venue", "endpoint", "status", "reason")


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, successful and failed responses per venue and endpoint."""
    return rsp.ingest_counts(_responses(spark, root))


def ingest_market_catalog(spark: SparkSession, root: str) -> DataFrame:
    """KRW markets of each spot venue's latest usable catalog."""
    return dec.latest_spot_catalog(_responses(spark, root))


def ingest_futures_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of the latest perpetual contract listing."""
    return dec.futures_catalog(_responses(spark, root)).select("market", "base_coin", "quote_coin")


def ingest_spot_tickers(spark: SparkSession, root: str) -> DataFrame:
    """One polled price per venue, market and 10-second bucket."""
    return dec.spot_tickers(_responses(spark, root))


def ingest_futures_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Mark price, quote volume and funding rate per successful poll and symbol."""
    el = dec.futures_ticker_elements(_responses(spark, root), require="msg")
    return el.select("response_id", "log_dt", "market", "price", "volume", "funding_rate")


def ingest_spot_candles(spark: SparkSession, root: str) -> DataFrame:
    """Typed 5-minute and hourly spot candles."""
    return dec.spot_candles(_responses(spark, root), grains=["5m", "1h"])


def ingest_daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily spot candles keyed by UTC date."""
    return dec.daily_spot_candles(_responses(spark, root))


def ingest_futures_candles(spark: SparkSession, root: str) -> DataFrame:
    """Typed perpetual candles from positional arrays."""
    return dec.futures_candles(_responses(spark, root)).drop("venue")


def ingest_foreign_prices(spark: SparkSession, root: str) -> DataFrame:
    """One KRW price per foreign price poll and coin id."""
    polls = dec.foreign_price_polls(_responses(spark, root))
    return dec.foreign_prices(polls).select("response_id", "fetched_at", "coin_id", "price_krw")


def ingest_supply(spark: SparkSession, root: str) -> DataFrame:
    """Capitalization, max and circulating supply per symbol from supply documents."""
    return dec.supply_documents(_responses(spark, root)).drop("response_id")


def ingest_coin_info(spark: SparkSession, root: str) -> DataFrame:
    """Coin information per code: market, supply, price and market cap, or a failed row."""
    return dec.coin_info(_responses(spark, root)).select(
        "code", "ok", "market", "total_supply", "yesterday_price", "market_cap")


def market_cap_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Coins by descending capitalization, ranked from zero (ties by symbol).

    The ranking window spans the supply dimension (one row per coin).
    """
    sup = read_table(spark, root, "coin_supply").where(F.col("capitalization").isNotNull())
    w = Window.orderBy(F.col("capitalization").desc(), F.col("symbol"))
    return sup.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "symbol", "capitalization",
                      "now_supply", "max_supply")


def first_valid_coins(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` successful coin information results in code order."""
    ok = dec.coin_info(_responses(spark, root)).where("ok")
    first = ok.orderBy("code").limit(n)
    w = Window.orderBy("code")
    return first.select((F.row_number().over(w) - 1).cast("int").alias("position"), "code", "market", "market_cap")


def coin_cap_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Market-cap ranking of successful coin results, exported as CSV with the
    success and failure counts recorded and failures quarantined."""
    target = target or new_run_dir(spark, "coin_cap_report")
    info = dec.coin_info(_responses(spark, root))
    ok = info.where("ok").withColumnRenamed("market_cap", "capitalization")
    w = Window.orderBy(F.col("capitalization").desc(), F.col("market"))
    ranked = ok.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "code", "market",
                       "total_supply", "yesterday_price", "capitalization")
    ranked.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{target}/csv")
    write_replace(info.agg(F.count(F.lit(1)).alias("total"), F.count_if("ok").alias("success"),
                           F.count_if(~F.col("ok")).alias("failure")), f"{target}/counts")
    failed = info.where(~F.col("ok")).select(
        "code", "response_id", "status",
        F.when(F.col("status") != 200, "http_status").otherwise("unreadable_fields").alias("reason"))
    write_replace(failed, f"{target}/quarantine")
    return ranked


def feed_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean latencies per 1,000-message block and cumulative message rate."""
    return an.feed_latency(read_table(spark, root, "feed_timings"))




# DuckDB statements of what some of these jobs return.
KRW_MARKETS_SQL = """
SELECT DISTINCT ON (venue, market) venue, market, symbol, korean_name, english_name,
       delisted_at IS NOT NULL AS delisted
FROM listings WHERE starts_with(market, 'KRW-')
"""

MARKET_CAP_RANKING_SQL = """
SELECT (row_number() OVER (ORDER BY capitalization DESC, symbol) - 1)::INTEGER AS rank, symbol, capitalization,
       now_supply, max_supply
FROM coin_supply WHERE capitalization IS NOT NULL
"""

FEED_LATENCY_STATS_SQL = """
WITH t AS (SELECT DISTINCT ON (feed, seq) * FROM feed_timings WHERE seq >= 1),
b AS (SELECT feed, (seq - 1) // 1000 + 1 AS k, count(*) AS n, avg(recv_time) AS avg_recv,
             avg(process_time) AS avg_process, avg(total_time) AS avg_total,
             max(CASE WHEN seq = ((seq - 1) // 1000 + 1) * 1000 THEN elapsed END) AS e
      FROM t GROUP BY feed, k)
SELECT feed, k * 1000 AS block_end, avg_recv, avg_process, avg_total,
       CASE WHEN e <> 0 THEN k * 1000 / e END AS msgs_per_sec
FROM b WHERE n = 1000
"""

# Valid trades, one per trade id, as DuckDB states them.
_TRADES_SQL = """
SELECT trade_id, any_value(market) AS market, any_value(tms) AS tms, any_value(price) AS price,
       any_value(volume) AS volume, any_value(side) AS side, min(received_at) AS received_at
FROM (SELECT json_extract(payload, '$.sid')::BIGINT AS trade_id, json_extract_string(payload, '$.cd') AS market,
             json_extract(payload, '$.tms')::BIGINT AS tms,
             TRY_CAST(json_extract_string(payload, '$.tp') AS DOUBLE) AS price,
             TRY_CAST(json_extract_string(payload, '$.tv') AS DOUBLE) AS volume,
             json_extract_string(payload, '$.ab') AS side, received_at
      FROM trade_frames
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_extract_string(payload, '$.ty') = 'trade' AND json_type(payload, '$.cd') = 'VARCHAR'
        AND json_type(payload, '$.tms') IN ('BIGINT', 'UBIGINT')
        AND json_type(payload, '$.sid') IN ('BIGINT', 'UBIGINT'))
WHERE price IS NOT NULL AND volume IS NOT NULL
GROUP BY trade_id
"""

INGEST_TRADES_SQL = ("SELECT trade_id, market, epoch_ms(tms) AS ts, price, volume, side, received_at FROM ("
                     + _TRADES_SQL + ")")

BUCKET_VOLUME_SQL = ("SELECT market, epoch_ms((tms // 10000) * 10000) AS log_dt, sum(volume) AS volume FROM ("
                     + _TRADES_SQL + ") GROUP BY ALL")

CANDLES_FROM_TRADES_SQL = """
SELECT market, '5m' AS grain, epoch_ms((tms // 300000) * 300000) AS log_dt,
       arg_min(price, tms::HUGEINT * 100000000000000000 + trade_id) AS opening_price,
       arg_max(price, tms::HUGEINT * 100000000000000000 + trade_id) AS trade_price,
       max(price) AS high_price, min(price) AS low_price, sum(volume) AS volume, sum(price * volume) AS amount,
       count(*) AS trades
FROM (""" + _TRADES_SQL + """) GROUP BY market, tms // 300000
"""

RESPONSE_QUARANTINE_SQL = """
SELECT response_id, venue, endpoint, status,
  CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
       WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'empty_body'
       WHEN NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body) = 'OBJECT' AND (list_contains(json_keys(body), 'error')
            OR coalesce(json_extract_string(body, '$.name'), '') = 'error') THEN 'error_object'
       WHEN json_type(body) = 'OBJECT' AND json_extract_string(body, '$.code') <> '00000' THEN 'error_code'
       WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'data')
            AND json_type(body, '$.data') = 'NULL' THEN 'no_data'
  END AS reason
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
"""

INGEST_SUMMARY_SQL = """
SELECT venue, endpoint, count(*) AS total, count(*) FILTER (WHERE reason IS NULL) AS ok,
       count(*) FILTER (WHERE reason IS NOT NULL) AS failed
FROM (""" + RESPONSE_QUARANTINE_SQL + """) GROUP BY venue, endpoint
"""

_ELEMENTS = """
SELECT response_id, venue, endpoint, request_key, fetched_at, e, pos
FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e, generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
      FROM api_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND {where})
"""

INGEST_SPOT_TICKERS_SQL = """
SELECT venue, to_timestamp(floor(epoch(fetched_at) / 10) * 10 - 10) AS log_dt, market,
       arg_max(price, struct_pack(f := fetched_at, r := response_id, p := pos)) AS price
FROM (SELECT *, json_extract_string(e, '$.market') AS market,
             TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE) AS price
      FROM (""" + _ELEMENTS.format(where="venue IN ('spot_a', 'spot_b') AND endpoint = 'ticker'") + """))
WHERE market IS NOT NULL AND price IS NOT NULL
GROUP BY venue, market, log_dt
"""

INGEST_FUTURES_TICKERS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses
           WHERE venue = 'perp_a' AND endpoint = 'tickers' AND status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.msg') = 'success'
             AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT response_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e,
             generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos FROM r)
SELECT response_id, to_timestamp(floor(epoch(fetched_at) / 10) * 10 - 10) AS log_dt,
       json_extract_string(e, '$.symbol') AS market,
       arg_max(TRY_CAST(replace(json_extract_string(e, '$.markPrice'), ',', '') AS DOUBLE), pos) AS price,
       arg_max(TRY_CAST(replace(json_extract_string(e, '$.quoteVolume'), ',', '') AS DOUBLE), pos) AS volume,
       arg_max(TRY_CAST(replace(json_extract_string(e, '$.fundingRate'), ',', '') AS DOUBLE), pos) AS funding_rate
FROM e WHERE json_extract_string(e, '$.symbol') IS NOT NULL
GROUP BY response_id, fetched_at, market
"""

INGEST_SPOT_CANDLES_SQL = """
SELECT venue, grain, market, log_dt,
       arg_max(o, struct_pack(f := fetched_at, r := response_id)) AS opening_price,
       arg_max(c, struct_pack(f := fetched_at, r := response_id)) AS trade_price,
       arg_max(h, struct_pack(f := fetched_at, r := response_id)) AS high_price,
       arg_max(l, struct_pack(f := fetched_at, r := response_id)) AS low_price,
       arg_max(v, struct_pack(f := fetched_at, r := response_id)) AS volume,
       arg_max(a, struct_pack(f := fetched_at, r := response_id)) AS amount,
       max(fetched_at) AS fetched_at
FROM (SELECT response_id, venue, substr(endpoint, 9) AS grain, fetched_at,
             json_extract_string(e, '$.market') AS market,
             TRY_CAST(json_extract_string(e, '$.candle_date_time_utc') AS TIMESTAMP) AS log_dt,
             TRY_CAST(json_extract_string(e, '$.opening_price') AS DOUBLE) AS o,
             TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE) AS c,
             TRY_CAST(json_extract_string(e, '$.high_price') AS DOUBLE) AS h,
             TRY_CAST(json_extract_string(e, '$.low_price') AS DOUBLE) AS l,
             TRY_CAST(json_extract_string(e, '$.candle_acc_trade_volume') AS DOUBLE) AS v,
             TRY_CAST(json_extract_string(e, '$.candle_acc_trade_price') AS DOUBLE) AS a
      FROM (""" + _ELEMENTS.format(
    where="venue IN ('spot_a', 'spot_b') AND endpoint IN ('candles/5m', 'candles/1h')") + """))
WHERE log_dt IS NOT NULL AND market IS NOT NULL
GROUP BY venue, grain, market, log_dt
"""

INGEST_FUTURES_CANDLES_SQL = """
WITH r AS (SELECT * FROM api_responses
           WHERE venue = 'perp_a' AND starts_with(endpoint, 'candles/') AND status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.code') = '00000'
             AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT response_id, substr(endpoint, 9) AS grain, request_key AS market, fetched_at,
             unnest(json_extract(body, '$.data[*]')) AS e FROM r),
v AS (SELECT response_id, grain, market, fetched_at,
             epoch_ms(TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT)) AS log_dt,
             TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE) AS o,
             TRY_CAST(json_extract_string(e, '$[2]') AS DOUBLE) AS h,
             TRY_CAST(json_extract_string(e, '$[3]') AS DOUBLE) AS l,
             TRY_CAST(json_extract_string(e, '$[4]') AS DOUBLE) AS c,
             TRY_CAST(json_extract_string(e, '$[5]') AS DOUBLE) AS vol,
             TRY_CAST(json_extract_string(e, '$[6]') AS DOUBLE) AS a
      FROM e)
SELECT grain, market, log_dt,
       arg_max(o, struct_pack(f := fetched_at, r := response_id)) AS opening_price,
       arg_max(c, struct_pack(f := fetched_at, r := response_id)) AS trade_price,
       arg_max(h, struct_pack(f := fetched_at, r := response_id)) AS high_price,
       arg_max(l, struct_pack(f := fetched_at, r := response_id)) AS low_price,
       arg_max(vol, struct_pack(f := fetched_at, r := response_id)) AS volume,
       arg_max(a, struct_pack(f := fetched_at, r := response_id)) AS amount,
       max(fetched_at) AS fetched_at
FROM v WHERE log_dt IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
     AND vol IS NOT NULL AND a IS NOT NULL AND market IS NOT NULL
GROUP BY grain, market, log_dt
"""

_LATEST_SPOT_CATALOG = """
WITH r AS (SELECT * FROM api_responses
           WHERE venue IN ('spot_a', 'spot_b') AND endpoint = 'market/all' AND status = 200
             AND json_valid(body) AND json_type(body) = 'ARRAY'),
latest AS (SELECT venue, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS id
           FROM r GROUP BY venue),
e AS (SELECT r.venue, r.fetched_at, unnest(json_extract(body, '$[*]')) AS e,
             generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
      FROM r JOIN latest ON r.response_id = latest.id)
SELECT venue, json_extract_string(e, '$.market') AS market,
       substr(json_extract_string(e, '$.market'), 5) AS symbol,
       arg_max(json_extract_string(e, '$.korean_name'), pos) AS korean_name,
       arg_max(json_extract_string(e, '$.english_name'), pos) AS english_name, any_value(fetched_at) AS fetched_at
FROM e WHERE starts_with(json_extract_string(e, '$.market'), 'KRW-')
GROUP BY venue, market
"""

INGEST_MARKET_CATALOG_SQL = _LATEST_SPOT_CATALOG

INGEST_FUTURES_CATALOG_SQL = """
WITH r AS (SELECT * FROM api_responses
           WHERE venue = 'perp_a' AND endpoint = 'contracts' AND status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.code') = '00000'
             AND json_type(body, '$.data') = 'ARRAY'),
latest AS (SELECT arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS id FROM r),
e AS (SELECT unnest(json_extract(body, '$.data[*]')) AS e, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
      FROM r WHERE response_id = (SELECT id FROM latest))
SELECT json_extract_string(e, '$.symbol') AS market, arg_max(json_extract_string(e, '$.baseCoin'), pos) AS base_coin,
       arg_max(json_extract_string(e, '$.quoteCoin'), pos) AS quote_coin
FROM e WHERE json_extract_string(e, '$.symbol') IS NOT NULL GROUP BY market
"""

_MONEY = """
CASE WHEN regexp_matches(t, '^[0-9]+(\\.[0-9]+)?(조원|억원)$') THEN
       floor(regexp_extract(t, '^([0-9]+(\\.[0-9]+)?)', 1)::DECIMAL(38,10)
             * CASE WHEN ends_with(t, '조원') THEN 1000000000000 ELSE 100000000 END)::BIGINT
     WHEN regexp_matches(t, '^[0-9]+$') THEN TRY_CAST(t AS BIGINT) END
"""

INGEST_SUPPLY_SQL = """
WITH r AS (SELECT * FROM api_responses
           WHERE venue = 'spot_a' AND endpoint = 'coin/supply' AND status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.market_data') = 'OBJECT'),
latest AS (SELECT request_key AS symbol, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS id
           FROM r GROUP BY request_key),
doc AS (SELECT l.symbol, r.fetched_at,
               trim(replace(json_extract_string(r.body, '$.data.market_data.coin_market_cap.market_cap'), ',', '')) AS t,
               trim(replace(json_extract_string(r.body, '$.data.market_data.max_supply'), ',', '')) AS mx,
               trim(replace(json_extract_string(r.body, '$.data.market_data.coin_market_cap.circulating_supply'), ',', ''))
                 AS cs
        FROM latest l JOIN r ON r.response_id = l.id)
SELECT symbol, """ + _MONEY + """ AS capitalization,
       CASE WHEN mx <> '' THEN TRY_CAST(mx AS BIGINT) END AS max_supply,
       CASE WHEN cs <> '' THEN TRY_CAST(cs AS BIGINT) END AS now_supply, fetched_at
FROM doc
"""

SUPPLY_REFRESH_SQL = """
SELECT symbol, capitalization, max_supply, now_supply, fetched_at AS updated_at FROM (""" + INGEST_SUPPLY_SQL + """)
UNION ALL
SELECT symbol, capitalization, max_supply, now_supply, updated_at FROM coin_supply
WHERE symbol NOT IN (SELECT symbol FROM (""" + INGEST_SUPPLY_SQL + """))
"""

INGEST_COIN_INFO_SQL = """
WITH r AS (SELECT request_key AS code, arg_max(response_id, struct_pack(f := fetched_at, r := response_id)) AS id
           FROM api_responses WHERE venue = 'spot_b' AND endpoint = 'coin/info' GROUP BY request_key),
d AS (SELECT r.code, a.status,
             CASE WHEN a.status = 200 AND json_valid(a.body) THEN json_extract_string(a.body, '$.data.scoinType') END AS s,
             CASE WHEN a.status = 200 AND json_valid(a.body) THEN
               TRY_CAST(nullif(trim(replace(json_extract_string(a.body, '$.data.marketTotalSupply'), ',', '')), '')
                        AS DOUBLE) END AS sup,
             CASE WHEN a.status = 200 AND json_valid(a.body) THEN
               TRY_CAST(nullif(trim(replace(json_extract_string(a.body, '$.data.yesterdayPrice'), ',', '')), '')
                        AS DOUBLE) END AS px
      FROM r JOIN (SELECT DISTINCT ON (response_id) * FROM api_responses) a ON a.response_id = r.id),
o AS (SELECT *, coalesce(status = 200 AND s IS NOT NULL AND sup IS NOT NULL AND px IS NOT NULL, false) AS ok FROM d)
SELECT code, ok, CASE WHEN ok THEN 'KRW-' || s END AS market, CASE WHEN ok THEN sup END AS total_supply,
       CASE WHEN ok THEN px END AS yesterday_price, CASE WHEN ok THEN sup * px END AS market_cap
FROM o
"""

FIRST_VALID_COINS_SQL = """
SELECT (row_number() OVER (ORDER BY code) - 1)::INTEGER AS position, code, market, market_cap
FROM (SELECT * FROM (""" + INGEST_COIN_INFO_SQL + """) WHERE ok ORDER BY code LIMIT 10)
"""

COIN_CAP_REPORT_SQL = """
SELECT (row_number() OVER (ORDER BY market_cap DESC, market) - 1)::INTEGER AS rank, code, market, total_supply,
       yesterday_price, market_cap AS capitalization
FROM (""" + INGEST_COIN_INFO_SQL + """) WHERE ok
"""

INGEST_DAILY_CANDLES_SQL = """
SELECT venue, market, date,
       arg_max(o, struct_pack(f := fetched_at, r := response_id)) AS opening_price,
       arg_max(c, struct_pack(f := fetched_at, r := response_id)) AS trade_price,
       arg_max(h, struct_pack(f := fetched_at, r := response_id)) AS high_price,
       arg_max(l, struct_pack(f := fetched_at, r := response_id)) AS low_price,
       arg_max(v, struct_pack(f := fetched_at, r := response_id)) AS volume,
       arg_max(a, struct_pack(f := fetched_at, r := response_id)) AS amount,
       max(fetched_at) AS fetched_at
FROM (SELECT response_id, venue, fetched_at, json_extract_string(e, '$.market') AS market,
             TRY_CAST(left(json_extract_string(e, '$.candle_date_time_utc'), 10) AS DATE) AS date,
             TRY_CAST(json_extract_string(e, '$.candle_date_time_utc') AS TIMESTAMP) AS ts,
             TRY_CAST(json_extract_string(e, '$.opening_price') AS DOUBLE) AS o,
             TRY_CAST(json_extract_string(e, '$.trade_price') AS DOUBLE) AS c,
             TRY_CAST(json_extract_string(e, '$.high_price') AS DOUBLE) AS h,
             TRY_CAST(json_extract_string(e, '$.low_price') AS DOUBLE) AS l,
             TRY_CAST(json_extract_string(e, '$.candle_acc_trade_volume') AS DOUBLE) AS v,
             TRY_CAST(json_extract_string(e, '$.candle_acc_trade_price') AS DOUBLE) AS a
      FROM (""" + _ELEMENTS.format(where="venue IN ('spot_a', 'spot_b') AND endpoint = 'candles/1d'") + """))
WHERE date IS NOT NULL AND ts IS NOT NULL AND market IS NOT NULL
GROUP BY venue, market, date
"""

INGEST_FOREIGN_PRICES_SQL = """
SELECT response_id, fetched_at, k AS coin_id,
       TRY_CAST(json_extract_string(body, '$."' || k || '".krw') AS DOUBLE) AS price_krw
FROM (SELECT response_id, fetched_at, body, unnest(json_keys(body)) AS k
      FROM (SELECT DISTINCT ON (response_id) * FROM api_responses
            WHERE venue = 'spot_a' AND endpoint = 'simple/price' AND status = 200)
      WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN len(list_filter(json_extract(body, '$.*'), lambda v: json_type(v) <> 'OBJECT')) = 0
                 ELSE false END)
WHERE TRY_CAST(json_extract_string(body, '$."' || k || '".krw') AS DOUBLE) IS NOT NULL
"""
