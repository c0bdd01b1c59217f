"""Decoders from landed REST responses to typed rows.

Every decoder takes the raw ``api_responses`` rows, keeps the endpoint and
shape it understands, and explodes the body with ``from_json``; numbers that
may arrive quoted are parsed as text and read with ``try_cast``. Nothing here
calls a service: the responses were landed by the collectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_array, is_object, parse_once
from marketlake.functions.numbers import korean_money, number, text_integer, text_number
from marketlake.functions.timecols import epoch_ms_to_ts, poll_bucket
from marketlake.operators.candles import latest_per_key
from marketlake.schemas import (
    CANDLE_COLUMNS, COIN_INFO_BODY, FOREIGN_PRICE_BODY, FUTURES_CANDLE_BODY, FUTURES_CATALOG_BODY,
    FUTURES_TICKER_BODY, SPOT_CANDLE_BODY, SPOT_CATALOG_BODY, SPOT_TICKER_BODY, SUPPLY_BODY,
)

SPOT_VENUES = ("spot_a", "spot_b")
RESPONSE_ORDER = ("fetched_at", "response_id")


def _ok(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == 200) & F.col("body").isNotNull())


def latest_response(df: DataFrame, keys) -> DataFrame:
    """The latest-fetched response per key (response id breaks ties)."""
    return latest_per_key(df, list(keys), "fetched_at", tie_breakers=["response_id"])


def _num(c: Column) -> Column:
    return number(c)


# ---------------------------------------------------------------- candles

def _endpoint_grain() -> Column:
    return F.regexp_extract(F.col("endpoint"), r"^candles/(.+)$", 1)


def spot_candle_responses(responses: DataFrame, grains=None) -> DataFrame:
    """Spot candle responses that are status 200 with a JSON array body."""
    df = responses.where(F.col("venue").isin(*SPOT_VENUES) & F.col("endpoint").startswith("candles/"))
    if grains is not None:
        df = df.where(F.col("endpoint").isin(*[f"candles/{g}" for g in grains]))
    return _ok(df).where(is_array(F.col("body")))


def spot_candle_rows(responses: DataFrame, grains=None) -> DataFrame:
    """One row per candle element, before choosing between responses."""
    src = spot_candle_responses(responses, grains)
    el = src.select("response_id", "venue", _endpoint_grain().alias("grain"), "fetched_at",
                    F.inline(F.from_json("body", SPOT_CANDLE_BODY)))
    log_dt = F.try_to_timestamp(F.col("candle_date_time_utc"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return (el.select("response_id", "venue", "grain", "market", log_dt.alias("log_dt"),
                      "candle_date_time_utc",
                      _num(F.col("opening_price")).alias("opening_price"),
                      _num(F.col("trade_price")).alias("trade_price"),
                      _num(F.col("high_price")).alias("high_price"),
                      _num(F.col("low_price")).alias("low_price"),
                      _num(F.col("candle_acc_trade_volume")).alias("volume"),
                      _num(F.col("candle_acc_trade_price")).alias("amount"),
                      "fetched_at")
            .where(F.col("market").isNotNull()))


def spot_candles(responses: DataFrame, grains=None) -> DataFrame:
    """Typed spot candles, the latest fetch winning per key."""
    rows = spot_candle_rows(responses, grains).where(F.col("log_dt").isNotNull())
    return latest_response(rows, ["venue", "grain", "market", "log_dt"]).select(*CANDLE_COLUMNS)


def daily_spot_candles(responses: DataFrame) -> DataFrame:
    """Daily spot candles keyed by the UTC date (first ten characters)."""
    rows = spot_candle_rows(responses, ["1d"]).withColumn(
        "date", F.to_date(F.try_to_timestamp(F.substring("candle_date_time_utc", 1, 10), F.lit("yyyy-MM-dd"))))
    best = latest_response(rows.where(F.col("date").isNotNull()), ["venue", "market", "date"])
    return best.select("venue", "market", "date", "opening_price", "trade_price", "high_price",
                       "low_price", "volume", "amount", "fetched_at")


def futures_candle_responses(responses: DataFrame) -> DataFrame:
    """Perpetual candle responses: status 200, code 00000 and a data array."""
    src = _ok(responses.where((F.col("venue") == "perp_a") & F.col("endpoint").startswith("candles/")))
    return (parse_once(src, "body", FUTURES_CANDLE_BODY, "_j")
            .where((F.col("_j.code") == "00000") & F.col("_j.data").isNotNull() & is_object(F.col("body"))))


def futures_candles(responses: DataFrame) -> DataFrame:
    """Typed perpetual candles from positional arrays; market from the request."""
    src = futures_candle_responses(responses)
    el = src.select("response_id", "venue", _endpoint_grain().alias("grain"),
                    F.col("request_key").alias("market"), "fetched_at", F.explode("_j.data").alias("a"))
    vals = [F.get(F.col("a"), i) for i in range(7)]
    rows = el.select("response_id", "venue", "grain", "market",
                     epoch_ms_to_ts(vals[0].try_cast("bigint")).alias("log_dt"),
                     _num(vals[1]).alias("opening_price"), _num(vals[4]).alias("trade_price"),
                     _num(vals[2]).alias("high_price"), _num(vals[3]).alias("low_price"),
                     _num(vals[5]).alias("volume"), _num(vals[6]).alias("amount"), "fetched_at")
    complete = F.lit(True)
    for c in ["log_dt", "opening_price", "trade_price", "high_price", "low_price", "volume", "amount"]:
        complete = complete & F.col(c).isNotNull()
    rows = rows.where(complete & F.col("market").isNotNull())
    return latest_response(rows, ["venue", "grain", "market", "log_dt"]).select(*CANDLE_COLUMNS)


def fetched_candles(responses: DataFrame) -> DataFrame:
    """Every decodable candle response of every venue, latest fetch per key."""
    return spot_candles(responses).unionByName(futures_candles(responses))


# ---------------------------------------------------------------- tickers

def spot_ticker_elements(responses: DataFrame, venues=SPOT_VENUES) -> DataFrame:
    """Elements of usable spot ticker polls with their position in the body."""
    src = _ok(responses.where(F.col("venue").isin(*venues) & (F.col("endpoint") == "ticker")))
    src = src.where(is_array(F.col("body")))
    el = src.select("response_id", "venue", "fetched_at", poll_bucket("fetched_at").alias("log_dt"),
                    F.posexplode(F.from_json("body", SPOT_TICKER_BODY)).alias("pos", "e"))
    return el.select("response_id", "venue", "fetched_at", "log_dt", "pos",
                     F.col("e.market").alias("market"), _num(F.col("e.trade_price")).alias("price"))


def spot_tickers(responses: DataFrame, venues=SPOT_VENUES) -> DataFrame:
    """One price per venue, market and bucket: latest poll, later element wins."""
    el = spot_ticker_elements(responses, venues).where(F.col("market").isNotNull() & F.col("price").isNotNull())
    order = F.struct("fetched_at", "response_id", "pos")
    return (el.groupBy("venue", "market", "log_dt")
            .agg(F.max_by("price", order).alias("price"))
            .select("venue", "log_dt", "market", "price"))


def futures_ticker_elements(responses: DataFrame, require: str = "code") -> DataFrame:
    """Elements of perpetual ticker polls (one per response and symbol, later wins).

    ``require`` picks the success test: ``code`` (code 00000) or ``msg``
    (msg success).
    """
    src = _ok(responses.where((F.col("venue") == "perp_a") & (F.col("endpoint") == "tickers")))
    src = parse_once(src.dropDuplicates(["response_id"]), "body", FUTURES_TICKER_BODY, "_j")
    good = (F.col("_j.code") == "00000") if require == "code" else (F.col("_j.msg") == "success")
    src = src.where(good & F.col("_j.data").isNotNull() & is_object(F.col("body")))
    el = src.select("response_id", "fetched_at", poll_bucket("fetched_at").alias("log_dt"),
                    F.posexplode("_j.data").alias("pos", "e"))
    rows = el.select("response_id", "fetched_at", "log_dt", "pos", F.col("e.symbol").alias("market"),
                     text_number(F.col("e.markPrice")).alias("price"),
                     text_number(F.col("e.quoteVolume")).alias("volume"),
                     text_number(F.col("e.fundingRate")).alias("funding_rate"))
    rows = rows.where(F.col("market").isNotNull())
    w = Window.partitionBy("response_id", "market").orderBy(F.col("pos").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def futures_snapshots(elements: DataFrame) -> DataFrame:
    """Per market and bucket: price of the latest poll (even NULL), volume and
    funding rate of the earliest."""
    order = F.struct("fetched_at", "response_id")
    return (elements.groupBy("market", "log_dt")
            .agg(F.max_by("price", order).alias("price"),
                 F.min_by("volume", order).alias("volume"),
                 F.min_by("funding_rate", order).alias("funding_rate"))
            .select(F.lit("perp_a").alias("venue"), "log_dt", "market", "price", "volume", "funding_rate"))


# ---------------------------------------------------------------- catalogs

def spot_catalog_responses(responses: DataFrame, venues=SPOT_VENUES) -> DataFrame:
    """Usable spot catalog responses: status 200 and a JSON array body."""
    src = _ok(responses.where(F.col("venue").isin(*venues) & (F.col("endpoint") == "market/all")))
    return src.where(is_array(F.col("body")))


def spot_catalog_entries(catalogs: DataFrame, prefix: str = "KRW-") -> DataFrame:
    """KRW-quoted entries of each catalog response; a repeated market's later element wins."""
    el = catalogs.select("response_id", "venue", "fetched_at",
                         F.posexplode(F.from_json("body", SPOT_CATALOG_BODY)).alias("pos", "e"))
    el = el.select("response_id", "venue", "fetched_at", "pos", F.col("e.market").alias("market"),
                   F.col("e.korean_name").alias("korean_name"), F.col("e.english_name").alias("english_name"))
    el = el.where(F.col("market").startswith(prefix))
    w = Window.partitionBy("response_id", "market").orderBy(F.col("pos").desc())
    return (el.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "pos")
            .withColumn("symbol", F.expr(f"substring(market, {len(prefix) + 1})")))


def latest_spot_catalog(responses: DataFrame) -> DataFrame:
    """KRW markets of each spot venue's latest usable catalog."""
    latest = latest_response(spot_catalog_responses(responses), ["venue"])
    return spot_catalog_entries(latest).select("venue", "market", "symbol", "korean_name",
                                               "english_name", "fetched_at")


def futures_catalog(responses: DataFrame) -> DataFrame:
    """Symbols of the latest usable perpetual contracts listing."""
    src = _ok(responses.where((F.col("venue") == "perp_a") & (F.col("endpoint") == "contracts")))
    src = parse_once(src, "body", FUTURES_CATALOG_BODY, "_j")
    src = src.where((F.col("_j.code") == "00000") & F.col("_j.data").isNotNull() & is_object(F.col("body")))
    latest = latest_response(src, ["venue"])
    el = latest.select("venue", "fetched_at", F.posexplode("_j.data").alias("pos", "e"))
    el = el.select("venue", "fetched_at", "pos", F.col("e.symbol").alias("market"),
                   F.col("e.baseCoin").alias("base_coin"), F.col("e.quoteCoin").alias("quote_coin"))
    el = el.where(F.col("market").isNotNull())
    w = Window.partitionBy("market").orderBy(F.col("pos").desc())
    return el.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "pos")


# ---------------------------------------------------------------- supply and coin info

def supply_documents(responses: DataFrame) -> DataFrame:
    """Latest usable supply document per symbol, parsed to integers.

    Market cap is Korean money text (조원 = 10^12, 억원 = 10^8 won); counts
    are comma-grouped text.
    """
    src = _ok(responses.where((F.col("venue") == "spot_a") & (F.col("endpoint") == "coin/supply")))
    src = parse_once(src, "body", SUPPLY_BODY, "_j").where(F.col("_j.data.market_data").isNotNull())
    latest = latest_response(src.withColumn("symbol", F.col("request_key")), ["symbol"])
    md = F.col("_j.data.market_data")
    return latest.select("symbol",
                         korean_money(md["coin_market_cap"]["market_cap"]).alias("capitalization"),
                         text_integer(md["max_supply"]).alias("max_supply"),
                         text_integer(md["coin_market_cap"]["circulating_supply"]).alias("now_supply"),
                         "fetched_at", "response_id")


def coin_info(responses: DataFrame) -> DataFrame:
    """Latest coin information response per code, decoded or marked failed."""
    src = responses.where((F.col("venue") == "spot_b") & (F.col("endpoint") == "coin/info"))
    latest = latest_response(src, ["request_key"])
    parsed = parse_once(latest.withColumn("_b", F.when(F.col("status") == 200, F.col("body"))),
                        "_b", COIN_INFO_BODY, "_j").drop("_b")
    supply = text_number(F.col("_j.data.marketTotalSupply"))
    price = text_number(F.col("_j.data.yesterdayPrice"))
    ok = ((F.col("status") == 200) & F.col("_j.data.scoinType").isNotNull()
          & supply.isNotNull() & price.isNotNull())
    return parsed.select(
        F.col("request_key").alias("code"), F.coalesce(ok, F.lit(False)).alias("ok"),
        F.when(ok, F.concat(F.lit("KRW-"), F.col("_j.data.scoinType"))).alias("market"),
        F.when(ok, supply).alias("total_supply"), F.when(ok, price).alias("yesterday_price"),
        F.when(ok, supply * price).alias("market_cap"),
        "status", "response_id", "fetched_at")


# ---------------------------------------------------------------- foreign prices

def foreign_price_polls(responses: DataFrame) -> DataFrame:
    """spot_a foreign price polls, one row per response, with a good flag.

    Good: status 200 and a body that is a JSON object of objects.
    """
    src = responses.where((F.col("venue") == "spot_a") & (F.col("endpoint") == "simple/price"))
    src = src.dropDuplicates(["response_id"])
    candidate = F.when((F.col("status") == 200) & is_object(F.col("body")), F.col("body"))
    return (parse_once(src.withColumn("_b", candidate), "_b", FOREIGN_PRICE_BODY, "_m").drop("_b")
            .withColumn("good", F.col("_m").isNotNull())
            .withColumn("log_dt", poll_bucket("fetched_at")))


def foreign_prices(polls: DataFrame) -> DataFrame:
    """One KRW price per good poll and coin id with a numeric krw value."""
    el = polls.where("good").select("response_id", "fetched_at", "log_dt", F.explode("_m").alias("coin_id", "px"))
    return (el.select("response_id", "fetched_at", "log_dt", "coin_id",
                      _num(F.col("px")["krw"]).alias("price_krw"))
            .where(F.col("price_krw").isNotNull()))
