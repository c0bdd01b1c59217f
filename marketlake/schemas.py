"""Declared schemas of the stored tables and of the wire payloads.

Numbers that may arrive quoted are declared as strings and read with
``try_cast`` afterwards, because the JSON reader turns any scalar into its
text for a string field but yields NULL for a quoted number in a double one.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CANDLE_KEY = ["venue", "grain", "market", "log_dt"]
INDICATOR_PARTITIONS = ["venue", "grain", "month"]
CANDLE_VALUES = ["opening_price", "trade_price", "high_price", "low_price", "volume", "amount"]
CANDLE_COLUMNS = CANDLE_KEY + CANDLE_VALUES + ["fetched_at"]

CANDLES = struct(("venue", S), ("grain", S), ("market", S), ("log_dt", TS),
                 ("opening_price", D), ("trade_price", D), ("high_price", D), ("low_price", D),
                 ("volume", D), ("amount", D), ("fetched_at", TS))

LISTINGS = struct(("venue", S), ("market", S), ("symbol", S), ("korean_name", S),
                  ("english_name", S), ("gecko_id", S), ("market_warning", S),
                  ("listed_at", TS), ("delisted_at", TS))
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

COIN_SUPPLY = struct(("symbol", S), ("capitalization", L), ("max_supply", L),
                     ("now_supply", L), ("updated_at", TS))

TRADE_FRAMES = struct(("frame_id", L), ("received_at", TS), ("market", S), ("payload", S))

API_RESPONSES = struct(("response_id", L), ("venue", S), ("endpoint", S), ("request_key", S),
                       ("fetched_at", TS), ("status", I), ("content_type", S), ("body", S))

MARKET_SNAPSHOTS = struct(("venue", S), ("log_dt", TS), ("market", S), ("price", D),
                          ("volume", D), ("amount", D), ("price_foreign", D))
SNAPSHOT_COLUMNS = [f.name for f in MARKET_SNAPSHOTS.fields]

FEED_TIMINGS = struct(("feed", S), ("seq", L), ("elapsed", D), ("recv_time", D),
                      ("process_time", D), ("total_time", D))

FUTURES_SNAPSHOT_COLUMNS = ["venue", "log_dt", "market", "price", "volume", "funding_rate"]

INDICATOR_COLUMNS = (["venue", "grain", "market", "log_dt"]
                     + [f"ma_{n}" for n in (10, 20, 34, 50, 100, 144, 200, 400, 800)]
                     + ["golden_cross_10_34", "dead_cross_10_34", "created_at"])

TABLE_SCHEMAS = {
    "candles": CANDLES,
    "listings": LISTINGS,
    "coin_supply": COIN_SUPPLY,
    "trade_frames": TRADE_FRAMES,
    "api_responses": API_RESPONSES,
    "market_snapshots": MARKET_SNAPSHOTS,
    "feed_timings": FEED_TIMINGS,
}

# Trade payload; tp and tv may be quoted, tms and sid must be JSON integers.
TRADE_PAYLOAD = struct(("ty", S), ("cd", S), ("tp", S), ("tv", S), ("ab", S), ("tms", L), ("sid", L))

SPOT_CANDLE_ELEMENT = struct(("market", S), ("candle_date_time_utc", S), ("opening_price", S),
                             ("high_price", S), ("low_price", S), ("trade_price", S),
                             ("candle_acc_trade_price", S), ("candle_acc_trade_volume", S))
SPOT_CANDLE_BODY = T.ArrayType(SPOT_CANDLE_ELEMENT)

FUTURES_CANDLE_BODY = struct(("code", S), ("msg", S), ("data", T.ArrayType(T.ArrayType(S))))

SPOT_TICKER_BODY = T.ArrayType(struct(("market", S), ("trade_price", S)))

FUTURES_TICKER_BODY = struct(("code", S), ("msg", S), ("data", T.ArrayType(
    struct(("symbol", S), ("markPrice", S), ("quoteVolume", S), ("fundingRate", S)))))

SPOT_CATALOG_BODY = T.ArrayType(struct(("market", S), ("korean_name", S), ("english_name", S)))

FUTURES_CATALOG_BODY = struct(("code", S), ("msg", S), ("data", T.ArrayType(
    struct(("symbol", S), ("baseCoin", S), ("quoteCoin", S), ("symbolStatus", S)))))

FOREIGN_PRICE_BODY = T.MapType(S, T.MapType(S, S))

SUPPLY_BODY = struct(("data", struct(("symbol", S), ("market_data", struct(
    ("max_supply", S),
    ("coin_market_cap", struct(("market_cap", S), ("circulating_supply", S))))))))

COIN_INFO_BODY = struct(("status", S), ("data", struct(
    ("scoinType", S), ("marketTotalSupply", S), ("yesterdayPrice", S))))
