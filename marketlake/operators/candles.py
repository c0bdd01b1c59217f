"""Candle operators: dedup, slicing, rollups and candles from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import exact_sum, ratio
from marketlake.functions.timecols import floor_time, grain_step
from marketlake.schemas import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_VALUES


def latest_per_key(df: DataFrame, keys, order_col: str = "fetched_at",
                   tie_breakers=()) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    Uses ``row_number() = 1``, which Spark plans with a partial window group
    limit before the shuffle, so repeated rows are dropped map-side.
    """
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_candles(candles: DataFrame) -> DataFrame:
    """One row per (venue, grain, market, log_dt), the latest fetch winning."""
    return latest_per_key(candles.select(*CANDLE_COLUMNS), CANDLE_KEY,
                          tie_breakers=CANDLE_VALUES)


def series(candles: DataFrame, venue: str | None = None, grain: str | None = None) -> DataFrame:
    """Candles of one venue and grain (filters reach the Parquet scan)."""
    out = candles
    if venue is not None:
        out = out.where(F.col("venue") == venue)
    if grain is not None:
        out = out.where(F.col("grain") == grain)
    return out


def at_time(candles: DataFrame, t) -> DataFrame:
    """Candles stamped exactly at ``t``."""
    return candles.where(F.col("log_dt") == F.lit(t).cast("timestamp"))


def in_range(candles: DataFrame, lo=None, hi=None) -> DataFrame:
    """Candles with lo <= log_dt <= hi; an open end is unbounded."""
    out = candles
    if lo is not None:
        out = out.where(F.col("log_dt") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        out = out.where(F.col("log_dt") <= F.lit(hi).cast("timestamp"))
    return out


def for_markets(candles: DataFrame, markets) -> DataFrame:
    """Candles of the listed market codes (exact match)."""
    return candles.where(F.col("market").isin(sorted(set(markets))))


def _ohlcv(order: Column, price_cols: dict, volume: str, amount: str | None) -> list[Column]:
    aggs = [
        F.min_by(F.col(price_cols["open"]), order).alias("opening_price"),
        F.max_by(F.col(price_cols["close"]), order).alias("trade_price"),
        F.max(price_cols["high"]).alias("high_price"),
        F.min(price_cols["low"]).alias("low_price"),
        exact_sum(volume).alias("volume"),
    ]
    if amount is not None:
        aggs.append(F.when(F.count_if(F.col(amount).isNull()) == 0, exact_sum(amount)).alias("amount"))
    return aggs


def rollup(candles: DataFrame, target_grain: str, slot_seconds: int | None = None,
           offset_seconds: int = 0) -> DataFrame:
    """Roll candles up to a coarser grain.

    Open of the earliest part, close of the latest, extremes, summed volume
    and amount (NULL when any part lacks an amount) and the part count.
    Missing parts are simply absent. Partial aggregation keeps the shuffle
    at one row per output slot and map task.
    """
    seconds = slot_seconds or grain_step(target_grain)
    slotted = candles.withColumn("_slot", floor_time("log_dt", seconds, offset_seconds))
    return (slotted.groupBy("venue", "market", "_slot")
            .agg(*_ohlcv(F.col("log_dt"), {"open": "opening_price", "close": "trade_price",
                                            "high": "high_price", "low": "low_price"},
                         "volume", "amount"),
                 F.count(F.lit(1)).alias("parts"))
            .select("venue", F.lit(target_grain).alias("grain"), "market",
                    F.col("_slot").alias("log_dt"), "opening_price", "trade_price",
                    "high_price", "low_price", "volume", "amount", "parts"))


def from_trades(trades: DataFrame, grain: str) -> DataFrame:
    """OHLCV candles per market and epoch-aligned slot from decoded trades.

    Open and close follow (ts, trade_id); volume is an exact decimal sum, so
    it is conserved whatever the partitioning.
    """
    seconds = grain_step(grain)
    slotted = (trades.withColumn("log_dt", floor_time("ts", seconds))
               .withColumn("_amount", F.col("price") * F.col("volume")))
    order = F.struct(F.col("tms"), F.col("trade_id"))
    return (slotted.groupBy("market", "log_dt")
            .agg(F.min_by("price", order).alias("opening_price"),
                 F.max_by("price", order).alias("trade_price"),
                 F.max("price").alias("high_price"),
                 F.min("price").alias("low_price"),
                 exact_sum("volume").alias("volume"),
                 exact_sum("_amount").alias("amount"),
                 F.count(F.lit(1)).alias("trades"))
            .select("market", F.lit(grain).alias("grain"), "log_dt", "opening_price",
                    "trade_price", "high_price", "low_price", "volume", "amount", "trades"))


def with_metrics(candles: DataFrame) -> DataFrame:
    """Adds range, diff and price_range; a zero divisor gives NULL."""
    return (candles
            .withColumn("range", ratio(F.col("high_price") - F.col("low_price"), "low_price"))
            .withColumn("diff", ratio(F.col("trade_price") - F.col("opening_price"), "opening_price"))
            .withColumn("price_range", F.abs(1 - ratio("high_price", "low_price"))))
