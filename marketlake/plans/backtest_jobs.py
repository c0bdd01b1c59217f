"""Jobs that judge signals, forecasts, prices and the trade feed by what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.numbers import exact_sum, ratio
from marketlake.functions.timecols import SNAPSHOT_SECONDS, floor_time
from marketlake.operators import backtests as bt
from marketlake.operators import indicators as ind
from marketlake.operators.episodes import episodes
from marketlake.plans.common import earliest_time, latest_time, stored_candles
from marketlake.sources import decoders as dec
from marketlake.sources import trades as tr
from marketlake.sources.tables import read_table


def cross_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Profit of buying at each golden cross and selling at the next dead one, in
    every stored series. An open position has no exit and no profit."""
    return bt.cross_positions(ind.cross_signals(stored_candles(spark, root), horizons=(10, 34)))


def trend_forecast_backtest(spark: SparkSession, root: str, days: int = 200) -> DataFrame:
    """How well the quadratic trend of the last 200 daily closes predicts the next
    one, per perpetual market, beside the naive forecast that nothing changes."""
    daily = stored_candles(spark, root, "perp_a", "1d").select("market", "log_dt", "trade_price")
    return bt.forecast_errors(bt.with_forecast(daily, ["market"], "log_dt", "trade_price", days), ["market"], "trade_price")


def venue_arbitrage(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Episodes in which the two spot venues priced a market at least 1% apart."""
    prices = (read_table(spark, root, "market_snapshots").where("price > 0").select("venue", "market", "log_dt", "price")
              .dropDuplicates(["venue", "market", "log_dt"]))
    a, b = (prices.where(F.col("venue") == venue).select("market", "log_dt", F.col("price").alias(venue)) for venue in ("spot_a", "spot_b"))
    apart = (a.join(b, ["market", "log_dt"]).withColumn("gap", F.col("spot_b") / F.col("spot_a") - 1)
             .where(F.abs("gap") >= threshold)
             .withColumn("buy_venue", F.when(F.col("gap") > 0, "spot_a").otherwise("spot_b")))
    furthest = (F.max_by("gap", F.abs("gap")), F.max_by("peak_gap", F.abs("peak_gap")))
    return (episodes(apart, ["market"], "buy_venue", SNAPSHOT_SECONDS, peak_gap=furthest)
            .select("market", "start_at", "end_at", "buckets", "buy_venue", "peak_gap"))


def trade_capture_audit(spark: SparkSession, root: str, seconds: int = 300) -> DataFrame:
    """Volume of the trade stream against the venue's own, per market and 5-minute slot.

    Candles fetched before their slot had ended are left out: they are partial.
    """
    trades = tr.decode_trades(read_table(spark, root, "trade_frames"))
    first, last = earliest_time(trades, "ts"), latest_time(trades, "ts")
    slots = (trades.withColumn("log_dt", floor_time("ts", seconds)).groupBy("market", "log_dt")
             .agg(F.count("*").alias("trades"), exact_sum("volume").alias("stream_volume")))
    responses = read_table(spark, root, "api_responses").where("venue = 'spot_a'")
    # The latest fetch of a slot wins, so if that was too early, all were.
    candles = (dec.spot_candles(responses, ["5m"])
               .where(F.unix_micros("fetched_at") >= F.unix_micros("log_dt") + seconds * 1_000_000)
               .where(F.col("log_dt").between(floor_time(F.lit(first).cast("timestamp"), seconds), F.lit(last).cast("timestamp")))
               .select("market", "log_dt", F.col("volume").alias("venue_volume")))
    return (slots.join(candles, ["market", "log_dt"], "full_outer")
            .select("market", "log_dt", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                    F.coalesce("stream_volume", F.lit(0.0)).alias("stream_volume"), "venue_volume")
            .withColumn("capture", ratio("stream_volume", "venue_volume")))
