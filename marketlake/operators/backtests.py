"""What past signals and forecasts were worth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import ratio
from marketlake.operators.indicators import SERIES


def cross_positions(signals: DataFrame) -> DataFrame:
    """One row per position: bought at a golden cross, sold at the next dead one.

    signals: candles with golden_cross_10_34 and dead_cross_10_34. Whether a
    position is open after a cross depends on that cross alone, so only the first
    of several crosses of one kind counts, and what remains alternates. The
    windows see only crosses, a small part of the candles.
    """
    order = Window.partitionBy(*SERIES).orderBy("log_dt")
    crosses = (signals.where("golden_cross_10_34 = 1 or dead_cross_10_34 = 1")
               .select(*SERIES, "log_dt", "trade_price", (F.col("golden_cross_10_34") == 1).alias("buy")))
    turns = crosses.withColumn("before", F.lag("buy", 1, False).over(order)).where("buy <> before")
    sold = F.lead(F.struct("log_dt", "trade_price")).over(order)
    return (turns.withColumn("sold", sold).where("buy")
            .select(*SERIES, F.col("log_dt").alias("entry_at"), F.col("trade_price").alias("entry_price"),
                    F.col("sold.log_dt").alias("exit_at"), F.col("sold.trade_price").alias("exit_price"))
            .withColumn("profit", ratio("exit_price", "entry_price") - 1))


def trend_weights(length: int, ahead: int = 1) -> list[float]:
    """Weights of the last values in the forecast of a quadratic trend.

    A least-squares fit to values at fixed times is linear in the values, and so
    is its value at a later time: the forecast is a weighted sum of them.
    """
    times = np.arange(length) - (length - 1) / 2
    powers = np.vander(times / length, 3)
    later = np.vander([(times[-1] + ahead) / length], 3)
    return (later @ np.linalg.pinv(powers))[0].tolist()


def with_forecast(values: DataFrame, keys, time_col: str, value_col: str, length: int = 200) -> DataFrame:
    """Rows with at least length others before them, with the value that the
    quadratic trend of these predicts (forecast) and the last of them (previous)."""
    frame = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-length, -1)
    weights = F.array(*[F.lit(w) for w in trend_weights(length)])
    return (values.where(F.col(value_col).isNotNull()).withColumn("_before", F.collect_list(value_col).over(frame))
            .where(F.size("_before") == length)
            .withColumn("forecast", F.aggregate(F.zip_with("_before", weights, lambda v, w: v * w), F.lit(0.0), lambda a, b: a + b))
            .withColumn("previous", F.element_at("_before", -1)).drop("_before"))


def forecast_errors(forecasts: DataFrame, keys, value_col: str) -> DataFrame:
    """Per key: forecasts, mean relative error of the trend and of the previous
    value as forecast, and the share of moves whose direction the trend foresaw."""
    value = F.col(value_col)
    foreseen = (F.col("forecast") - F.col("previous")) * (value - F.col("previous")) > 0
    return (forecasts.where(value > 0).groupBy(*keys)
            .agg(F.count("*").alias("forecasts"), F.avg(F.abs(F.col("forecast") - value) / value).alias("trend_error"),
                 F.avg(F.abs(F.col("previous") - value) / value).alias("naive_error"),
                 F.avg(foreseen.cast("double")).alias("hit_rate")))
