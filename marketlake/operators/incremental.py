"""High-water marks and incremental selection of fetched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["venue", "grain", "market"]


def high_water_marks(stored: DataFrame, keys=SERIES, time_col: str = "log_dt") -> DataFrame:
    """Greatest stored time per key."""
    return stored.groupBy(*keys).agg(F.max(time_col).alias("_hwm"))


def newer_than_stored(fetched: DataFrame, stored: DataFrame, keys=SERIES, time_col: str = "log_dt",
                      overlap_seconds: int = 0) -> DataFrame:
    """Fetched rows strictly newer than their key's stored maximum; keys with
    nothing stored pass whole. ``overlap_seconds`` re-admits recent slots.

    The high-water table has one row per key (a dimension of series), so the
    join keeps the fetched side's partitioning and Spark may broadcast it.
    """
    hwm = high_water_marks(stored, keys, time_col)
    j = fetched.join(hwm, list(keys), "left")
    bound = F.col("_hwm") - F.make_dt_interval(secs=F.lit(overlap_seconds))
    return j.where(F.col("_hwm").isNull() | (F.col(time_col) > bound)).drop("_hwm")
