"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from marketlake.operators.candles import dedup_candles, series
from marketlake.sources.tables import read_table


def stored_candles(spark: SparkSession, root: str, venue=None, grain=None) -> DataFrame:
    """Deduplicated stored candles, optionally of one venue and grain.

    The venue and grain filters are applied before the dedup so they reach
    the Parquet scan.
    """
    return dedup_candles(series(read_table(spark, root, "candles"), venue, grain))


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def scalar(df: DataFrame, expr):
    """The single value of a one-row aggregate (a bound, never a table).

    Times come in UTC: Spark would hand them over in the local time of the
    driver, where an hour occurs twice when clocks go back.
    """
    value = df.agg(expr.alias("v"))
    if not isinstance(value.schema["v"].dataType, TimestampType):
        return value.first()["v"]
    micros = value.select(F.unix_micros("v").alias("v")).first()["v"]
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def latest_time(df: DataFrame, col: str = "log_dt"):
    """Greatest timestamp of a column, fetched as a literal so later filters push down."""
    return scalar(df, F.max(col))


def earliest_time(df: DataFrame, col: str = "log_dt"):
    return scalar(df, F.min(col))
