"""Jobs that keep the store as a whole: booked candle loads, and moving everything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.incremental import SERIES
from marketlake.plans.common import stored_candles
from marketlake.schemas import CANDLE_COLUMNS, TABLE_SCHEMAS
from marketlake.session import new_run_dir
from marketlake.sinks import insert_ignore, read_if_exists, replace_partitions, write_replace
from marketlake.sources import decoders as dec
from marketlake.sources import responses as rsp
from marketlake.sources.tables import read_table

_UTC = dt.timezone.utc


def _loads_before(spark: SparkSession, path: str, load: int) -> DataFrame:
    """(venue, grain, market, newest_at, slots) of each series as earlier loads left it."""
    marks = read_if_exists(spark, path).where(F.col("load") < load)
    return marks.groupBy(*SERIES).agg(F.max("newest_at").alias("newest_at"), F.sum("slots").alias("slots"))


def _marks(candles: DataFrame) -> DataFrame:
    return candles.groupBy(*SERIES, "load").agg(F.max("log_dt").alias("newest_at"), F.count("*").alias("slots"))


def book_load(spark: SparkSession, target: str, responses: DataFrame, load: int) -> None:
    """One load into the candle table below target, with its row in the ledger.

    load numbers the hour since 1970 in which the responses were fetched. It adds
    the slots newer than their series was before. What earlier loads left
    is known from a small table of marks, so no load reads the candle history.
    Each load writes partitions of its own and depends on earlier loads only:
    one that was stopped is repeated whole and gives the same rows.
    """
    before = _loads_before(spark, f"{target}/marks", load)
    rows = dec.fetched_candles(responses).join(before.select(*SERIES, "newest_at"), SERIES, "left")
    rows = rows.withColumn("new", F.col("newest_at").isNull() | (F.col("log_dt") > F.col("newest_at"))).checkpoint()
    parts = ["load", "venue", "grain"]
    added = rows.where("new").select(*CANDLE_COLUMNS, F.lit(load).alias("load"))
    replace_partitions(added, f"{target}/candles", parts)
    replace_partitions(_marks(added), f"{target}/marks", ["load"])
    after = (_loads_before(spark, f"{target}/marks", load + 1).groupBy("venue", "grain")
             .agg(F.sum("slots").alias("stored"), F.max("newest_at").alias("newest_at")))
    booked = (rows.groupBy("venue", "grain").agg(F.count("*").alias("fetched"), F.count_if("new").alias("added"))
              .join(after, ["venue", "grain"])
              .select(F.timestamp_seconds(F.lit(load * 3600)).alias("load_at"), "venue", "grain", "fetched", "added",
                      (F.col("fetched") - F.col("added")).alias("skipped"), "stored", "newest_at", F.lit(load).alias("load")))
    insert_ignore(spark, f"{target}/quarantine", rsp.load_quarantine(responses), ["response_id"])
    replace_partitions(booked, f"{target}/ledger", ["load"])


def candle_load_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Runs the hourly candle loads in order and returns what each found, added and skipped.

    The table below target lasts: it starts with the stored candles, and a later
    run applies only loads of hours after the last one booked.
    """
    target = target or new_run_dir(spark, "candle-ledger")
    responses = read_table(spark, root, "api_responses").where(F.col("endpoint").startswith("candles/"))
    if read_if_exists(spark, f"{target}/marks") is None:
        replace_partitions(stored_candles(spark, root).withColumn("load", F.lit(0)), f"{target}/candles", ["load", "venue", "grain"])
        write_replace(_marks(read_if_exists(spark, f"{target}/candles")), f"{target}/marks", ["load"])
    ledger = read_if_exists(spark, f"{target}/ledger")
    last = 0 if ledger is None else ledger.agg(F.max("load")).first()[0] or 0
    hours = responses.select(F.floor(F.unix_seconds("fetched_at") / 3600).cast("int").alias("load")).distinct()
    for load in sorted(row["load"] for row in hours.where(F.col("load") > last).collect()):
        start = dt.datetime.fromtimestamp(load * 3600, _UTC)
        book_load(spark, target, responses.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < start + dt.timedelta(hours=1))), load)
    columns = "load_at timestamp, venue string, grain string, fetched bigint, added bigint, skipped bigint, stored bigint, newest_at timestamp"
    ledger = read_if_exists(spark, f"{target}/ledger")
    return spark.createDataFrame([], columns) if ledger is None else ledger.drop("load")


#: Times are written to the microsecond, so that rows differ where their texts do.
_AS_TEXT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def content(rows: DataFrame) -> DataFrame:
    """One row: row_count, distinct_rows, first_at and last_at, and a check sum
    over all columns that repeated rows change but the order of rows doesn't."""
    time = F.col("log_dt") if "log_dt" in rows.columns else F.lit(None).cast("timestamp")
    digest = F.sha2(F.to_json(F.struct(*rows.columns), _AS_TEXT), 256)
    different = (rows.select(digest.alias("digest"), time.alias("log_dt")).groupBy("digest")
                 .agg(F.count("*").alias("n"), F.min("log_dt").alias("first_at"), F.max("log_dt").alias("last_at")))
    return different.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("*").alias("distinct_rows"),
                         F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                         F.sum(F.xxhash64("digest").cast("decimal(38,0)") * F.col("n")).alias("check_sum"))


def store_migration(spark: SparkSession, root: str, target: str | None = None,
                    tables=("listings", "coin_supply", "candles", "trade_frames", "api_responses", "market_snapshots",
                            "feed_timings")) -> DataFrame:
    """Copies whole tables to target, replacing what it held, and reports what arrived.

    A copy whose content differs from its source raises an error.
    """
    target = target or new_run_dir(spark, "store")
    report = None
    for name in tables:
        source = read_table(spark, root, name)
        write_replace(source, f"{target}/{name}.parquet")
        copy = content(spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target}/{name}.parquet")).checkpoint()
        if copy.exceptAll(content(source)).count():
            raise RuntimeError(f"the copy of {name} differs from its source")
        row = copy.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "first_at", "last_at")
        report = row if report is None else report.unionByName(row)
    return report
