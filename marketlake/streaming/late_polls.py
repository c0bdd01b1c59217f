"""Snapshots of buckets whose ticker polls landed late.

The regular snapshot stream closes a bucket a minute after it ends. Where every
poll that prices a market landed later than that, this stream adds the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.numbers import number
from marketlake.functions.timecols import SNAPSHOT_SECONDS
from marketlake.operators import snapshots as sn
from marketlake.plans.common import latest_time
from marketlake.plans.snapshot_jobs import with_foreign_price
from marketlake.schemas import API_RESPONSES, SNAPSHOT_COLUMNS, SPOT_TICKER_BODY, TRADE_FRAMES, struct
from marketlake.sinks import insert_ignore
from marketlake.sources import responses as rsp
from marketlake.sources import trades as tr
from marketlake.streaming.jobs import read_stream, run_to_end

LANDED_POLLS = struct(("landing_id", T.LongType()), ("landed_at", T.TimestampType()), ("fetched_at", T.TimestampType()),
                      ("status", T.IntegerType()), ("body", T.StringType()))


def _seconds(column: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(column) + seconds * 1_000_000)


def _timed_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Rows that fulfil a condition, behind the watermark: naming the event time
    keeps Spark from filtering before it, so the other rows still move it."""
    return rows.where(F.when(condition, F.col("at")).isNotNull())


def late_prices(polls: DataFrame, late_seconds: int, poll_delay: str) -> DataFrame:
    """(market, w, price, landed_at): per bucket, the price of the polls that all landed late.

    Any poll moves the watermark, also one without prices. Only the latest fetch
    and the first and last landing are kept for a bucket, so neither the order of
    landing nor repeated rows matter.
    """
    # A poll tells the price of the bucket before the one in which it was made.
    timed = polls.withColumn("at", _seconds("fetched_at", -SNAPSHOT_SECONDS)).withWatermark("at", poll_delay)
    usable = _timed_where(timed, (F.col("status") == 200) & F.json_array_length("body").isNotNull())
    priced = (usable.select("landing_id", "landed_at", "fetched_at", "at", F.posexplode(F.from_json("body", SPOT_TICKER_BODY)).alias("place", "e"))
              .select("*", F.col("e.market").alias("market"), number("e.trade_price").alias("price"))
              .where("market is not null and price is not null"))
    best = (priced.groupBy("market", F.window("at", f"{SNAPSHOT_SECONDS} seconds").alias("w"))
            .agg(F.max_by("price", F.struct("fetched_at", "landing_id", "place")).alias("price"), F.min("landed_at").alias("landed_at")))
    return best.where(F.unix_micros("landed_at") > F.unix_micros("w.end") + late_seconds * 1_000_000)


def volumes_in_time(frames: DataFrame, late_seconds: int) -> DataFrame:
    """(market, w, volume): per bucket, trades first received by its closing time, each once.

    Keep-alive frames move the watermark too, so a quiet market holds nothing up.
    """
    trades = tr.parse_frames(frames).withColumn("at", F.coalesce("ts", "received_at"))
    trades = trades.withWatermark("at", f"{SNAPSHOT_SECONDS + late_seconds + 60} seconds")
    closing = (F.floor(F.col("tms") / (1000 * SNAPSHOT_SECONDS)) + 1) * SNAPSHOT_SECONDS + late_seconds
    in_time = F.col("reason").isNull() & (F.unix_micros("received_at") <= closing * 1_000_000)
    return (_timed_where(trades, in_time).dropDuplicatesWithinWatermark(["trade_id"])
            .groupBy("market", F.window("at", f"{SNAPSHOT_SECONDS} seconds").alias("w")).agg(F.sum("volume").alias("volume")))


def late_poll_snapshots(spark: SparkSession, frames_dir: str, polls_dir: str, responses_dir: str, markets: DataFrame,
                        checkpoint: str, table: str, late_seconds: int = 60, poll_delay: str = "1 hour",
                        state_partitions: int | None = None, every: str | None = None):
    """Adds snapshots of late polls to a table, each bucket once per market.

    Trades and polls are two streams whose rows come in any order. Each is summed
    up by bucket, and the two are joined once both watermarks have passed it: a
    bucket waits for polls up to poll_delay, counted from the newest poll seen.
    Rows are inserted by key, so a micro-batch repeated after a stop adds
    nothing. responses_dir holds the foreign price polls, markets the listed
    markets with their gecko_id. Unusable polls go to ``<table>_quarantine``.
    """
    polls = read_stream(spark, polls_dir, LANDED_POLLS)

    def reject(batch: DataFrame, _epoch: int) -> None:
        as_responses = batch.select(F.col("landing_id").alias("response_id"), F.lit("spot_a").alias("venue"),
                                    F.lit("ticker").alias("endpoint"), "status", "body")
        insert_ignore(batch.sparkSession, f"{table}_quarantine", rsp.load_quarantine(as_responses), ["response_id"])

    def write(batch: DataFrame, _epoch: int) -> None:
        sp = batch.sparkSession
        rows = batch.join(markets, "market").persist()
        last = latest_time(rows)
        if last is not None:
            responses = sp.read.schema(API_RESPONSES).parquet(responses_dir)
            rows_out = sn.with_amount(with_foreign_price(rows, rows.select("log_dt").distinct(), responses, last))
            rows_out = rows_out.select(F.lit("spot_a").alias("venue"), *SNAPSHOT_COLUMNS[1:], "landed_at", F.to_date("log_dt").alias("date"))
            insert_ignore(sp, table, rows_out, ["market", "log_dt"], ["date"])
        rows.unpersist()

    rejected = run_to_end(read_stream(spark, polls_dir, LANDED_POLLS).writeStream
                          .option("checkpointLocation", f"{checkpoint}/quarantine").foreachBatch(reject), state_partitions, every=every)
    volumes = volumes_in_time(read_stream(spark, frames_dir, TRADE_FRAMES), late_seconds)
    late = (late_prices(polls, late_seconds, poll_delay).join(volumes, ["market", "w"], "left")
            .select("market", F.col("w.start").alias("log_dt"), "price", "volume", "landed_at"))
    return [rejected, run_to_end(late.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/late")
                                 .foreachBatch(write), state_partitions, every=every)]
