"""Tables that several loads write to, and odd number texts."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.numbers import number
from marketlake.schemas import CANDLE_COLUMNS
from marketlake.sinks import insert_ignore, read_if_exists, upsert


def candles(spark, day, grain="1d"):
    time = dt.datetime(2026, 11, day)
    return spark.createDataFrame([("perp_a", grain, "ZRTUSDT", time, 1.0, 2.0, 3.0, 0.5, 9.0, 9.0, time)],
                                 "venue string, grain string, market string, log_dt timestamp, opening_price double, trade_price double, "
                                 "high_price double, low_price double, volume double, amount double, fetched_at timestamp").select(*CANDLE_COLUMNS)


def test_keyed_writes_keep_partitions_without_a_value(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, None, "a"), (2, "x", "a")], "k int, p string, v string")
    upsert(spark, path, rows, ["k"], ["p"])
    upsert(spark, path, spark.createDataFrame([(3, None, "b"), (2, "x", "b")], "k int, p string, v string"), ["k"], ["p"])
    insert_ignore(spark, path, spark.createDataFrame([(3, None, "c"), (4, "y", "c")], "k int, p string, v string"), ["k"], ["p"])
    assert {r.k: r.v for r in read_if_exists(spark, path).collect()} == {1: "a", 2: "b", 3: "b", 4: "c"}


def test_only_plain_numbers_are_numbers(spark):
    texts = ["1.5", "-2e3", " 7 ", "NaN", "1d", "2F", "Infinity", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t"))).collect()
    assert [r[0] for r in got] == [1.5, -2000.0, 7.0] + [None] * 6
