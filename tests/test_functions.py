import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.numbers import korean_money, text_integer
from marketlake.functions.timecols import floor_time, poll_bucket


def test_poll_labels_previous_bucket(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 0, 0, 3),)], "t timestamp")
    assert df.select(poll_bucket("t")).first()[0] == dt.datetime(2024, 1, 1, 23, 59, 50)


def test_floor_is_half_open(spark):
    df = spark.createDataFrame([(0,), (9999,), (10000,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
    got = [r[0] for r in df.select(floor_time("t", 10)).collect()]
    base = dt.datetime(1970, 1, 1)
    assert got == [base, base, base + dt.timedelta(seconds=10)]


def test_korean_day_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 14),), (dt.datetime(2024, 1, 1, 15),)], "t timestamp")
    got = [r[0] for r in df.select(floor_time("t", 86400, 15 * 3600)).collect()]
    assert got == [dt.datetime(2023, 12, 31, 15), dt.datetime(2024, 1, 1, 15)]


def test_korean_money_units(spark):
    rows = [("1.5조원",), ("1.13억원",), ("1,200억원",), ("",), ("n/a",), ("35억원",), ("12345",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(korean_money("s")).collect()]
    assert got == [1500000000000, 113000000, 120000000000, None, None, 3500000000, 12345, None]


def test_comma_integers(spark):
    df = spark.createDataFrame([("5,000,000",), ("",), ("1.5",), ("x",)], "s string")
    assert [r[0] for r in df.select(text_integer("s")).collect()] == [5000000, None, None, None]
