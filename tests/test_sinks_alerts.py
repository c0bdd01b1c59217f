import datetime as dt

from marketlake.operators import alerts as al
from marketlake.operators.candles import rollup
from marketlake.session import new_run_dir
from marketlake.sinks import insert_ignore, upsert, upsert_columns

T = dt.datetime(2024, 1, 1)
ROW = "k string, d string, price double, volume double"


def _read(spark, path):
    return {(r.k): (r.price, r.volume) for r in spark.read.parquet(path).collect()}


def test_keyed_writes(spark):
    base = new_run_dir(spark, "test-sinks")
    stored = spark.createDataFrame([("a", "x", 1.0, 10.0)], ROW)
    incoming = spark.createDataFrame([("a", "x", 2.0, 20.0), ("b", "x", 3.0, 30.0)], ROW)
    for name in ("ignore", "upsert", "columns"):
        upsert(spark, f"{base}/{name}", stored, ["k"], ["d"])
    insert_ignore(spark, f"{base}/ignore", incoming, ["k"], ["d"])
    upsert(spark, f"{base}/upsert", incoming, ["k"], ["d"])
    upsert_columns(spark, f"{base}/columns", incoming, ["k"], ["price"], ["volume"], ["d"])
    assert _read(spark, f"{base}/ignore") == {"a": (1.0, 10.0), "b": (3.0, 30.0)}
    assert _read(spark, f"{base}/upsert") == {"a": (2.0, 20.0), "b": (3.0, 30.0)}
    assert _read(spark, f"{base}/columns") == {"a": (2.0, 10.0), "b": (3.0, 30.0)}
    # Reruns change nothing.
    insert_ignore(spark, f"{base}/ignore", incoming, ["k"], ["d"])
    upsert(spark, f"{base}/upsert", incoming, ["k"], ["d"])
    assert _read(spark, f"{base}/ignore") == {"a": (1.0, 10.0), "b": (3.0, 30.0)}
    assert _read(spark, f"{base}/upsert") == {"a": (2.0, 20.0), "b": (3.0, 30.0)}
    nulls = spark.createDataFrame([("a", "x", None, 20.0)], ROW)
    upsert_columns(spark, f"{base}/columns", nulls, ["k"], ["price"], ["volume"], ["d"])
    assert _read(spark, f"{base}/columns")["a"] == (None, 10.0)


def test_volatility_digest_line(spark):
    rows = [("AAAUSDT", T, 100.0, 105.0, 110.0, 100.0), ("BBBUSDT", T, 100.0, 100.0, 109.9, 100.0),
            ("CCCUSDT", T, 100.0, 100.0, 120.0, 0.0)]
    df = spark.createDataFrame(rows, "market string, log_dt timestamp, opening_price double, "
                                     "trade_price double, high_price double, low_price double")
    out = al.volatility_digest(al.volatility_hits(df)).collect()
    assert len(out) == 1 and out[0].hits == 1
    assert out[0].text == al.VOLATILITY_HEADER + "\nAAAUSDT) 10.0%, 5.0%"


def test_no_hits_no_digest(spark):
    df = spark.createDataFrame([("B", T, 100.0, 100.0, 109.9, 100.0)],
                               "market string, log_dt timestamp, opening_price double, trade_price double, "
                               "high_price double, low_price double")
    assert al.volatility_digest(al.volatility_hits(df)).count() == 0


def test_rollup_chains(spark):
    rows = [("v", "5m", "M", T + dt.timedelta(minutes=5 * i), 10.0 + i, 11.0 + i, 12.0 + i, 9.0 + i, 1.0, 2.0)
            for i in range(96)]
    five = spark.createDataFrame(rows, "venue string, grain string, market string, log_dt timestamp, "
                                       "opening_price double, trade_price double, high_price double, "
                                       "low_price double, volume double, amount double")
    direct = {r.log_dt: r for r in rollup(five, "4h").collect()}
    via = {r.log_dt: r for r in rollup(rollup(five, "1h").drop("parts"), "4h").collect()}
    assert direct.keys() == via.keys()
    for k in direct:
        d, v = direct[k], via[k]
        assert (d.opening_price, d.trade_price, d.high_price, d.low_price, d.volume, d.amount) == \
            (v.opening_price, v.trade_price, v.high_price, v.low_price, v.volume, v.amount)
