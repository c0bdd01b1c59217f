"""Jobs on tiny tables written by the tests."""

import datetime as dt

from marketlake.operators.incremental import newer_than_stored
from marketlake.plans import snapshot_jobs
from marketlake.schemas import CANDLES, MARKET_SNAPSHOTS

T = dt.datetime(2024, 1, 1)
H = dt.timedelta(hours=1)


def _candle(market, hour, close=1.0, venue="v", grain="1h"):
    return (venue, grain, market, T + hour * H, close, close, close, close, 1.0, 1.0, T + hour * H)


def test_high_water_rules(spark):
    stored = spark.createDataFrame([_candle("A", 10), _candle("B", 8)], CANDLES)
    fetched = spark.createDataFrame([_candle("A", 10), _candle("A", 11), _candle("B", 9), _candle("C", 7)], CANDLES)
    per_series = {(r.market, r.log_dt.hour) for r in newer_than_stored(fetched, stored).collect()}
    assert per_series == {("A", 11), ("B", 9), ("C", 7)}
    global_ = {(r.market, r.log_dt.hour) for r in newer_than_stored(fetched, stored, ["venue", "grain"]).collect()}
    assert global_ == {("A", 11)}


def test_momentum_report(spark, tmp_path):
    snaps = [("spot_b", T + dt.timedelta(seconds=s), "KRW-A", p, None, None, None)
             for s, p in [(0, 90.0), (10, 100.0), (20, 120.0)]]
    snaps.append(snaps[-1])
    spark.createDataFrame(snaps, MARKET_SNAPSHOTS).write.parquet(str(tmp_path / "market_snapshots.parquet"))
    days = [("spot_b", "1d", "KRW-A", T - dt.timedelta(days=d), c, c, c, c, 1.0, 1.0, T)
            for d, c in [(1, 60.0), (0, 100.0)]]
    spark.createDataFrame(days, CANDLES).write.parquet(str(tmp_path / "candles.parquet"))
    r = snapshot_jobs.momentum_report(spark, str(tmp_path)).first()
    assert (r.baseline_price, r.latest_price, r.price_ratio) == (100.0, 120.0, 1.2)
    assert r.ma_200 == 80.0 and r.diff_200 == 1.5
