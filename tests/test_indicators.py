import datetime as dt

import pytest

from marketlake.operators import indicators as ind

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)
SCHEMA = "venue string, grain string, market string, log_dt timestamp, trade_price double"


def _candles(spark, rows):
    return spark.createDataFrame([("v", "1h", "M", T0 + h * H, p) for h, p in rows], SCHEMA)


def test_time_range_not_rows(spark):
    out = ind.moving_averages(_candles(spark, [(0, 10.0), (1, 20.0), (10, 60.0)]), horizons=(10,))
    assert [r.ma_10 for r in out.orderBy("log_dt").collect()] == [10.0, 15.0, 40.0]


def test_asof_empty_horizon_is_null(spark):
    out = ind.averages_at(_candles(spark, [(0, 10.0)]), T0 + 15 * H, "1h").first()
    assert out.ma_10 is None and out.ma_20 == 10.0


def test_candles_after_anchor_ignored(spark):
    out = ind.averages_at(_candles(spark, [(0, 10.0), (5, 30.0)]), T0 + 2 * H, "1h").first()
    assert out.ma_10 == 10.0


@pytest.mark.parametrize("prev,now,golden,dead", [
    ((9.0, 10.0), (10.0, 10.0), 1, 0),
    ((11.0, 10.0), (10.0, 10.0), 0, 1),
    ((10.0, 10.0), (11.0, 10.0), 0, 0),
])
def test_cross_flags(spark, prev, now, golden, dead):
    df = spark.createDataFrame([("v", "1h", "M", T0, *prev), ("v", "1h", "M", T0 + H, *now)],
                               SCHEMA.replace("trade_price double", "ma_10 double, ma_34 double"))
    last = ind.with_cross_signals(df).orderBy("log_dt").collect()[-1]
    assert (last.golden_cross_10_34, last.dead_cross_10_34) == (golden, dead)


def test_cross_needs_adjacent_row(spark):
    df = spark.createDataFrame([("v", "1h", "M", T0, 9.0, 10.0), ("v", "1h", "M", T0 + 2 * H, 11.0, 10.0)],
                               SCHEMA.replace("trade_price double", "ma_10 double, ma_34 double"))
    rows = ind.with_cross_signals(df).collect()
    assert all(r.golden_cross_10_34 == 0 and r.dead_cross_10_34 == 0 for r in rows)


def test_replay_fills_idle_slots_and_matches_asof(spark):
    c = _candles(spark, [(0, 10.0), (1, 20.0), (4, 60.0)])
    dense = ind.replay(c, "1h", T0, T0 + 5 * H).orderBy("log_dt").collect()
    assert [r.log_dt for r in dense] == [T0 + i * H for i in range(6)]
    for r in dense:
        at = ind.averages_at(c, r.log_dt, "1h").first()
        assert r.ma_10 == at.ma_10 and r.ma_800 == at.ma_800


def test_incremental_equals_full(spark):
    rows = [(h, float(100 + (h * 37) % 11)) for h in range(60)]
    full = {r.log_dt: (r.ma_10, r.ma_34) for r in ind.moving_averages(_candles(spark, rows), (10, 34)).collect()}
    tail = ind.moving_averages(_candles(spark, rows[59 - 35:]), (10, 34)).collect()
    for r in tail:
        if r.log_dt >= T0 + 59 * H:
            assert (r.ma_10, r.ma_34) == full[r.log_dt]


def _gappy(spark):
    rows, h = [], 0
    for i in range(300):
        h += 1 if i % 17 else 40
        rows.append(("v", "1h", "M", T0 + h * H, float(100 + (i * 37) % 23)))
    rows += [("v", "5m", "N", T0 + dt.timedelta(minutes=5 * i), float(i % 7)) for i in range(200)]
    return spark.createDataFrame(rows, SCHEMA)


def test_chunked_windows_equal_whole_series(spark):
    c = _gappy(spark)
    cols = ["market", "log_dt", "ma_10", "ma_34", "prev_ma_10", "prev_ma_34", "has_prev"]

    def run(chunk):
        out = ind.moving_averages(c, (10, 34), previous=("ma_10", "ma_34"), chunk_steps=chunk)
        return sorted(tuple(r) for r in out.select(*cols).collect())

    whole = run(100000)
    assert len(whole) == 500
    assert run(35) == whole and run(60) == whole


def test_chunked_replay_equals_whole_series(spark):
    c = _gappy(spark).where("grain = '1h'")

    def run(chunk):
        return sorted(tuple(r) for r in ind.replay(c, "1h", T0 + 50 * H, T0 + 700 * H, (10, 34),
                                                   chunk_steps=chunk).collect())

    assert run(35) == run(100000)
