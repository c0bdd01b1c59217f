"""Positions, forecasts and episodes against plain loops over stored and random series."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.operators import backtests, indicators
from marketlake.operators.episodes import episodes
from marketlake.plans import backtest_jobs
from marketlake.plans.common import stored_candles

START = dt.datetime(2026, 3, 1)
SERIES = ["venue", "grain", "market"]


def positions_by_loop(signals: pd.DataFrame) -> list:
    found = []
    for series, rows in signals.sort_values("log_dt").groupby(SERIES):
        entry = None
        for row in rows.itertuples():
            if row.golden_cross_10_34 and entry is None:
                entry = row
            elif row.dead_cross_10_34 and entry is not None:
                found.append((*series, entry.log_dt, entry.trade_price, row.log_dt, row.trade_price))
                entry = None
        if entry is not None:
            found.append((*series, entry.log_dt, entry.trade_price, None, None))
    return sorted(found, key=str)


def test_positions_follow_the_crosses(spark, sf001):
    signals = indicators.cross_signals(stored_candles(spark, sf001, "spot_a"), horizons=(10, 34))
    rows = backtest_jobs.cross_strategy_backtest(spark, sf001).where("venue = 'spot_a'").collect()
    got = sorted(((r.venue, r.grain, r.market, pd.Timestamp(r.entry_at), r.entry_price,
                   r.exit_at and pd.Timestamp(r.exit_at), r.exit_price) for r in rows), key=str)
    assert got == positions_by_loop(signals.select(*SERIES, "log_dt", "trade_price", "golden_cross_10_34", "dead_cross_10_34").toPandas())
    assert all(r.profit == pytest.approx(r.exit_price / r.entry_price - 1) for r in rows if r.exit_at)


def test_crosses_in_any_order(spark):
    # Crosses made up for the test: several of one kind in a row, a dead one first, a free entry.
    made = random.Random(5)
    rows = [("v", "1h", f"M{m}", START + dt.timedelta(hours=h), float(h % 7), *made.choice([(1, 0), (0, 1), (0, 0)]))
            for m in range(6) for h in range(80)]
    signals = spark.createDataFrame(rows, "venue string, grain string, market string, log_dt timestamp, trade_price double, "
                                          "golden_cross_10_34 int, dead_cross_10_34 int")
    got = backtests.cross_positions(signals).collect()
    assert sorted(((*r[:3], pd.Timestamp(r[3]), r[4], r[5] and pd.Timestamp(r[5]), r[6]) for r in got), key=str) == positions_by_loop(signals.toPandas())
    assert all(r.profit is None for r in got if r.entry_price == 0)


def test_forecasts_equal_a_fit_of_each_window(spark, sf001):
    closes = stored_candles(spark, sf001, "perp_a", "1d").select("market", "log_dt", "trade_price").toPandas()
    got = {r.market: r for r in backtest_jobs.trend_forecast_backtest(spark, sf001).collect()}
    expected = 0
    for market, rows in closes.sort_values("log_dt").groupby("market"):
        y = rows["trade_price"].to_numpy()
        if len(y) <= 200:
            continue
        expected += 1
        forecast = np.array([np.polyval(np.polyfit(np.arange(1, 201), y[i - 200:i], 2), 201) for i in range(200, len(y))])
        now, before = y[200:], y[199:-1]
        assert got[market].forecasts == len(now)
        assert got[market].trend_error == pytest.approx(np.mean(np.abs(forecast - now) / now), rel=1e-6)
        assert got[market].naive_error == pytest.approx(np.mean(np.abs(before - now) / now), rel=1e-6)
        assert got[market].hit_rate == pytest.approx(np.mean((forecast - before) * (now - before) > 0))
    assert len(got) == expected > 0


def test_episodes_end_at_gaps_and_go_on_over_midnight(spark):
    # Seconds around midnight at which the made-up states hold.
    midnight = dt.datetime(2026, 3, 2)
    times = {"up": [-30, -20, -10, 0, 10, 40, 50], "down": [20, 30]}
    rows = [("M", state, midnight + dt.timedelta(seconds=s), float(s)) for state, seconds in times.items() for s in seconds]
    peak = (F.max("x"), F.max("peak"))
    found = episodes(spark.createDataFrame(rows, "market string, state string, log_dt timestamp, x double"), ["market"], "state", 10, peak=peak)
    got = {(r.state, (r.start_at - midnight).total_seconds(), (r.end_at - midnight).total_seconds(), r.buckets, r.peak) for r in found.collect()}
    assert got == {("up", -30, 10, 5, 10.0), ("up", 40, 50, 2, 50.0), ("down", 20, 30, 2, 30.0)}


def test_arbitrage_equals_a_loop(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/market_snapshots.parquet").dropna(subset="price").drop_duplicates(["venue", "market", "log_dt"])
    wide = rows[rows.price > 0].pivot(index=["market", "log_dt"], columns="venue", values="price").dropna().sort_index()
    found, last = [], None
    for (market, time), gap in (wide.spot_b / wide.spot_a - 1).items():
        side = 0 if abs(gap) < 0.01 else 1 if gap > 0 else -1
        if side and last and last[:2] == [market, side] and time - last[3] == pd.Timedelta(seconds=10):
            last[3], last[4], last[5] = time, last[4] + 1, max(last[5], gap, key=abs)
        elif side:
            last = [market, side, time, time, 1, gap]
            found.append(last)
        else:
            last = None
    got = backtest_jobs.venue_arbitrage(spark, sf001).toPandas()
    got = sorted((r.market, 1 if r.buy_venue == "spot_a" else -1, r.start_at, r.end_at, r.buckets, round(r.peak_gap, 12)) for r in got.itertuples())
    naive = [(m, s, a.tz_localize(None), b.tz_localize(None), n, round(g, 12)) for m, s, a, b, n, g in found]
    assert got == sorted(naive) and got
