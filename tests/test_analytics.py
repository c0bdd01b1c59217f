import datetime as dt
import math

import numpy as np
import pandas as pd

from marketlake.operators import analytics as an

T0 = dt.datetime(2024, 1, 1)


def test_quadratic_hand_case(spark):
    pts = spark.createDataFrame([("M", t, y) for t, y in zip(range(1, 5), [1.0, 4.0, 9.0, 16.0])],
                                "market string, t int, y double")
    r = an.quadratic_fit(pts).first()
    assert r.n == 4 and abs(r.a - 1) < 1e-12 and abs(r.b) < 1e-12 and abs(r.c) < 1e-12


def test_quadratic_matches_polyfit_and_short_series(spark):
    rng = np.random.default_rng(7)
    y = rng.normal(1, 0.1, 50).cumsum()
    rows = [("M", i + 1, float(v)) for i, v in enumerate(y)] + [("S", 1, 1.0), ("S", 2, 2.0)]
    fits = {r.market: r for r in an.quadratic_fit(spark.createDataFrame(rows, "market string, t int, y double")).collect()}
    a, b, c = np.polyfit(np.arange(1, 51), y, 2)
    m = fits["M"]
    assert np.allclose([m.a, m.b, m.c], [a, b, c], rtol=1e-9, atol=1e-9)
    assert fits["S"].a is None and fits["S"].b is None and fits["S"].c is None


def test_rebase_first_close(spark):
    df = spark.createDataFrame([("M", T0 + dt.timedelta(days=d), p) for d, p in [(0, 2.0), (1, 8.0), (5, 18.0)]],
                               "market string, log_dt timestamp, trade_price double")
    rows = an.rebase(df).orderBy("log_dt").collect()
    assert [(r.t, r.y) for r in rows] == [(1, 1.0), (2, 4.0), (3, 9.0)]


def test_rolling_twelve(spark):
    df = spark.createDataFrame([("M", T0 + dt.timedelta(seconds=10 * i), float(i + 1)) for i in range(12)],
                               "market string, log_dt timestamp, volume double")
    rows = an.rolling_stats(df, ["market"], "log_dt", "volume").orderBy("log_dt").collect()
    assert all(r.mean_12 is None for r in rows[:11])
    assert rows[11].mean_12 == 6.5 and abs(rows[11].std_12 - math.sqrt(13)) < 1e-12


def _rolling_brute(rows, size=12):
    pdf = pd.DataFrame(rows, columns=["market", "log_dt", "volume"]).sort_values(["log_dt"])
    out = {}
    for market, g in pdf.groupby("market", dropna=False, sort=False):
        vals = g["volume"].tolist()
        for i, t in enumerate(g["log_dt"]):
            frame = vals[max(0, i - size + 1): i + 1]
            ok = len(frame) == size and all(v is not None and not math.isnan(v) for v in frame)
            out[(None if pd.isna(market) else market, t)] = (
                float(np.mean(frame)) if ok else None, float(np.std(frame, ddof=1)) if ok else None)
    return out


def test_rolling_chunks_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    # Irregular gaps make chunks of 0..30 rows, so halos span several sparse chunks.
    for market in ["HOT", "B", None]:
        t = T0
        for _ in range(400 if market == "HOT" else 60):
            t += dt.timedelta(seconds=int(rng.choice([10, 10, 30, 200, 900])))
            v = None if rng.random() < 0.03 else float(rng.integers(0, 50))
            rows.append((market, t, v))
    df = spark.createDataFrame(rows, "market string, log_dt timestamp, volume double")
    want = _rolling_brute(rows)
    for chunk in (60, 300, 86400):
        got = an.rolling_stats(df, ["market"], "log_dt", "volume", chunk_seconds=chunk).collect()
        assert len(got) == len(rows)
        for r in got:
            m, s = want[(r.market, r.log_dt)]
            assert (r.mean_12 is None) == (m is None) and (r.std_12 is None) == (s is None)
            if m is not None:
                assert abs(r.mean_12 - m) < 1e-9 and abs(r.std_12 - s) < 1e-9
    latest = {r.market: r for r in an.rolling_stats_latest(df, ["market"], "log_dt", "volume").collect()}
    for market in ["HOT", "B", None]:
        t_last = max(t for mk, t, _ in rows if mk == market)
        m, s = want[(market, t_last)]
        assert latest[market].mean_12 == m or abs(latest[market].mean_12 - m) < 1e-9


def test_surge_skips_nulls(spark):
    vals = [1.0, None, 2.0, 3.0, 8.0]
    df = spark.createDataFrame([("M", T0 + dt.timedelta(seconds=10 * i), v) for i, v in enumerate(vals)],
                               "market string, log_dt timestamp, volume double")
    assert an.surge(df, ["market"], "log_dt", "volume").first().surge_ratio == 4.0


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(3)
    times = [T0 + dt.timedelta(hours=h) for h in range(40)]
    rows = []
    for m in ["A", "B", "C"]:
        for t in times:
            if rng.random() < 0.85:
                rows.append((m, t, float(1e6 + rng.normal(0, 5))))
    rows += [("K", t, 5.0) for t in times[:10]]  # constant market: no variance
    df = spark.createDataFrame(rows, "market string, log_dt timestamp, x double")
    got = {(r.market_a, r.market_b): (r.n, r.corr) for r in an.pairwise_correlation(df, 3600 * 7).collect()}
    wide = pd.DataFrame(rows, columns=["m", "t", "x"]).pivot(index="t", columns="m", values="x")
    for a, b in [("A", "B"), ("A", "C"), ("B", "C")]:
        both = wide[[a, b]].dropna()
        n, corr = got[(a, b)]
        assert n == len(both) and abs(corr - both[a].corr(both[b])) < 1e-9
    assert got[("A", "K")][1] is None


def test_feed_latency_blocks(spark):
    rows = [("f", s, s / 100.0, 0.01, 0.02, 0.03) for s in range(1, 2501)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "feed string, seq long, elapsed double, recv_time double, "
                                     "process_time double, total_time double")
    out = an.feed_latency(df).orderBy("block_end").collect()
    assert [r.block_end for r in out] == [1000, 2000]
    assert abs(out[1].msgs_per_sec - 100.0) < 1e-9 and abs(out[0].avg_total - 0.03) < 1e-12


def test_rebase_positions_cross_sparse_chunks(spark):
    rng = np.random.default_rng(5)
    rows, t = [], T0
    for i in range(150):
        t += dt.timedelta(hours=int(rng.choice([1, 5, 30, 80])))
        rows.append(("M" if i % 3 else "K", t, float(1 + i % 9)))
    df = spark.createDataFrame(rows, "market string, log_dt timestamp, trade_price double")
    pdf = pd.DataFrame(rows, columns=["market", "log_dt", "trade_price"]).sort_values("log_dt")
    pdf["t"] = pdf.groupby("market").cumcount() + 1
    pdf["y"] = pdf["trade_price"] / pdf.groupby("market")["trade_price"].transform("first")
    want = sorted((m, ts.to_pydatetime(), int(tt), float(y)) for m, ts, tt, y in pdf[["market", "log_dt", "t", "y"]].itertuples(index=False))
    got = sorted((r.market, r.log_dt, r.t, r.y) for r in an.rebase(df).collect())
    assert got == want
    hourly = sorted((r.market, r.log_dt, r.t) for r in
                    an.row_positions(df, ["market"], "log_dt", chunk_seconds=3600).collect())
    assert hourly == [(m, ts, tt) for m, ts, tt, _ in want]


def test_exact_median_brute_force(spark):
    rng = np.random.default_rng(9)
    rows = []
    for g, n in [("even", 400), ("odd", 401), ("ties", 300), ("one", 1)]:
        for _ in range(n):
            v = float(rng.integers(0, 5)) if g == "ties" else float(rng.normal(100, 30))
            rows.append((g, None if rng.random() < 0.05 else v))
    rows += [("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    # A small sketch accuracy forces a narrow bracket, so the ranks come from the counted part.
    for accuracy in (50, 100000):
        got = {r.g: r.x for r in an.exact_median(df, ["g"], "x", accuracy=accuracy).collect()}
        for g in ["even", "odd", "ties", "one"]:
            vals = [v for k, v in rows if k == g and v is not None]
            assert abs(got[g] - float(np.median(vals))) < 1e-9, (g, accuracy)
        assert "nulls" not in got


def test_median_profile_matches_pandas(spark):
    rng = np.random.default_rng(4)
    rows = [("M" if i % 4 else "N", T0 + dt.timedelta(hours=i), *[float(x) for x in rng.integers(1, 20, 6)])
            for i in range(120)]
    cols = ["opening_price", "trade_price", "high_price", "low_price", "volume", "amount"]
    df = spark.createDataFrame(rows, "market string, log_dt timestamp, " + ", ".join(f"{c} double" for c in cols))
    got = {r.market: r for r in an.median_profile(df).collect()}
    pdf = pd.DataFrame(rows, columns=["market", "log_dt", *cols])
    pdf["price_range"] = (1 - pdf["high_price"] / pdf["low_price"]).abs()
    want = pdf.groupby("market")[cols + ["price_range"]].median()
    for m in ["M", "N"]:
        for c in cols + ["price_range"]:
            assert abs(getattr(got[m], c) - want.loc[m, c]) < 1e-12, (m, c)
