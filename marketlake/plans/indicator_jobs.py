"""Moving-average and cross-signal jobs over the stored candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import indicators as ind
from marketlake.plans.common import earliest_time, latest_time, stored_candles
from marketlake.schemas import CANDLE_KEY, INDICATOR_PARTITIONS
from marketlake.sinks import month_of, upsert_table

MA_COLUMNS = [f"ma_{n}" for n in ind.HORIZONS]


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Nine time-range averages of the close for every candle of every series."""
    return ind.moving_averages(stored_candles(spark, root)).select(
        "venue", "grain", "market", "log_dt", *MA_COLUMNS)


def cross_signals(spark: SparkSession, root: str) -> DataFrame:
    """Golden and dead crosses of the 10- and 34-step averages per candle."""
    return ind.cross_signals(stored_candles(spark, root), horizons=(10, 34)).select(
        "venue", "grain", "market", "log_dt", "ma_10", "ma_34", "golden_cross_10_34", "dead_cross_10_34")


def previous_indicator(spark: SparkSession, root: str) -> DataFrame:
    """The 10- and 34-step averages one step earlier for every candle (0 when absent)."""
    ma = ind.moving_averages(stored_candles(spark, root), horizons=(10, 34), previous=("ma_10", "ma_34"))
    return ma.select(
        "venue", "grain", "market", "log_dt", "prev_ma_10", "prev_ma_34", "has_prev")


def moving_averages_asof(spark: SparkSession, root: str, venue: str = "spot_a", grain: str = "1h",
                         anchor=None) -> DataFrame:
    """The nine averages per market at one anchor (default: the latest slot)."""
    candles = stored_candles(spark, root, venue, grain)
    if anchor is None:
        anchor = latest_time(candles)
    if anchor is None:
        return ind.averages_at(candles, "1970-01-01 00:00:00", grain).limit(0)
    return ind.averages_at(candles, anchor, grain)


def _stored_indicators(spark: SparkSession, rows: DataFrame, target: str | None) -> DataFrame:
    """The indicator table after rows were upserted into it."""
    return upsert_table(spark, rows.withColumn("month", month_of("log_dt")), CANDLE_KEY, INDICATOR_PARTITIONS,
                        target=target, name="indicators").drop("month")


def indicator_replay(spark: SparkSession, root: str, venue: str = "spot_a", grain: str = "1h",
                     start=None, end=None, target: str | None = None) -> DataFrame:
    """Dense indicator history: the anchored job replayed at every slot.

    The result is upserted into an indicator table (``target``, default a
    fresh folder below the working root) and read back.
    """
    candles = stored_candles(spark, root, venue, grain)
    if start is None:
        start = earliest_time(candles)
    if end is None:
        end = latest_time(candles)
    if start is None or end is None:
        return ind.replay(candles, grain, "1970-01-01", "1970-01-01").limit(0)
    rows = ind.replay(candles, grain, start, end)
    return _stored_indicators(spark, rows, target)


def indicator_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Averages and cross flags for every stored candle, upserted by key."""
    rows = ind.indicators(stored_candles(spark, root))
    return _stored_indicators(spark, rows, target)


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """Which markets crossed, and when: indicator rows with their cross flags."""
    return ind.indicators(stored_candles(spark, root))


# DuckDB statements of the per-candle averages and flags. Every grain's step
# is scaled to 86400 units, so a horizon of N steps is a RANGE of
# N * 86400 - 1 units; sums are exact decimals, as in the jobs.
_DEDUP = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY venue, grain, market, log_dt
                                                      ORDER BY fetched_at DESC) AS rn FROM candles) WHERE rn = 1"""
_STEP = "CASE grain WHEN '5m' THEN 300 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 ELSE 86400 END"


def _ma_sql(n: int) -> str:
    frame = f"PARTITION BY venue, grain, market ORDER BY k RANGE BETWEEN {n * 86400 - 1} PRECEDING AND CURRENT ROW"
    return (f"(sum(trade_price::DECIMAL(38,18)) OVER ({frame}))::DOUBLE / "
            f"count(trade_price) OVER ({frame}) AS ma_{n}")


_KEYED = f"SELECT *, epoch(log_dt)::BIGINT * (86400 // {_STEP}) AS k, {_STEP} AS step FROM ({_DEDUP})"

MOVING_AVERAGES_SQL = (f"SELECT venue, grain, market, log_dt, "
                       + ", ".join(_ma_sql(n) for n in ind.HORIZONS) + f" FROM ({_KEYED})")

_PREVIOUS = f"""
SELECT *, CASE WHEN epoch(log_dt) - epoch(lag(log_dt) OVER s) = step THEN lag(ma_10) OVER s END AS p10,
          CASE WHEN epoch(log_dt) - epoch(lag(log_dt) OVER s) = step THEN lag(ma_34) OVER s END AS p34
FROM (SELECT venue, grain, market, log_dt, step, {_ma_sql(10)}, {_ma_sql(34)} FROM ({_KEYED}))
WINDOW s AS (PARTITION BY venue, grain, market ORDER BY log_dt)
"""

CROSS_SIGNALS_SQL = f"""
SELECT venue, grain, market, log_dt, ma_10, ma_34,
       CASE WHEN p10 < p34 AND ma_10 >= ma_34 THEN 1 ELSE 0 END::INTEGER AS golden_cross_10_34,
       CASE WHEN p10 > p34 AND ma_10 <= ma_34 THEN 1 ELSE 0 END::INTEGER AS dead_cross_10_34
FROM ({_PREVIOUS})
"""

PREVIOUS_INDICATOR_SQL = f"""
SELECT venue, grain, market, log_dt, coalesce(p10, 0.0) AS prev_ma_10, coalesce(p34, 0.0) AS prev_ma_34,
       p10 IS NOT NULL OR p34 IS NOT NULL AS has_prev
FROM ({_PREVIOUS})
"""

MOVING_AVERAGES_ASOF_SQL = f"""
WITH d AS (SELECT * FROM ({_DEDUP}) WHERE venue = 'spot_a' AND grain = '1h'),
a AS (SELECT max(log_dt) AS a FROM d)
SELECT venue, grain, market, (SELECT a FROM a) AS log_dt,
""" + ",\n".join(
    f"  (sum(trade_price::DECIMAL(38,18)) FILTER (WHERE epoch((SELECT a FROM a)) - epoch(log_dt) < {n * 3600}))::DOUBLE"
    f" / count(trade_price) FILTER (WHERE epoch((SELECT a FROM a)) - epoch(log_dt) < {n * 3600}) AS ma_{n}"
    for n in ind.HORIZONS) + """
FROM d WHERE log_dt <= (SELECT a FROM a) GROUP BY venue, grain, market
"""

INDICATOR_REPLAY_SQL = f"""
WITH d AS (SELECT venue, grain, market, log_dt, trade_price FROM ({_DEDUP}) WHERE venue = 'spot_a' AND grain = '1h'),
bounds AS (SELECT min(log_dt) AS s, max(log_dt) AS e FROM d),
firsts AS (SELECT venue, grain, market, min(log_dt) AS f FROM d GROUP BY ALL),
grid AS (SELECT venue, grain, market, unnest(generate_series(
             (SELECT s FROM bounds) + to_seconds(3600 * ceil((epoch(f) - epoch((SELECT s FROM bounds))) / 3600)::BIGINT),
             (SELECT e FROM bounds), INTERVAL 1 HOUR)) AS log_dt FROM firsts),
ev AS (SELECT venue, grain, market, log_dt, NULL::DOUBLE AS trade_price, true AS slot FROM grid
       UNION ALL SELECT venue, grain, market, log_dt, trade_price, false AS slot FROM d),
k AS (SELECT *, epoch(log_dt)::BIGINT * 24 AS k FROM ev),
m AS (SELECT venue, grain, market, log_dt, slot, """ + ", ".join(_ma_sql(n) for n in ind.HORIZONS) + """ FROM k),
s AS (SELECT * FROM m WHERE slot)
SELECT venue, grain, market, log_dt, """ + ", ".join(f"ma_{n}" for n in ind.HORIZONS) + """,
       CASE WHEN lag(ma_10) OVER w < lag(ma_34) OVER w AND ma_10 >= ma_34 THEN 1 ELSE 0 END::INTEGER
         AS golden_cross_10_34,
       CASE WHEN lag(ma_10) OVER w > lag(ma_34) OVER w AND ma_10 <= ma_34 THEN 1 ELSE 0 END::INTEGER
         AS dead_cross_10_34
FROM s WINDOW w AS (PARTITION BY venue, grain, market ORDER BY log_dt)
"""
