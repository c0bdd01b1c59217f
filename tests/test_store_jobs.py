"""Booked loads, moving the store, the capture audit and feed messages."""

import datetime as dt
import json

import pytest

from marketlake.operators import alerts
from marketlake.plans import backtest_jobs, store_jobs
from marketlake.schemas import API_RESPONSES, CANDLES, TABLE_SCHEMAS
from marketlake.sinks import read_if_exists

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def hours(n):
    return START + dt.timedelta(hours=n)


def response(number, at, market, slots, grain="1h", venue="perp_a", body=None):
    """A candle response made up for the test: slots are hours after the start."""
    data = [[str(int(hours(h).timestamp()) * 1000), "1", "2", "1", "1", "3", "4"] for h in slots]
    return (number, venue, f"candles/{grain}", market, at, 200, "application/json",
            body or json.dumps({"code": "00000", "msg": "success", "data": data}))


@pytest.fixture
def folder(spark, tmp_path):
    candles = [("perp_a", "1h", "ZRTUSDT", hours(h), 1.0, 1.0, 2.0, 1.0, 3.0, 4.0, hours(h + 1)) for h in (-3, -2, -2)]
    responses = [response(1, hours(1.1), "ZRTUSDT", [-2, -1, 0]), response(1, hours(1.1), "ZRTUSDT", [-2, -1, 0]),
                 response(2, hours(1.2), "VELUSDT", [0]), response(3, hours(2.5), "ZRTUSDT", [-3, 0, 1]),
                 response(4, hours(2.6), "ZRTUSDT", [], body='{"code":"00000","data":{"a":1}}')]
    spark.createDataFrame(candles, CANDLES).write.parquet(str(tmp_path / "candles.parquet"))
    spark.createDataFrame(responses, API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    return str(tmp_path)


def booked(frame):
    return sorted((r.load_at.astimezone(dt.timezone.utc).hour, r.fetched, r.added, r.skipped, r.stored) for r in frame.collect())


def test_loads_are_booked_once_and_survive_a_stop(spark, folder, tmp_path, monkeypatch):
    expected = [(1, 4, 3, 1, 5), (2, 3, 1, 2, 6)]
    target = str(tmp_path / "t")
    write, writes = store_jobs.replace_partitions, []

    def stopping(rows, path, parts):
        write(rows, path, parts)
        writes.append(path)
        if len(writes) in (3, 6):  # behind the marks of the first load, and then of its ledger
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(store_jobs, "replace_partitions", stopping)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            store_jobs.candle_load_ledger(spark, folder, target)
    monkeypatch.setattr(store_jobs, "replace_partitions", write)
    assert booked(store_jobs.candle_load_ledger(spark, folder, target)) == expected
    assert booked(store_jobs.candle_load_ledger(spark, folder, target)) == expected
    table = read_if_exists(spark, f"{target}/candles")
    assert table.count() == table.select("venue", "grain", "market", "log_dt").distinct().count() == 6
    assert [(r.response_id, r.reason) for r in read_if_exists(spark, f"{target}/quarantine").collect()] == [(4, "wrong_shape")]


def test_every_table_arrives_whole(spark, sf001, tmp_path):
    target = str(tmp_path / "copy")
    for _ in range(2):
        report = {r.table_name: r for r in store_jobs.store_migration(spark, sf001, target).collect()}
    assert len(report) == 7
    for name, row in report.items():
        source = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf001}/{name}.parquet")
        assert (row.row_count, row.distinct_rows) == (source.count(), source.distinct().count())
        assert (row.first_at is None) == ("log_dt" not in source.columns)


def test_content_tells_nulls_and_repeated_rows_apart(spark):
    def content(rows):
        return store_jobs.content(spark.createDataFrame(rows, "a string, b string")).first()

    assert (content([]).row_count, content([]).distinct_rows) == (0, 0)
    rows = content([("x", None), (None, "x"), ("x", None)])
    assert (rows.row_count, rows.distinct_rows) == (3, 2)
    assert rows.check_sum != content([("x", None), (None, "x"), (None, "x")]).check_sum


def test_capture_leaves_out_slots_fetched_too_early(spark, tmp_path):
    # Trades and candles made up for the test; slot 0 was fetched before and after its end, slot 5 only before.
    def trade(number, second, volume):
        body = {"ty": "trade", "cd": "KRW-ZRT", "tp": 1.0, "tv": volume, "ab": "BID", "tms": int(START.timestamp() + second) * 1000, "sid": number}
        return number, START + dt.timedelta(seconds=second + 1), "KRW-ZRT", json.dumps(body)

    def fetched(number, minute, slots):
        body = [{"market": "KRW-ZRT", "candle_date_time_utc": (START + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S"), "opening_price": 1,
                 "high_price": 1, "low_price": 1, "trade_price": 1, "candle_acc_trade_price": 1, "candle_acc_trade_volume": v} for m, v in slots]
        return response(number, START + dt.timedelta(minutes=minute), "KRW-ZRT", [], "5m", "spot_a", json.dumps(body))

    frames = [trade(1, 10, 2.0), trade(1, 10, 2.0), trade(2, 20, 1.0), trade(3, 610, 5.0)]
    spark.createDataFrame(frames, TABLE_SCHEMAS["trade_frames"]).write.parquet(str(tmp_path / "trade_frames.parquet"))
    responses = [fetched(1, 4, [(0, 1.0)]), fetched(2, 8, [(0, 4.0), (5, 7.0)]), fetched(3, 30, [(15, 9.0)])]
    spark.createDataFrame(responses, API_RESPONSES).write.parquet(str(tmp_path / "api_responses.parquet"))
    got = [tuple(r)[2:] for r in backtest_jobs.trade_capture_audit(spark, str(tmp_path)).orderBy("log_dt").collect()]
    assert got == [(2, 3.0, 4.0, 0.75), (1, 5.0, None, None)]


def test_quiet_hours_get_a_message_too(spark):
    rows = [("perp_a", "1h", m, hours(h), 100.0, 105.0, high, 100.0, 1.0, 1.0, hours(h)) for m, h, high in
            (("B", 1, 120.0), ("A", 1, 110.0), ("A", 2, 101.0))]
    got = alerts.volatility_messages(spark.createDataFrame(rows, CANDLES), "image", "link").orderBy("log_dt").collect()
    assert [(r.hits, r.description) for r in got] == [(2, "A) 10.0%, 5.0%\nB) 20.0%, 5.0%"), (0, "")]
    for row in got:
        content = json.loads(row.payload)["content"]
        assert (content["title"], content["description"]) == (row.title, row.description)
        assert content["link"] == {"web_url": "link", "mobile_web_url": "link"} and content["image_url"] == "image"
