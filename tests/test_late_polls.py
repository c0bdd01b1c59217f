"""Buckets whose polls landed late, whatever the order of landing and after stops."""

import datetime as dt
import json

import pytest

from marketlake.schemas import API_RESPONSES, TRADE_FRAMES
from marketlake.sinks import read_if_exists
from marketlake.streaming import late_polls

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def poll(number, fetched, landed, price, status=200):
    """A poll made up for the test; it prices the bucket before its own."""
    return number, at(landed), at(fetched), status, json.dumps([{"market": "KRW-ZRT", "trade_price": price}])


def trade(number, second, received, volume):
    payload = {"ty": "trade", "cd": "KRW-ZRT", "tp": 1.0, "tv": volume, "ab": "BID", "tms": int(START.timestamp() + second) * 1000, "sid": number}
    return number, at(received), "KRW-ZRT", json.dumps(payload)


# Bucket 0: both polls late, the later fetch counts. Bucket 10: one poll in time. Bucket 20: late, without trades.
POLLS = [poll(1, 12, 100, 7.0), poll(2, 15, 300, 8.0), poll(2, 15, 300, 8.0), poll(3, 22, 23, 9.0), poll(4, 24, 400, 9.5),
         poll(5, 31, 500, 3.0), poll(6, 33, 501, 4.0, status=502)]
TRADES = [trade(1, 5, 6, 2.0), trade(1, 5, 60, 2.0), trade(2, 6, 69, 1.0), trade(3, 7, 90, 50.0)]
CLOSING = [[(90 + n, at(90000), at(90000), 200, "[]")] for n in (1, 2)], [[(90 + n, at(90000), None, '{"status":"UP"}')] for n in (1, 2)]


@pytest.mark.parametrize("polls", [[POLLS], [[p] for p in reversed(POLLS)]])
def test_late_buckets_are_written_once(spark, tmp_path, monkeypatch, polls):
    folders = {name: str(tmp_path / name) for name in ("frames", "polls", "responses", "checkpoint", "table")}

    def land(name, schema, files):
        for rows in files:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folders[name])

    foreign = [(1, "spot_a", "simple/price", "zrt", at(5), 200, "application/json", '{"zrt":{"krw":6.5}}')]
    land("responses", API_RESPONSES, [foreign])
    land("polls", late_polls.LANDED_POLLS, [*polls, *CLOSING[0]])
    land("frames", TRADE_FRAMES, [TRADES, *CLOSING[1]])
    markets = spark.createDataFrame([("KRW-ZRT", "zrt")], "market string, gecko_id string")
    insert, stops = late_polls.insert_ignore, [True, False]

    def stopping(sp, path, *args):
        insert(sp, path, *args)
        if path == folders["table"] and stops.pop(0):
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(late_polls, "insert_ignore", stopping)

    def run():
        late_polls.late_poll_snapshots(spark, folders["frames"], folders["polls"], folders["responses"], markets,
                                       folders["checkpoint"], folders["table"], state_partitions=2)

    with pytest.raises(Exception, match="stopped by the test"):
        run()
    run()
    rows = read_if_exists(spark, folders["table"]).orderBy("log_dt").collect()
    got = [((r.log_dt.astimezone(dt.timezone.utc) - START).total_seconds(), r.price, r.volume, r.amount, r.price_foreign,
            (r.landed_at.astimezone(dt.timezone.utc) - START).total_seconds()) for r in rows]
    assert got == [(0, 8.0, 3.0, 24.0, 6.5, 100), (20, 3.0, None, None, 6.5, 500)]
    assert [(r.response_id, r.reason) for r in read_if_exists(spark, f"{folders['table']}_quarantine").collect()] == [(6, "http_status")]
