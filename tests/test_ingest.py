import datetime as dt

from marketlake.plans import candle_jobs
from marketlake.sources import decoders as dec
from marketlake.sources import responses as rsp

T = dt.datetime(2024, 1, 2, 0, 0, 3)
RESP = "response_id long, venue string, endpoint string, request_key string, fetched_at timestamp, " \
       "status int, content_type string, body string"


def test_response_reasons(spark):
    # Made-up responses covering each rejection rule.
    rows = [
        (1, "v", "e", "k", T, 429, None, '{"error":{"name":"too_many_requests"}}'),
        (2, "v", "e", "k", T, 200, "text/html", "<html>bad</html>"),
        (3, "v", "e", "k", T, 200, None, ""),
        (4, "v", "e", "k", T, 200, None, '{"name":"error","message":"x"}'),
        (5, "v", "e", "k", T, 200, None, '{"code":"40001","data":null}'),
        (6, "v", "e", "k", T, 200, None, '{"code":"00000","data":null}'),
        (7, "v", "e", "k", T, 200, None, '[{"market":"KRW-A"}]'),
        (8, "v", "e", "k", T, 200, None, None),
        (8, "v", "e", "k", T, 200, None, None),
    ]
    df = spark.createDataFrame(rows, RESP)
    got = {r.response_id: r.reason for r in rsp.with_reason(rsp.distinct_responses(df)).collect()}
    assert got == {1: "http_status", 2: "not_json", 3: "empty_body", 4: "error_object", 5: "error_code",
                   6: "no_data", 7: None, 8: "empty_body"}
    counts = rsp.ingest_counts(df).first()
    assert (counts.total, counts.ok, counts.failed) == (8, 1, 7)


def test_futures_candle_sample(spark):
    body = '{"code":"00000","data":[["1704067200000","100","110","95","105","2","205"],["x","1","1","1","1","1","1"]]}'
    df = spark.createDataFrame([(1, "perp_a", "candles/1h", "AAAUSDT", T, 200, None, body)], RESP)
    rows = dec.futures_candles(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.opening_price, r.trade_price, r.high_price, r.low_price, r.market, r.grain) == \
        (100.0, 105.0, 110.0, 95.0, "AAAUSDT", "1h")


def test_spot_ticker_labels_and_later_element(spark):
    body = '[{"market":"KRW-A","trade_price":1.0},{"market":"KRW-A","trade_price":"2.5"},{"market":null}]'
    df = spark.createDataFrame([(1, "spot_a", "ticker", None, T, 200, None, body)], RESP)
    r = dec.spot_tickers(df).collect()
    assert len(r) == 1 and r[0].price == 2.5 and r[0].log_dt == dt.datetime(2024, 1, 1, 23, 59, 50)


def test_supply_and_coin_info(spark):
    supply = ('{"data":{"market_data":{"max_supply":"5,000,000","coin_market_cap":'
              '{"market_cap":"1.13억원","circulating_supply":"4,200,000"}}}}')
    info = '{"status":"0000","data":{"scoinType":"AAA","marketTotalSupply":"1,000","yesterdayPrice":"2.5"}}'
    df = spark.createDataFrame([(1, "spot_a", "coin/supply", "AAA", T, 200, None, supply),
                                (2, "spot_b", "coin/info", "AAA", T, 200, None, info),
                                (3, "spot_b", "coin/info", "BBB", T, 429, None, "{}")], RESP)
    s = dec.supply_documents(df).first()
    assert (s.capitalization, s.max_supply, s.now_supply) == (113000000, 5000000, 4200000)
    ci = {r.code: r for r in dec.coin_info(df).collect()}
    assert ci["AAA"].ok and ci["AAA"].market == "KRW-AAA" and ci["AAA"].market_cap == 2500.0
    assert not ci["BBB"].ok and ci["BBB"].market is None


def test_replication_copies_every_table(spark, data_dir, tmp_path):
    source, target = f"{data_dir}/sf0.001", str(tmp_path / "copy")
    for n in (50, 20):  # the second run replaces what the first one wrote
        assert candle_jobs.table_replication(spark, source, n, target).count() == n
    for name in candle_jobs.STORED_TABLES:
        stored = spark.read.parquet(f"{source}/{name}.parquet")
        expected = min(20, stored.count()) if "log_dt" in stored.columns else stored.count()
        assert spark.read.parquet(f"{target}/{name}").count() == expected
