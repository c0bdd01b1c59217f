"""Classifying landed REST responses as usable or quarantined.

The reason column follows a fixed order of checks; the first failing check
names the reason, and a usable response has a NULL reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_json

REASONS = ["http_status", "empty_body", "not_json", "error_object", "error_code", "no_data"]


_SHAPE = "struct<name:string,code:string,data:string>"


def _has(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def _reason(status: Column, body: Column, keys: Column, shape: Column) -> Column:
    obj = keys.isNotNull()
    code = shape["code"]
    return (F.when(status.isNull() | (status != 200), F.lit("http_status"))
            .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
            .when(~obj & ~is_json(body), F.lit("not_json"))
            .when(obj & (_has(keys, "error") | (F.coalesce(shape["name"], F.lit("")) == "error")), F.lit("error_object"))
            .when(obj & code.isNotNull() & (code != "00000"), F.lit("error_code"))
            .when(obj & _has(keys, "data") & shape["data"].isNull(), F.lit("no_data")))


def reject_reason(status="status", body="body") -> Column:
    """First failing check of a response, or NULL when it is usable."""
    b = F.col(body)
    return _reason(F.col(status), b, F.json_object_keys(b), F.from_json(b, _SHAPE))


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response id; repeated landings are exact copies."""
    return responses.dropDuplicates(["response_id"])


def with_reason(responses: DataFrame) -> DataFrame:
    """Responses with their quarantine reason (NULL = usable).

    The body's keys and the few fields the checks read are parsed once per
    row inside a generator, so filters on the reason do not re-parse it.
    """
    b = F.col("body")
    parsed = responses.select("*", F.inline(F.array(F.struct(F.json_object_keys(b).alias("_keys"),
                                                              F.from_json(b, _SHAPE).alias("_shape")))))
    reason = _reason(F.col("status"), b, F.col("_keys"), F.col("_shape"))
    return parsed.withColumn("reason", reason).drop("_keys", "_shape")


def quarantine(responses: DataFrame) -> DataFrame:
    """Rejected responses with the reason, one row per response id."""
    return (with_reason(distinct_responses(responses))
            .where(F.col("reason").isNotNull())
            .select("response_id", "venue", "endpoint", "status", "reason"))


def misshapen(venue="venue", endpoint="endpoint", body="body") -> Column:
    """Whether a JSON body is not what its endpoint gives: spot markets, tickers
    and candles are arrays; the futures venue wraps them in ``data``; supply
    documents hold ``market_data``; foreign prices are an object."""
    endpoint, body = F.col(endpoint), F.col(body)
    data, supply = F.get_json_object(body, "$.data"), F.get_json_object(body, "$.data.market_data")
    fits = (F.when(endpoint == "coin/supply", supply.startswith("{")).when(endpoint == "coin/info", data.startswith("{"))
            .when(endpoint == "simple/price", F.json_object_keys(body).isNotNull())
            .when(F.col(venue) == "perp_a", data.startswith("["))
            .otherwise(F.json_array_length(body).isNotNull()))
    return ~F.coalesce(fits, F.lit(False))


def load_quarantine(responses: DataFrame) -> DataFrame:
    """As :func:`quarantine`, and bodies that their endpoint's decoder can't read (``wrong_shape``)."""
    checked = with_reason(distinct_responses(responses))
    reason = F.coalesce("reason", F.when(misshapen(), F.lit("wrong_shape")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "venue", "endpoint", "status", "reason"))


def usable(responses: DataFrame) -> DataFrame:
    """Responses passing every check, unchanged."""
    return with_reason(responses).where(F.col("reason").isNull()).drop("reason")


def select_endpoint(responses: DataFrame, venues, endpoints) -> DataFrame:
    """Responses of the given venues and endpoints (pushed to the scan)."""
    venues = [venues] if isinstance(venues, str) else list(venues)
    endpoints = [endpoints] if isinstance(endpoints, str) else list(endpoints)
    return responses.where(F.col("venue").isin(venues) & F.col("endpoint").isin(endpoints))


def ok_status(responses: DataFrame) -> DataFrame:
    """Responses with HTTP 200 and a body."""
    return responses.where((F.col("status") == 200) & F.col("body").isNotNull())


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Total, usable and failed responses per venue and endpoint."""
    flagged = with_reason(distinct_responses(responses))
    return (flagged.groupBy("venue", "endpoint")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("reason").isNull()).alias("ok"))
            .withColumn("failed", F.col("total") - F.col("ok"))
            .select("venue", "endpoint", "total", "ok", "failed"))
