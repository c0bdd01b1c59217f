"""Alert screens and digest texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import ratio
from marketlake.operators.candles import with_metrics

# Header line of the hourly volatility digest ("moved 10% or more in the last hour").
VOLATILITY_HEADER = "- 지난 1시간동안 10%이상 변동 -"
# Suffix of a movers line ("vs 5 minutes ago").
MOVERS_LABEL = "5분전 대비"
VOLATILITY_RULE = "volatility_1h"
MOVERS_RULE = "movers_5m"
FEED_RULE = "volatility_feed"


def pct1(c: Column) -> Column:
    """x * 100 rounded to one decimal, as text ("-0.0" kept)."""
    return F.call_function("format_number", c * 100, F.lit("0.0"))


def volatility_hits(candles: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Candles whose high-low range is at least ``threshold``; low 0 never hits."""
    return with_metrics(candles).where(F.abs(F.col("range")) >= threshold)


def digest(lines: DataFrame, group_col: str, header: str | None, count_name: str) -> DataFrame:
    """One text per group: optional header, then lines sorted by market."""
    sorted_lines = F.transform(F.array_sort(F.collect_list(F.struct("market", "line"))), lambda s: s["line"])
    body = F.array_join(sorted_lines, "\n")
    text = F.concat_ws("\n", F.lit(header), body) if header is not None else body
    return (lines.groupBy(group_col)
            .agg(text.alias("text"), F.count(F.lit(1)).alias(count_name)))


def volatility_digest(hits: DataFrame) -> DataFrame:
    """Per hour with hits: header plus "MARKET) R%, D%" lines."""
    lines = hits.select("log_dt", "market",
                        F.concat(F.col("market"), F.lit(") "), pct1(F.col("range")), F.lit("%, "),
                                 pct1(F.col("diff")), F.lit("%")).alias("line"))
    return digest(lines, "log_dt", VOLATILITY_HEADER, "hits")


def outbox_rows(digests: DataFrame, rule: str) -> DataFrame:
    """Outbox rows with a JSON text-message payload carrying the text."""
    payload = F.to_json(F.struct(F.lit("text").alias("object_type"), F.col("text").alias("text"),
                                 F.struct(F.lit("").alias("web_url"),
                                          F.lit("").alias("mobile_web_url")).alias("link")))
    return digests.select(F.lit(rule).alias("rule"), "log_dt", "text", payload.alias("payload"))


def volatility_messages(candles: DataFrame, image_url: str = "", link_url: str = "", threshold: float = 0.1) -> DataFrame:
    """One feed message per hour that has a candle, also where no market was volatile.

    The payload is a feed object whose title and description are those of the
    row; one address serves as link on the web and on phones.
    """
    line = F.concat(F.col("market"), F.lit(") "), pct1(F.col("range")), F.lit("%, "), pct1(F.col("diff")), F.lit("%"))
    lines = volatility_hits(candles, threshold).select("log_dt", "market", line.alias("line"))
    quiet = candles.select("log_dt").distinct().join(digest(lines, "log_dt", None, "hits"), "log_dt", "left")
    rows = quiet.select("log_dt", F.lit(VOLATILITY_HEADER).alias("title"), F.coalesce("text", F.lit("")).alias("description"),
                        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    link = F.struct(F.lit(link_url).alias("web_url"), F.lit(link_url).alias("mobile_web_url"))
    content = F.struct("title", "description", F.lit(image_url).alias("image_url"), link.alias("link"))
    return rows.withColumn("payload", F.to_json(F.struct(F.lit("feed").alias("object_type"), content.alias("content"))))


def price_moves(snapshots: DataFrame, lag_seconds: int = 300) -> DataFrame:
    """Price now against ``lag_seconds`` earlier per market (both non-null)."""
    now = snapshots.where(F.col("price").isNotNull()).select("market", "log_dt", F.col("price").alias("now_price"))
    then = snapshots.where(F.col("price").isNotNull()).select(
        "market", (F.col("log_dt") + F.expr(f"INTERVAL {lag_seconds} SECONDS")).alias("log_dt"),
        F.col("price").alias("last_price"))
    j = now.join(then, ["market", "log_dt"], "inner")
    return j.withColumn("diff", ratio(F.col("now_price") - F.col("last_price"), "last_price"))


def movers(moves: DataFrame, threshold: float = 0.05) -> DataFrame:
    return moves.where(F.abs(F.col("diff")) >= threshold)


def movers_digest(hits: DataFrame) -> DataFrame:
    """Per time with movers: "MARKET: 5분전 대비 D%" lines, no header."""
    lines = hits.select("log_dt", "market",
                        F.concat(F.col("market"), F.lit(f": {MOVERS_LABEL} "), pct1(F.col("diff")),
                                 F.lit("%")).alias("line"))
    return digest(lines, "log_dt", None, "movers")
