"""Stretches of time during which something holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def episodes(rows: DataFrame, keys, state: str, step_seconds: int, **results: tuple[Column, Column]) -> DataFrame:
    """One row for each longest run of times step_seconds apart with an equal state.

    rows: one row per key and log_dt at which the state holds. Returns keys,
    state, start_at, end_at and buckets. Each result is a pair of aggregates:
    one over the rows of a day's part of an episode, and one that merges parts
    by the result's own name.

    Runs are first found within each day, so that a long series is spread over
    tasks; the few parts are then joined where one ends right before the next.
    """
    keys, second = list(keys), F.unix_seconds("log_dt")
    by_day = Window.partitionBy(*keys, state, "_day").orderBy("log_dt")
    parts = (rows.withColumn("_day", F.to_date("log_dt"))
             .withColumn("_run", second - F.row_number().over(by_day) * step_seconds)
             .groupBy(*keys, state, "_day", "_run")
             .agg(F.min("log_dt").alias("start_at"), F.max("log_dt").alias("end_at"), F.count("*").alias("buckets"),
                  *[first.alias(name) for name, (first, _) in results.items()]))
    order = Window.partitionBy(*keys, state).orderBy("start_at")
    gap = F.unix_seconds("start_at") - F.unix_seconds(F.lag("end_at").over(order))
    return (parts.withColumn("_new", F.coalesce(gap != step_seconds, F.lit(True)).cast("int"))
            .withColumn("_episode", F.sum("_new").over(order)).groupBy(*keys, state, "_episode")
            .agg(F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("buckets").alias("buckets"),
                 *[merge.alias(name) for name, (_, merge) in results.items()])
            .drop("_episode"))
