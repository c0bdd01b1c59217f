"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df, written below the shared working folder and read again.

    Later steps then depend on files that every executor reads, not on what
    executors hold, and Spark knows the size of the table when it plans joins.
    """
    path = new_run_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
