"""Keyed writes to partitioned Parquet tables.

Plain Parquet has no MERGE, so a keyed write reads only the partitions the
incoming rows touch, merges them with a join, cuts the lineage with a
reliable checkpoint (in ``spark.checkpoint.dir``) and rewrites exactly those
partitions with dynamic partition overwrite. This is single-writer and not
atomic across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from marketlake.session import new_run_dir, work_root


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.

    Spark guesses the types of partition columns and would take the grain
    ``1d`` for a number, so grains and months are always read as text.
    """
    try:
        found = spark.read.parquet(path)
    except AnalysisException:
        return None
    schema = StructType([StructField(f.name, StringType()) if f.name in ("grain", "month") else f for f in found.schema])
    return found if schema == found.schema else spark.read.schema(schema).parquet(path)


def _computed_once(rows: DataFrame) -> DataFrame:
    work_root(rows.sparkSession)
    return rows.checkpoint()


def _write(df: DataFrame, path: str, mode: str, partition_by) -> None:
    writer = df.hint("rebalance", *partition_by) if partition_by else df
    w = writer.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_append(df: DataFrame, path: str, partition_by=()) -> None:
    """Bulk append."""
    _write(df, path, "append", list(partition_by))


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Writes rows in place of the partitions that they belong to; others stay."""
    _write(df, path, "overwrite", list(partition_by))


def write_replace(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the whole table."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def in_same_partitions(rows: DataFrame, partition_by) -> Column:
    """Whether a stored row lies in a partition that holds one of the given rows.

    The few partition values reach the driver and become literals, so that the
    scan of the stored table reads only their folders.
    """
    found = rows.select(*partition_by).distinct().collect() if partition_by else [()]
    same = F.lit(False)
    for values in found:
        one = F.lit(True)
        for name, value in zip(partition_by, values):
            one = one & F.col(name).eqNullSafe(F.lit(value))
        same = same | one
    return same


def insert_ignore(spark: SparkSession, path: str, rows: DataFrame, keys, partition_by=()) -> None:
    """Append rows whose key is not stored yet; a stored row wins a clash.

    ``rows`` must hold one row per key. A rerun appends nothing.
    """
    old = read_if_exists(spark, path)
    if old is not None:
        rows = _computed_once(rows)
        stored = old.where(in_same_partitions(rows, partition_by)).select(*keys)
        rows = rows.join(stored, list(keys), "left_anti")
    write_append(rows, path, partition_by)


def upsert(spark: SparkSession, path: str, rows: DataFrame, keys, partition_by=()) -> None:
    """Insert rows, or replace every non-key column of stored rows by key.

    Only partitions holding incoming rows are read and rewritten. Empty input
    rewrites nothing, and a rerun leaves the same rows.
    """
    keys, partition_by = list(keys), list(partition_by)
    old = read_if_exists(spark, path)
    if old is None:
        write_append(rows, path, partition_by)
        return
    rows = _computed_once(rows)
    old_part = old.where(in_same_partitions(rows, partition_by))
    kept = old_part.join(rows.select(*keys), keys, "left_anti")
    merged = kept.unionByName(rows.select(*old.columns)).checkpoint()
    _write(merged, path, "overwrite", partition_by)


def merge_columns(old: DataFrame, new: DataFrame, keys, update_cols, keep_cols) -> DataFrame:
    """Merge by key: ``update_cols`` take the incoming value on a clash (even
    NULL), ``keep_cols`` keep the stored one. Keys on one side only pass whole.
    """
    keys = list(keys)
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in [*update_cols, *keep_cols]],
                   F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in [*update_cols, *keep_cols]],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in update_cols:
        out.append(F.when(F.col("_in_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c))
    for c in keep_cols:
        out.append(F.when(F.col("_in_old"), F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c))
    return j.select(*out)


def upsert_columns(spark: SparkSession, path: str, rows: DataFrame, keys, update_cols, keep_cols,
                   partition_by=()) -> None:
    """Keyed write that updates only ``update_cols`` of stored rows."""
    keys, partition_by = list(keys), list(partition_by)
    old = read_if_exists(spark, path)
    if old is None:
        write_append(rows, path, partition_by)
        return
    rows = _computed_once(rows)
    old_part = old.where(in_same_partitions(rows, partition_by))
    extra = [p for p in partition_by if p not in keys and p not in update_cols and p not in keep_cols]
    merged = merge_columns(old_part, rows, keys, update_cols, list(keep_cols) + extra)
    merged = merged.select(*old.columns).checkpoint()
    _write(merged, path, "overwrite", partition_by)


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or f"{new_run_dir(spark, name)}/{name}"


def upsert_table(spark: SparkSession, rows: DataFrame, keys, partition_by=(), target: str | None = None,
                 name: str = "table") -> DataFrame:
    """Upsert ``rows`` into a table and return the table as stored."""
    path = _target(spark, target, name)
    cols = rows.columns
    upsert(spark, path, rows, keys, partition_by)
    return read_if_exists(spark, path).select(*cols)


def insert_ignore_table(spark: SparkSession, rows: DataFrame, keys, partition_by=(),
                        target: str | None = None, name: str = "table") -> DataFrame:
    """Insert-ignore ``rows`` into a table and return the table as stored."""
    path = _target(spark, target, name)
    cols = rows.columns
    insert_ignore(spark, path, rows, keys, partition_by)
    return read_if_exists(spark, path).select(*cols)


def month_of(col: str | Column = "log_dt") -> Column:
    """Month partition value of a timestamp column."""
    return F.date_format(col, "yyyy-MM")
