"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import TABLE_SCHEMAS
from marketlake.session import prepare


def table_path(root: str, name: str) -> str:
    """Location of a stored table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a lazy DataFrame.

    Known tables are read with their declared schema, so a file written by an
    older collector with extra or reordered columns binds by name.
    """
    prepare(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
