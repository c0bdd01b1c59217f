"""Shape tests on JSON text, evaluated by the JVM JSON functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_object(c) -> Column:
    """True when the text is a JSON object."""
    return F.json_object_keys(_col(c)).isNotNull()


def is_array(c) -> Column:
    """True when the text is a JSON array."""
    return F.json_array_length(_col(c)).isNotNull()


def is_json(c) -> Column:
    """True when the text parses as JSON of any kind.

    Objects with repeated keys are still JSON, so the object and array tests
    come first and the variant parser only decides scalars.
    """
    x = _col(c)
    return (is_object(x) | is_array(x) | F.try_parse_json(x).isNotNull()) & x.isNotNull()


def has_key(c, key: str) -> Column:
    """True when the text is an object holding ``key`` (even with a null value)."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(c)), F.lit(key)), F.lit(False))


def field(c, path: str) -> Column:
    """Text of a field by JSON path; NULL when absent or JSON null."""
    return F.get_json_object(_col(c), path)


def parse_once(df: DataFrame, column: str, schema, alias: str) -> DataFrame:
    """Adds ``alias`` = from_json(column, schema), parsed once per row.

    Parsing inside a generator keeps later filters on the parsed fields above
    it; otherwise the optimizer pushes them below the projection and splits
    the parse into one from_json per referenced field.
    """
    return df.select("*", F.explode(F.array(F.from_json(F.col(column), schema))).alias(alias))
