"""Key-value text: one line per record, the key as JSON, a tab, then the value as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _json(c):
    # Scalars become JSON through a variant; arrays, maps and structs have a JSON form of their own.
    return F.coalesce(F.to_json(F.col(c).cast("variant")), F.lit("null"))


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value`` column of text lines: JSON key, tab, JSON value."""
    def as_json(c):
        dtype = df.schema[c].dataType.typeName()
        if dtype in ("array", "map", "struct"):
            return F.coalesce(F.to_json(F.col(c)), F.lit("null"))
        return _json(c)

    return df.select(F.concat_ws("\t", as_json(key), as_json(value)).alias("value"))


def write_key_value(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``df`` as key-value text lines into the new folder ``path`` (UTF-8, any number of files)."""
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)


def read_key_value(spark: SparkSession, path: str, key_type: str, value_type: str, key: str = "key", value: str = "value") -> DataFrame:
    """Parse key-value text lines under ``path`` back into typed ``key`` and ``value`` columns."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)

    def parse(text, dtype):
        if dtype.startswith(("array", "map", "struct")):
            return F.from_json(text, dtype)
        return F.variant_get(F.parse_json(text), "$", dtype)

    return lines.select(parse(parts.getItem(0), key_type).alias(key), parse(parts.getItem(1), value_type).alias(value))
