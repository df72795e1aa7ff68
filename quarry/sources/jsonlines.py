"""JSON lines: one document per line, nested arrays and structs as JSON arrays and objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row. Null fields are written as explicit nulls, so a
    reader sees the same keys in every document."""
    df.write.option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
