"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later stages then start from files every executor can reach, so a lost executor costs
    the tasks it was running and not the work before them."""
    path = fresh_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: ASCII letters lower-cased, cut at ASCII white space."""
    return (text or "").encode().lower().split()


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have."""
    return max(df.columns, key=len, default="") + "_"
