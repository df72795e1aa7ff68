"""Reading the raw Parquet tables a job receives.

Each table is one Parquet file or folder named ``<name>.parquet`` inside a data folder.
Readers return lazy DataFrames; Catalyst pushes the jobs' filters and column choices into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only as a pattern."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a stable unique id per physical row of a Parquet scan.

    The id is built from the file path and the row's position inside the file, so a task
    that is retried after an executor loss gives every row the same id again, and
    repartitioning does not change it. Use it to tell exact copies apart.
    """
    return df.withColumn(
        ROW_ID,
        F.struct(
            F.xxhash64(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_table_with_row_id(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_row_id(read_table(spark, data_dir, name))


def written_by_outcome(tagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once and read them back as (usable rows, rejected rows with their ``reason``).

    ``reason`` is null for usable rows. Both kinds lie in folders of their own below
    ``path``, so each is read without the other, and the input is parsed only once."""
    both = tagged.withColumn("rejected", F.col("reason").isNotNull())
    both.write.partitionBy("rejected").parquet(path)
    rows = tagged.sparkSession.read.schema(both.schema).parquet(path)
    return rows.where("not rejected").drop("reason", "rejected"), rows.where("rejected").drop("rejected")
