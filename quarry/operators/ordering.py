"""Sorting, positions and top-k without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import shared_root


def global_positions(df: DataFrame, order_by: list[Column], position: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_by``.

    A window ``row_number()`` without a partition would move every row into one task.
    Here rows are range-partitioned on the ordering and sorted inside each partition; a
    row's position is the number of rows in earlier partitions (a table with one row per
    partition) plus its index inside its own partition. ``order_by`` must be a total order
    (end it with a unique key) for positions to be reproducible. The sorted rows are
    checkpointed once and both steps read them: range bounds are sampled, so computing the
    partitions a second time could cut them elsewhere. For wide tables, rank the keys alone
    and join the rows back.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    shared_root(spark)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_pid")) - F.col("_n")).alias("_before"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        position, F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    )
    return out.drop("_pid", "_mid", "_first", "_before")


def top_rows(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of an ordering (each task keeps its own top k before merging)."""
    return df.orderBy(*order_by).limit(k)


def ranked_top(df: DataFrame, order_by: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows with their 1-based rank; the ranking window sees only those k rows."""
    top = top_rows(df, order_by, k)
    return top.withColumn(rank, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by)).cast("int"))


def top_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows per group with their rank. Meant for pre-aggregated inputs (one row
    per bucket), where each group holds a bounded number of rows."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
