"""Forward fill along a position, split so no window partition grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, part: list[str], pos: str, value: str, out: str, bucket_size: int = 100_000) -> DataFrame:
    """Set ``out`` to the last non-null ``value`` at or before each row's ``pos`` within
    ``part`` (null before the first one).

    A window over a whole partition key would put one huge file or source in one task.
    Positions are cut into buckets of ``bucket_size``: the fill runs inside each bucket,
    and the value a bucket inherits from earlier buckets comes from a small table with
    one row per bucket (the last value each bucket ends with, carried forward over the
    buckets of its key).
    """
    d = df.withColumn("_bucket", F.floor(F.col(pos) / F.lit(bucket_size)).cast("long"))
    inside = Window.partitionBy(*part, "_bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    ends = d.groupBy(*part, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(pos))).alias("_end")
    )
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*part, "_bucket", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    filled = d.join(carry, [*part, "_bucket"], "left").withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
    return filled.drop("_bucket", "_local", "_carry")
