"""Trailing means and neighbours along time, in slices so that a key isn't one task.

Rows of a key are cut into slices of time. What a row needs from the slice before it is copied
or passed on, so the results are those of one window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def trailing_means(df: DataFrame, keys: list[str], at: Column, value: str, spans: dict[str, int], slice_ms: int | None = None) -> DataFrame:
    """``df`` with a column for each of ``spans``: the mean ``value`` of the key's rows in the last so many milliseconds.

    ``at`` is a row's time in milliseconds; a row itself counts, one exactly a span older doesn't.
    Slices overlap by the longest span: rows close enough to the next slice are copied into it."""
    longest = max(spans.values())
    size = slice_ms or 4 * longest
    rows = df.withColumn("_at", at.cast("long"))
    own = F.floor(F.col("_at") / size)
    rows = rows.withColumn("_slice", F.explode(F.sequence(own, F.floor((F.col("_at") + longest - 1) / size))))
    window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    rows = rows.select("*", *[F.avg(value).over(window.rangeBetween(1 - span, 0)).alias(name) for name, span in spans.items()])
    return rows.where(F.col("_slice") == own).drop("_at", "_slice")


def neighbours(df: DataFrame, keys: list[str], at: Column, slice_ms: int = 28 * DAY_MS) -> DataFrame:
    """(keys, ``before``, ``after``): the times, in milliseconds, of each two neighbouring rows of a key.

    Pairs within a slice come from the slice; those across borders from a table with one row a
    slice, so a gap may be longer than any number of slices. Times are distinct within a key."""
    rows = df.select(*keys, at.cast("long").alias("after")).withColumn("_slice", F.floor(F.col("after") / slice_ms))
    inside = rows.withColumn("before", F.lag("after").over(Window.partitionBy(*keys, "_slice").orderBy("after")))
    ends = rows.groupBy(*keys, "_slice").agg(F.min("after").alias("after"), F.max("after").alias("_last"))
    across = ends.withColumn("before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")))
    return inside.select(*keys, "before", "after").union(across.select(*keys, "before", "after")).where("before is not null")
