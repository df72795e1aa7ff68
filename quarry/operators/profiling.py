"""Summaries behind the usual charts and profile tables, as distributed aggregations.

Every statistic that a later step needs (a minimum, a total, a bandwidth) is a one-row
aggregate. It is brought to the driver as a few scalars and applied as literals, which keeps
the plan free of cross joins; the heavy work stays in partial aggregations on the cluster.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.quantiles import exact_quantiles
from quarry.workspace import shared_root


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_range(df: DataFrame, value: str | Column) -> tuple:
    """(min, max) of the non-null values, as driver-side scalars."""
    row = df.agg(F.min(_col(value)).alias("lo"), F.max(_col(value)).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number 1..bins of ``v`` on [lo, hi]; the maximum goes into the last bin."""
    if lo == hi:
        return F.when(v.isNotNull(), F.lit(1))
    width = (hi - lo) / bins
    raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.when(v.isNull(), F.lit(None)).when(raw > bins, F.lit(bins)).when(
        raw < 1, F.lit(1)
    ).otherwise(raw)


def bin_frame(spark, lo: float, hi: float, bins: int) -> DataFrame:
    """All bins with their edges (a fixed-size table of ``bins`` rows)."""
    if lo == hi:
        return spark.createDataFrame([(1, float(lo), float(hi))], "bin int, bin_lo double, bin_hi double")
    width = (hi - lo) / bins
    rows = [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)]
    return spark.createDataFrame(rows, "bin int, bin_lo double, bin_hi double")


def histogram(df: DataFrame, value: str | Column, bins: int = 10) -> DataFrame:
    """Equal-width histogram over non-null values, empty bins kept.

    Bin i covers [lo + (i-1)w, lo + iw); the maximum falls into bin ``bins``. When all
    values are equal there is one bin holding all of them.
    """
    lo, hi = value_range(df, value)
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(lo), float(hi)
    counts = (
        df.select(equal_width_bin(_col(value).cast("double"), lo, hi, bins).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = bin_frame(spark, lo, hi, bins)
    return F.broadcast(frame).join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def edges_histogram(df: DataFrame, series: list[str], edges: list[float]) -> DataFrame:
    """Counts of several columns on shared uneven bins, empty bins kept.

    Bin i covers [edges[i-1], edges[i]); the last bin also holds its upper edge. Values
    outside the edges and nulls are left out. Columns are unpivoted in one scan.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), _col(s).cast("double").alias("v")) for s in series])
        ).alias("_s")
    ).select("_s.series", "_s.v")
    v = F.col("v")
    b = None
    for i in range(1, len(edges)):
        lo, hi = edges[i - 1], edges[i]
        cond = (v >= lo) & ((v < hi) if i < len(edges) - 1 else (v <= hi))
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    counts = long.select("series", b.alias("bin")).where(F.col("bin").isNotNull()).groupBy(
        "series", "bin"
    ).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    frame = spark.createDataFrame(
        [(s, i, edges[i - 1], edges[i]) for s in series for i in range(1, len(edges))],
        "series string, bin int, bin_lo double, bin_hi double",
    )
    return F.broadcast(frame).join(counts, ["series", "bin"], "left").select(
        "series", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def histogram_2d(df: DataFrame, x: Column, y: Column, bins: int, extra: Column | None = None) -> DataFrame:
    """Counts on an equal-width grid, and the mean of ``extra`` per non-empty cell."""
    pts = df.select(x.cast("double").alias("x"), y.cast("double").alias("y"),
                    (extra if extra is not None else F.lit(None)).alias("e"))
    pts = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, n bigint, mean_extra double")
    cells = pts.select(
        equal_width_bin(F.col("x"), r[0], r[1], bins).alias("x_bin"),
        equal_width_bin(F.col("y"), r[2], r[3], bins).alias("y_bin"),
        "e",
    )
    return cells.groupBy("x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("mean_extra")
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Moments come from one aggregation; the quartiles from the distributed exact-quantile
    operator over the unpivoted columns, one group per column.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
        ).alias("_s")
    ).select("_s.column_name", "_s.v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    qs = exact_quantiles(long, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["column_name"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        F.broadcast(names).join(moments, "column_name", "left").join(qs, "column_name", "left")
        .select("column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
                "p25", "p50", "p75", "max")
    )


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group.

    Quartiles come from the exact-quantile operator; the fences (one row per group) are
    joined back, and whiskers and outliers are one more aggregation.
    """
    base = df.select(F.col(group), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & F.col(group).isNotNull()
    )
    q = exact_quantiles(base, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group])
    shared_root(df.sparkSession)
    # One row per group, computed once (checkpointed to the shared folder), then broadcast
    # after a size check so a hot group is not funnelled into one join task.
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).checkpoint(eager=True)
    fenced = base.join(broadcast_if_small(q.select(group, "q1", "q3", "iqr")), group, "inner")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # Whiskers are data values inside the fences, so outside the whiskers means outside the fences.
    whisk = fenced.groupBy(group).agg(
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("whisker_hi"),
        F.count_if((F.col("_v") < lo_f) | (F.col("_v") > hi_f)).alias("n_outliers"),
    )
    return q.join(whisk, group).select(
        group, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers"
    )


def normalized_crosstab(df: DataFrame, row: str, col: str, normalize_by: str) -> DataFrame:
    """Pair counts with zero cells, and each cell's share within ``normalize_by``.

    The pairs are counted once. ``pivot`` then spreads the column levels of these counts
    (Spark looks them up, and refuses more than ``spark.sql.pivotMaxValues``), absent pairs
    become 0, and the wide counts are turned back into one row per cell. The share divides
    by a window total per level over that small result.
    """
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    shared_root(df.sparkSession)
    counts = pairs.groupBy(row, col).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    wide = counts.groupBy(row).pivot(col).agg(F.sum("n"))
    levels, kind = wide.columns[1:], df.schema[col].dataType
    if not levels:
        return counts.withColumn("share", F.lit(None).cast("double"))
    names = [f"_l{i}" for i in range(len(levels))]
    long = wide.toDF(row, *names).select(row, F.explode(F.array(*[
        F.struct(F.lit(lvl).cast(kind).alias(col), F.coalesce(n, F.lit(0)).alias("n")) for lvl, n in zip(levels, names)
    ])).alias("_c")).select(row, f"_c.{col}", "_c.n")
    total = F.sum("n").over(Window.partitionBy(normalize_by))
    return long.withColumn("share", F.try_divide(F.col("n").cast("double"), total))


def gaussian_kde(df: DataFrame, value: str | Column, points: int = 1000) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid (Scott-style bandwidth s * n^-1/5).

    Bandwidth and grid come from one aggregation (count, deviation, range). Each Arrow
    batch of values then adds its kernel contributions to ``points`` partial sums with
    NumPy, so a task emits one small array however many values it holds; the arrays are
    summed per grid index in a final aggregation. The work is one pass over the data,
    with ``points`` kernel evaluations per value done in vectorised code.
    """
    import numpy as np
    import pandas as pd

    v = _col(value).cast("double")
    vals = df.select(v.alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count("x"), F.stddev_samp("x"), F.min("x"), F.max("x")).first()
    n, s, lo, hi = st[0], st[1], st[2], st[3]
    spark = df.sparkSession
    schema = "grid_index int, x double, density double"
    if not n or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    r = hi - lo
    start, stop = lo - r / 2, hi + r / 2
    step = (stop - start) / (points - 1)
    grid = start + np.arange(points) * step

    def partial_sums(batches):
        acc = np.zeros(points)
        for pdf in batches:
            x = pdf["x"].to_numpy(np.float64)
            for c in range(0, len(x), 4096):
                z = (grid[None, :] - x[c:c + 4096, None]) / h
                acc += np.exp(-(z * z) / 2).sum(axis=0)
        yield pd.DataFrame({"grid_index": np.arange(points, dtype=np.int32), "s": acc})

    summed = vals.mapInPandas(partial_sums, "grid_index int, s double").groupBy("grid_index").agg(F.sum("s").alias("s"))
    norm = n * h * math.sqrt(2 * math.pi)
    return summed.select(
        "grid_index",
        (F.lit(start) + F.col("grid_index") * F.lit(step)).alias("x"),
        (F.col("s") / F.lit(norm)).alias("density"),
    )


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, on rows where both values are present.

    One aggregation computes counts, covariances and deviations for all unordered pairs at
    once, and each serves both orders; the correlation is then sample covariance over the product of sample
    deviations, null when a deviation is 0 or fewer than two rows qualify.
    """
    aggs = []
    pairs = list(combinations_with_replacement(columns, 2))
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"n{i}"),
            F.covar_samp(xa, xb).alias(f"c{i}"),
            F.stddev_samp(xa).alias(f"sa{i}"),
            F.stddev_samp(xb).alias(f"sb{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), F.col(f"n{i}").alias("n"),
            F.when((F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") != 0) & (F.col(f"sb{i}") != 0),
                   F.col(f"c{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}"))).alias("corr"),
        )
        for i, pair in enumerate(pairs) for x, y in sorted({pair, pair[::-1]})
    ]))
    return one.select(rows.alias("_r")).select("_r.*")
