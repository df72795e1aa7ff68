"""Exact quantiles that scale past one task's memory.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value of a group in
one hash map inside one task, so a group holding a third of a large table does not fit.
``exact_quantiles`` finds order statistics by rank instead:

1. One pass takes approximate quantiles per group as bounds that cut its values into slices.
   They are checkpointed, so every later step cuts at the same values.
2. Slices are counted with partial aggregation; running sums over these few rows give each
   slice's first rank and the group's size, and with it the slices that hold a wanted rank.
3. Only the values of those slices are shuffled, one row per distinct value, and the rank is
   resolved by a running sum inside the slice.

With up to ``BROADCAST_MAX_GROUPS`` groups, the bounds and the wanted slices are sent to every
task, so the values are sliced and sifted where they are read. With more groups these tables
grow with the data, and the joins are left to the planner.

Nothing is collected to the driver, and no task sees more than a slice of a group.
``approx_quantiles`` is the cheaper single-pass alternative for large data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import has_at_most
from quarry.workspace import shared_root

BROADCAST_MAX_GROUPS = 1000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: dict[str, float],
    group_cols: list[str] | tuple[str, ...] = (),
    interpolation: str = "linear",
    num_slices: int = 100,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, over its non-null values.

    ``probs`` maps an output column name to a probability in [0, 1]. With ``linear``
    interpolation the p-quantile sits at position p * (n - 1) of the n sorted values,
    interpolated between neighbours; ``lower`` takes the value at floor(p * (n - 1)).
    Returns one row per group with at least one value, a group of nulls included: the group
    columns, ``n`` and one column per name in ``probs``. ``num_slices`` is the number of slices
    each group is cut into.
    """
    if interpolation not in ("linear", "lower"):
        raise ValueError("interpolation must be 'linear' or 'lower'")
    # Groups are compared as structs, in which nulls equal each other.
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0))
    vals = df.select(group.alias("_g"), _as_col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    shared_root(df.sparkSession)
    cuts = vals.groupBy("_g").agg(
        F.percentile_approx("_v", [i / num_slices for i in range(1, num_slices)] or [0.5]).alias("_cuts")).checkpoint()
    few_groups = has_at_most(cuts, BROADCAST_MAX_GROUPS)
    if few_groups:
        cuts = F.broadcast(cuts)
    sliced = vals.join(cuts, "_g").select("_g", "_v", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_slice"))

    along = Window.partitionBy("_g").orderBy("_slice")
    slices = sliced.groupBy("_g", "_slice").agg(F.count(F.lit(1)).alias("_slice_n")).select(
        "_g", "_slice", "_slice_n", (F.sum("_slice_n").over(along) - F.col("_slice_n")).alias("_start"),
        F.sum("_slice_n").over(Window.partitionBy("_g")).alias("n"))
    wanted = []
    for name, p in probs.items():
        at = F.lit(float(p)) * (F.col("n") - 1)
        ranks = [F.floor(at), F.ceil(at)] if interpolation == "linear" else [F.floor(at)]
        wanted.append(F.struct(F.lit(name).alias("name"), at.alias("at"), F.array_distinct(F.array(*ranks)).alias("ranks")))
    located = slices.withColumn("_w", F.explode(F.array(*wanted))).withColumn("_rank", F.explode("_w.ranks")).where(
        "_rank >= _start and _rank < _start + _slice_n")
    if few_groups:  # at most two rows a group and probability
        located = F.broadcast(located.checkpoint())

    needed = sliced.join(located.select("_g", "_slice").distinct(), ["_g", "_slice"], "left_semi")
    inside = Window.partitionBy("_g", "_slice").orderBy("_v")
    ranked = needed.groupBy("_g", "_slice", "_v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_through", F.sum("_n").over(inside))
    hit = ranked.join(located, ["_g", "_slice"]).where("_rank >= _start + _through - _n and _rank < _start + _through")
    ends = hit.groupBy("_g", "n", "_w.name", "_w.at").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    found = F.col("lo") + (F.col("at") - F.floor("at")) * (F.col("hi") - F.col("lo")) if interpolation == "linear" else F.col("lo")
    out = ends.withColumn("_val", found).groupBy("_g", "n").agg(
        *(F.max(F.when(F.col("name") == name, F.col("_val"))).alias(name) for name in probs))
    return out.select(*(F.col(f"_g.{c}").alias(c) for c in group_cols), "n", *probs)


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: dict[str, float],
    group_cols: list[str] | tuple[str, ...] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Single-pass approximate quantiles (rank error about 1 / accuracy of n)."""
    g = list(group_cols)
    v = _as_col(value).cast("double")
    ps = list(probs.values())
    agg = df.where(v.isNotNull()).groupBy(*g).agg(
        F.count(v).alias("n"), F.percentile_approx(v, ps, accuracy).alias("_qs")
    )
    return agg.select(*g, "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(probs)])
