"""Feature preparation: reproducible splits and folds, scaling, indicators, expansions.

Statistics for scaling are one-row aggregates brought to the driver as scalars and applied
as literals; everything else is column expressions inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def unit_hash(key_cols: list[str], seed: int) -> Column:
    """A number in [0, 1) decided by the key columns and a seed only.

    Unlike ``rand()``, it does not depend on partitioning or task order, so reruns and
    retried tasks give every row the same value.
    """
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def hash_split(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 42,
               column: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' by its key and a seed (disjoint, reproducible)."""
    return df.withColumn(column, F.when(unit_hash(key_cols, seed) < test_fraction, "test").otherwise("train"))


def hash_fold(key_cols: list[str], folds: int, seed: int) -> Column:
    """Fold number 0..folds-1 from the key and a seed, for ``CrossValidator(foldCol=...)``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(folds)).cast("int")


def hash_sample(df: DataFrame, key_cols: list[str], fraction: float, seed: int = 7) -> DataFrame:
    """Bernoulli sample where each row's fate depends only on its key and the seed."""
    return df.where(unit_hash(key_cols, seed) < fraction)


def min_max_columns(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> dict[str, Column]:
    """``(x - min) / (max - min)`` per column, with min and max fitted on ``fit`` (default:
    ``df``); a constant column scales to 0 and null stays null."""
    src = fit if fit is not None else df
    row = src.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None or hi == lo:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return out


def standard_columns(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> dict[str, Column]:
    """``(x - mean) / population std`` per column, fitted on ``fit`` (default ``df``); zero
    deviation gives 0, null stays null."""
    src = fit if fit is not None else df
    row = src.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        if m is None or not s:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
    return out


def polynomial_columns(cols: list[str], degree: int = 2) -> dict[str, Column]:
    """All monomials of degree 2..``degree`` of ``cols`` (no bias term), named ``a_b``."""
    out = {}
    for d in range(2, degree + 1):
        for combo in combinations_with_replacement(cols, d):
            expr = F.col(combo[0]).cast("double")
            for c in combo[1:]:
                expr = expr * F.col(c).cast("double")
            out["_".join(combo)] = expr
    return out


def indicator_columns(c: Column, levels: list[str], name=lambda lvl: lvl) -> dict[str, Column]:
    """One 0/1 column per level (0 when the value is null or another level)."""
    return {name(lvl): F.coalesce((c == F.lit(lvl)).cast("int"), F.lit(0)) for lvl in levels}
