"""Seeded synthetic data computed on the cluster from row ids.

Every value is an arithmetic function of a row's id, a seed and a column number (a
64-bit hash mapped to [0, 1)), so the data is the same whatever the partitioning, and it
is generated where it is used instead of being shipped from the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform(id_col: Column, seed: int, stream: int) -> Column:
    """A reproducible uniform number in [0, 1) per (id, seed, stream)."""
    h = F.xxhash64(id_col, F.lit(seed), F.lit(stream))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def normal(id_col: Column, seed: int, stream: int) -> Column:
    """A reproducible standard normal number (Box-Muller over two uniforms)."""
    u1 = F.greatest(uniform(id_col, seed, 2 * stream), F.lit(1e-300))
    u2 = uniform(id_col, seed, 2 * stream + 1)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)


def _features(id_col: Column, n: int, seed: int) -> list[Column]:
    return [(uniform(id_col, seed, j) * 2 - 1).alias(f"x{j + 1}") for j in range(n)]


def _weighted(id_col: Column, coef: list[float], seed: int, intercept: float = 0.0) -> Column:
    return sum((F.lit(float(c)) * x for c, x in zip(coef, _features(id_col, len(coef), seed))), F.lit(intercept))


def class_label(id_col: Column, coef: list[float], seed: int = 0) -> Column:
    """A 0/1 label per id, drawn with probability ``sigmoid(x . coef)`` of the seed's features."""
    p = 1 / (1 + F.exp(-_weighted(id_col, coef, seed)))
    return (uniform(id_col, seed, 2000) < p).cast("int")


def make_regression(ids: DataFrame, id_col: str, coef: list[float], noise: float = 0.1, seed: int = 0,
                    intercept: float = 0.0) -> DataFrame:
    """Features ``x1..xk`` uniform in [-1, 1) and ``y = intercept + x . coef + noise * N(0, 1)``."""
    i = F.col(id_col)
    y = _weighted(i, coef, seed, intercept) + F.lit(noise) * normal(i, seed, 1000)
    return ids.select(id_col, *_features(i, len(coef), seed), y.alias("y"))


def make_classification(ids: DataFrame, id_col: str, coef: list[float], seed: int = 0) -> DataFrame:
    """Features as in ``make_regression`` and their ``class_label``."""
    i = F.col(id_col)
    return ids.select(id_col, *_features(i, len(coef), seed), class_label(i, coef, seed).alias("label"))


def linspace(spark: SparkSession, start: float, stop: float, num: int) -> DataFrame:
    """``num`` evenly spaced values from ``start`` to ``stop``, ends included."""
    step = (stop - start) / (num - 1) if num > 1 else 0.0
    return spark.range(num).select(F.col("id").alias("i"), (F.lit(start) + F.col("id") * F.lit(step)).alias("x"))
