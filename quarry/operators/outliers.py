"""How far rows lie from the bulk of a table, allowing for how its columns vary together."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.vectors import gram_matrix

#: Below this share of the largest, the smallest eigenvalue of the correlations counts as 0.
SINGULAR = 1e-12


def mahalanobis_distance(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``df`` with the Mahalanobis distance of each row's ``columns`` from their means as ``name``.

    Means and covariances (divisor n - 1) come from the rows whose columns are all finite; other
    rows get null. So do all rows if the covariance matrix has no inverse: too few rows, or a
    column that is constant or follows from others. The table is read once for the means, once for
    the correlations of the scaled columns, and once for the distances."""
    finite = reduce(lambda a, b: a & b, [F.coalesce(F.abs(F.col(c).cast("double")) < float("inf"), F.lit(False)) for c in columns])
    moments = df.where(finite).agg(F.count(F.lit(1)), *[f(F.col(c).cast("double")) for f in (F.avg, F.stddev_samp) for c in columns]).first()
    n, means, spreads = moments[0], moments[1:len(columns) + 1], moments[len(columns) + 1:]
    none = df.withColumn(name, F.lit(None).cast("double"))
    if n < 2 or not all(spreads):
        return none
    scaled = F.array(*[(F.col(c).cast("double") - m) / s for c, m, s in zip(columns, means, spreads)])
    correlations = np.zeros((len(columns), len(columns)))
    for i, j, value in gram_matrix(df.where(finite).select(scaled.alias("x")), "x", len(columns)).collect():  # one row a cell
        correlations[i, j] = value / (n - 1)
    size, axes = np.linalg.eigh(correlations)
    if size[0] <= SINGULAR * size[-1]:
        return none
    whiten = axes / np.sqrt(size)

    @F.pandas_udf("double")
    def distance(x: pd.Series) -> pd.Series:
        return pd.Series(np.sqrt(((np.stack(x.to_numpy()) @ whiten) ** 2).sum(axis=1)) if len(x) else [], dtype="float64")

    return df.withColumn(name, F.when(finite, distance(F.when(finite, scaled).otherwise(F.array_repeat(F.lit(0.0), len(columns))))))
