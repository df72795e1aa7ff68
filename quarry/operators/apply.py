"""Running a caller's own Python functions, vectorised where Spark allows it.

These are for logic that Spark's built-in expressions cannot state. Values cross to
Python in Arrow batches, never one row at a time:

* ``apply_scalar``: one value to one value, as a pandas Series to Series UDF;
* ``apply_rows``: a function of whole rows, over pandas batches with ``mapInPandas``;
* ``apply_table``: one row to many rows, as a Python table function joined laterally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_scalar(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series -> Series function as a column function."""
    return F.pandas_udf(fn, return_type)


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each pandas batch of rows; it returns rows of ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_table(df: DataFrame, fn: Callable, arg_cols: list[str], schema: str, keep: list[str]) -> DataFrame:
    """One row to many: ``fn(*args)`` yields tuples of ``schema`` for each input row,
    joined laterally to the ``keep`` columns of that row."""
    cls = type("RowsOf", (), {"eval": staticmethod(lambda *a: (yield from fn(*a)))})
    udtf = F.udtf(cls, returnType=schema)
    return df.lateralJoin(udtf(*[F.col(c).outer() for c in arg_cols])).select(
        *keep, *[f.strip().split(" ")[0] for f in schema.split(",")]
    )
