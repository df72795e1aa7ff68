"""Small relational helpers: picking columns, missing values, copies, recoding, set
operations. Each is a plain DataFrame or Column function that Catalyst optimises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Names of the columns whose type is one of ``types`` (e.g. ``T.NumericType``)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, T.NumericType)


def rows_missing_any(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where at least one of ``columns`` is null or not a number."""
    inexact = columns_of_type(df, T.FractionalType)
    missing = [F.col(c).isNull() | F.isnan(c) if c in inexact and df.schema[c].dataType.typeName() != "decimal" else F.col(c).isNull() for c in columns]
    return df.where(reduce(lambda a, b: a | b, missing))


def keep_unique(df: DataFrame, subset: list[str]) -> DataFrame:
    """Rows whose ``subset`` values occur exactly once (no member of a copy group kept).

    The group sizes come from a partially aggregated count; the rows are then kept by a
    semi join on the (null-safe) key, so a large copy group never lands in one task."""
    singles = df.groupBy(*subset).count().where(F.col("count") == 1).drop("count")
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(singles[c]) for c in subset])
    return df.join(singles, cond, "left_semi")


def map_values(c: Column, mapping: dict) -> Column:
    """Recode through ``mapping``; values it does not list become null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)


def replace_values(c: Column, mapping: dict) -> Column:
    """Recode the listed values and keep every other value as it is."""
    return F.coalesce(map_values(c, mapping), c)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Rows of all inputs, matched by column name, without repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs).distinct()


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (SQL ``EXCEPT``)."""
    return left.subtract(right)


def full_outer(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Both sides under one key column; unmatched sides are null."""
    return left.join(right, key, "full")


def changed_rows(old: DataFrame, new: DataFrame, key: list[str], value: str) -> DataFrame:
    """What differs between two versions of a table: (``key``, ``change``, ``old_<value>``, ``new_<value>``).

    ``change`` is 'added' or 'removed' for a key that only one version has, and 'corrected' where
    the two have different sets of values. The value columns sum each version's distinct values,
    null if there are none. Nulls equal each other in keys and values; repeated rows count once."""
    both = old.select(*key, value, F.lit(True).alias("_old")).unionByName(new.select(*key, value, F.lit(False).alias("_old")))
    values = both.groupBy(*key, value).agg(F.bool_or("_old").alias("_in_old"), F.bool_or(~F.col("_old")).alias("_in_new"))
    found = values.groupBy(*key).agg(
        F.bool_or("_in_old").alias("_had"), F.bool_or("_in_new").alias("_has"),
        F.bool_and(F.col("_in_old") == F.col("_in_new")).alias("_same"),
        F.sum(F.when(F.col("_in_old"), F.col(value))).alias(f"old_{value}"),
        F.sum(F.when(F.col("_in_new"), F.col(value))).alias(f"new_{value}"))
    change = F.when(~F.col("_had"), "added").when(~F.col("_has"), "removed").otherwise("corrected")
    return found.where("not _same").select(*key, change.alias("change"), f"old_{value}", f"new_{value}")
