"""Data-quality profiling and cleaning over whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import ROW_ID


def null_profile(df: DataFrame, columns: list[str] | None = None, total_label: str = "__total__") -> DataFrame:
    """Nulls per column, their share of rows, the worst columns and a total row.

    One aggregation pass computes every count; the per-column rows come from ``unpivot``
    of that single row.
    """
    cols = columns or df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.unpivot("_rows", cols, "column_name", "n_null")
    worst = F.max("n_null").over(_whole())
    per_col = long.select(
        F.col("column_name"),
        F.col("n_null"),
        F.try_divide(F.col("n_null").cast("double"), F.col("_rows")).alias("null_share"),
        (F.col("n_null") == worst).alias("is_worst"),
    )
    total = counts.select(
        F.lit(total_label).alias("column_name"),
        reduce(lambda a, b: a + b, [F.col(c) for c in cols]).alias("n_null"),
        F.try_divide(
            reduce(lambda a, b: a + b, [F.col(c) for c in cols]).cast("double"),
            F.col("_rows") * F.lit(len(cols)),
        ).alias("null_share"),
        F.lit(False).alias("is_worst"),
    )
    return per_col.unionByName(total)


def _whole():
    from pyspark.sql import Window

    # The unpivoted profile has one row per column, so a whole-table window is tiny.
    return Window.partitionBy(F.lit(0))


def null_cell_count(columns: list[str]) -> Column:
    """Number of null cells in a row over ``columns``."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def row_null_distribution(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How many rows have exactly k null cells, for every k that occurs."""
    cols = columns or df.columns
    return (
        df.select(null_cell_count(cols).alias("k"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("incomplete", F.col("k") > 0)
    )


def flag_copies(df: DataFrame, subset: list[str] | None = None, row_id: str = ROW_ID) -> DataFrame:
    """Mark every copy of a row after its first occurrence with ``is_copy``.

    Rows are copies when equal in ``subset`` (all data columns by default; nulls equal
    nulls). ``row_id`` must identify physical rows (see ``sources.tables.with_row_id``); the
    occurrence with the smallest id stays unflagged. The first occurrences come from a
    grouped ``min`` with partial aggregation, then a join on the unique row id, so a row
    copied a billion times never lands in one task as a window partition would.
    """
    cols = subset or [c for c in df.columns if c != row_id]
    firsts = df.groupBy(*[F.col(c) for c in cols]).agg(F.min(row_id).alias(row_id)).select(
        row_id, F.lit(True).alias("_first")
    )
    out = df.join(firsts, on=row_id, how="left")
    return out.select(*[c for c in df.columns if c != row_id], F.col("_first").isNull().alias("is_copy"))


def flag_equal_rows(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every row, with ``is_copy`` true on all but one of each set of rows equal in all columns.

    Equal rows can't be told apart, so they are counted, with partial aggregation, and
    written out again as often. Large counts are cut into chunks of at most ``chunk`` rows,
    which are spread over all tasks.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), "_n", F.lit(chunk).cast("long"))))
    turns = F.sequence("_first", F.least("_n", F.col("_first") + chunk - 1))
    return chunks.repartition("_first", *df.columns).withColumn("_turn", F.explode(turns)).select(
        *df.columns, (F.col("_turn") > 1).alias("is_copy"))


def mode_value(df: DataFrame, column: Column | str):
    """The commonest non-null value, the smallest on a tie (a driver-side scalar).

    Value counts are aggregated on the cluster; only the single winning value reaches the
    driver.
    """
    c = F.col(column) if isinstance(column, str) else column
    counts = df.select(c.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").count()
    row = counts.orderBy(F.col("count").desc(), F.col("_v").asc()).limit(1).collect()
    return row[0]["_v"] if row else None


def mode_values(df: DataFrame, columns: dict[str, Column]) -> dict:
    """The mode of several columns at once (smallest value on a tie), in one job.

    Each column is unpivoted beside its name as JSON text, counted per (name, value)
    with partial aggregation, and each name's winner is the minimum of
    (-count, value): one more aggregation, never a sort of all values. Only one value
    per name reaches the driver, in its column's type.
    """
    names = list(columns)
    types = [df.select(columns[k].alias("v")).schema["v"].dataType.simpleString() for k in names]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("_k"), F.to_json(F.struct(columns[k].alias("v"))).alias("_j"),
                 columns[k].isNotNull().alias("_ok"))
        for k in names
    ])).alias("_r")).select("_r.*").where("_ok")
    counts = long.groupBy("_k", "_j").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(*[
        F.min(F.when(F.col("_k") == k, F.struct(
            (-F.col("_n")).alias("n"), F.from_json("_j", f"v {t}")["v"].alias("v")
        ))).alias(f"_m{i}")
        for i, (k, t) in enumerate(zip(names, types))
    ]).first()
    return {k: (best[f"_m{i}"]["v"] if best[f"_m{i}"] is not None else None) for i, k in enumerate(names)}


def drop_null_columns(df: DataFrame, how: str = "any") -> DataFrame:
    """Drop columns that are partly (``any``) or wholly (``all``) null.

    The schema depends on the data, so this runs one aggregation (a single row of counts)
    before returning the narrowed DataFrame.
    """
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]
    ).first()
    total = row["_rows"]
    keep = [
        c for c in df.columns
        if (row[c] == total if how == "any" else (row[c] > 0 or total == 0))
    ]
    return df.select(*keep)


def outside_count(ok: Column) -> Column:
    """Count rows where ``ok`` is false or null."""
    return F.count_if(~F.coalesce(ok, F.lit(False)))


def cap_values(c: Column, lo: float | None, hi: float | None) -> Column:
    """Limit values to [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out
