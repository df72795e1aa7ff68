import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.apply import apply_rows, apply_scalar, apply_table
from quarry.operators.relational import (
    except_distinct,
    full_outer,
    keep_unique,
    map_values,
    numeric_columns,
    replace_values,
    rows_missing_any,
    union_distinct,
)


def test_column_and_row_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, None), (2, None, None), (3, "c", 1.0)], "k int, s string, x double")
    assert numeric_columns(df) == ["k", "x"]
    assert rows_missing_any(df, ["s", "x"]).count() == 2
    assert sorted(r["k"] for r in keep_unique(df, ["k", "s"]).collect()) == [1, 3]
    got = df.select(map_values(F.col("s"), {"a": "A"}).alias("m"), replace_values(F.col("s"), {"a": "A"}).alias("r")).collect()
    assert [r["m"] for r in got] == ["A", None, None, None] and [r["r"] for r in got] == ["A", None, None, "c"]


def test_set_operations_and_outer_join(spark):
    # Two small made-up tables for the test, with keys missing on each side.
    people = spark.createDataFrame([(2, "x"), (3, "y"), (6, "z"), (1, "w"), (4, "v"), (5, "u")], "k int, p string")
    cars = spark.createDataFrame([(1, "c1"), (2, "c2"), (3, "c3"), (7, "c7"), (9, "c9"), (5, "c5")], "k int, c string")
    assert sorted(r["k"] for r in except_distinct(people.select("k"), cars.select("k")).collect()) == [4, 6]
    assert full_outer(people, cars, "k").count() == 8
    assert union_distinct(people.select("k"), cars.select("k"), people.select("k")).count() == 8


def test_user_function_helpers(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "id int, t string")
    up = apply_scalar(lambda s: s.str.upper(), "string")
    assert [r[0] for r in df.select(up(F.col("t"))).orderBy(1).collect()] == ["A B", "C"]
    rows = apply_rows(df, lambda pdf: pd.DataFrame({"id": pdf["id"], "n": pdf["t"].str.len()}), "id int, n long")
    assert sorted(map(tuple, rows.collect())) == [(1, 3), (2, 1)]

    def words(text):
        for w in text.split(" "):
            yield (w,)

    out = apply_table(df, words, ["t"], "word string", ["id"])
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (1, "b"), (2, "c")]
