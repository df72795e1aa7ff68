"""Trailing means and neighbours across the borders of time slices."""

import random

from pyspark.sql import functions as F

from quarry.operators.rolling import neighbours, trailing_means


def series(spark):
    """Times at odd distances, with gaps longer than several slices."""
    rng, rows = random.Random(2), []
    for key in "ab":
        at = rng.randrange(-50, 50)
        for _ in range(150):
            rows.append((key, at, float(rng.randrange(100))))
            at += rng.choice([1, 1, 2, 9, 10, 11, 70])
    return rows, spark.createDataFrame(rows, "k string, at long, v double").repartition(5)


def test_means_reach_over_borders(spark):
    rows, df = series(spark)
    got = trailing_means(df, ["k"], F.col("at"), "v", {"short": 3, "long": 10}, slice_ms=20).collect()
    assert len(got) == len(rows)
    for r in got:
        for name, span in (("short", 3), ("long", 10)):
            near = [v for k, at, v in rows if k == r["k"] and r["at"] - span < at <= r["at"]]
            assert abs(r[name] - sum(near) / len(near)) < 1e-9


def test_neighbours_reach_over_borders(spark):
    rows, df = series(spark)
    times = {key: sorted(at for k, at, _ in rows if k == key) for key in "ab"}
    got = sorted(map(tuple, neighbours(df, ["k"], F.col("at"), slice_ms=10).collect()))
    assert got == sorted((k, a, b) for k, own in times.items() for a, b in zip(own, own[1:]))
