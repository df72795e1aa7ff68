import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.cleaning import flag_copies, flag_equal_rows
from quarry.operators.ordering import global_positions
from quarry.operators.profiling import histogram
from quarry.operators.quantiles import exact_quantiles


def _rows(seed, n):
    rng = np.random.default_rng(seed)
    # One hot group holding most rows, repeated values, and some nulls.
    g = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c"], n))
    v = np.round(rng.normal(0, 10, n), 1)
    v[rng.random(n) < 0.05] = np.nan
    return [(str(a), None if np.isnan(b) else float(b)) for a, b in zip(g, v)]


@pytest.mark.parametrize("seed,n,parts", [(1, 2000, 7), (2, 500, 3), (3, 50, 16)])
def test_exact_quantiles_match_numpy(spark, seed, n, parts):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], num_slices=parts).collect()}
    low = {r["g"]: r for r in exact_quantiles(df, "v", {"m": 0.5}, ["g"], "lower", num_slices=parts).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, grp in pdf.groupby("g"):
        vals = np.sort(grp["v"].to_numpy())
        for k, p in probs.items():
            assert got[g][k] == pytest.approx(np.quantile(vals, p, method="linear"), abs=1e-9)
        assert low[g]["m"] == vals[(len(vals) - 1) // 2]
        assert got[g]["n"] == len(vals)
    whole = exact_quantiles(df, "v", {"m": 0.5}).first()
    assert whole["m"] == pytest.approx(np.median(pdf["v"]))


def test_flag_copies_keeps_one_of_each(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")]
    df = spark.createDataFrame(rows, "x int, y string").withColumn("_row_id", F.monotonically_increasing_id())
    out = flag_copies(df, ["x", "y"]).collect()
    assert len(out) == 6 and sum(not r["is_copy"] for r in out) == 3


def test_global_positions_follow_the_order(spark):
    rng = np.random.default_rng(5)
    vals = [(int(i), float(v)) for i, v in enumerate(rng.normal(size=300))]
    df = spark.createDataFrame(vals, "id long, v double").repartition(4)
    got = {r["id"]: r["position"] for r in global_positions(df, [F.col("v").desc(), F.col("id")], num_partitions=6).collect()}
    want = {i: p + 1 for p, (i, _) in enumerate(sorted(vals, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_global_positions_of_a_large_wide_table(spark):
    n = 1_000_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.md5(F.col("id").cast("string")).alias("extra"))
    out = global_positions(df, [F.col("k")], num_partitions=8)
    assert out.where("position <> k + 1").count() == 0
    assert out.agg(F.countDistinct("position")).first()[0] == n


def test_exact_quantiles_of_many_values_and_a_null_group(spark):
    df = spark.range(1_000_000).select(F.when(F.col("id") % 3 > 0, F.lit("a")).alias("g"), F.rand(3).alias("v"))
    df = df.checkpoint()
    want = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.expr("percentile(v, array(0.25, 0.5, 0.9)) AS q")).collect()}
    got = exact_quantiles(df, "v", {"a": 0.25, "b": 0.5, "c": 0.9}, ["g"]).collect()
    assert {r["g"] for r in got} == {None, "a"}
    for r in got:
        assert [r["a"], r["b"], r["c"]] == pytest.approx(want[r["g"]], abs=1e-12)


@pytest.mark.parametrize("most_groups", [1000, 1])
def test_exact_quantiles_sort_only_the_wanted_slices(spark, monkeypatch, most_groups):
    from quarry.operators import quantiles

    monkeypatch.setattr(quantiles, "BROADCAST_MAX_GROUPS", most_groups)
    rng = np.random.default_rng(11)
    rows = [(g, float(v)) for g in ("a", None) for v in np.where(rng.random(3000) < 0.2, 0.5, rng.normal(size=3000))]
    df = spark.createDataFrame([*rows, *rows[:50], ("a", None), (None, None), ("empty", None)], "g string, v double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = exact_quantiles(df, "v", {"low": 0.25, "mid": 0.5, "high": 0.75}, ["g"])
        got = {r["g"]: (r["n"], r["low"], r["mid"], r["high"]) for r in out.collect()}
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert set(got) == {"a", None}
    for g, found in got.items():
        values = [v for k, v in [*rows, *rows[:50]] if k == g]
        assert found == pytest.approx((len(values), *np.quantile(values, [0.25, 0.5, 0.75])))
    assert ("SortMergeJoin" in plan) == (most_groups == 1)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(9)
    vals = rng.exponential(3.0, 1000)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = [r["n"] for r in histogram(df, "v", 10).orderBy("bin").collect()]
    want, _ = np.histogram(vals, bins=10)
    assert got == list(want)
    one = histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 10).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["n"]) for r in one] == [(1, 2.0, 2.0, 2)]


def test_edges_histogram_matches_numpy(spark):
    from quarry.operators.profiling import edges_histogram

    rng = np.random.default_rng(4)
    a = rng.integers(-80, 1500, 500).astype(float)
    b = rng.integers(-80, 1500, 500).astype(float)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)] + [(None, 1440.0)], "a double, b double")
    edges = [-60.0, 0.0, 15.0, 60.0, 180.0, 1440.0]
    got = {(r["series"], r["bin"]): r["n"] for r in edges_histogram(df, ["a", "b"], edges).collect()}
    for name, vals in (("a", a), ("b", np.append(b, 1440.0))):
        inside = vals[(vals >= -60) & (vals <= 1440)]
        want, _ = np.histogram(inside, bins=edges)
        assert [got[(name, i)] for i in range(1, 6)] == list(want)


def test_normalized_crosstab_matches_pandas(spark):
    from quarry.operators.profiling import normalized_crosstab

    rng = np.random.default_rng(8)
    rows = [(int(y), str(s)) for y, s in zip(rng.integers(2020, 2024, 300), rng.choice(["p", "q", "r"], 300))]
    rows += [(None, "p"), (2021, None)]
    df = spark.createDataFrame(rows, "yr int, ch string")
    got = {(r["yr"], r["ch"]): (r["n"], r["share"]) for r in normalized_crosstab(df, "yr", "ch", "ch").collect()}
    pdf = pd.DataFrame(rows, columns=["yr", "ch"]).dropna()
    counts = pd.crosstab(pdf["yr"], pdf["ch"])
    shares = pd.crosstab(pdf["yr"], pdf["ch"], normalize="columns")
    assert len(got) == counts.size
    for y in counts.index:
        for c in counts.columns:
            n, share = got[(int(y), c)]
            assert n == counts.loc[y, c] and share == pytest.approx(shares.loc[y, c])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=60), st.integers(1, 7))
def test_carry_forward_matches_pandas_ffill(spark, values, bucket):
    from quarry.operators.fill import carry_forward

    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values, start=1)], "k string, pos int, v int")
    got = [r["out"] for r in carry_forward(df, ["k"], "pos", "v", "out", bucket_size=bucket).orderBy("pos").collect()]
    want = pd.Series(values, dtype="float").ffill().tolist()
    assert [None if x is None else float(x) for x in got] == [None if pd.isna(x) else x for x in want]


def test_mode_values_in_one_pass(spark):
    from quarry.operators.cleaning import mode_value, mode_values

    df = spark.createDataFrame([("b", 3), ("a", 3), ("b", 1), ("a", 1), (None, 2), ("c", None)], "s string, n int")
    got = mode_values(df, {"s": F.col("s"), "n": F.col("n"), "empty": F.lit(None).cast("int")})
    assert got == {"s": "a", "n": 1, "empty": None}
    assert mode_value(df, "s") == "a"


def test_equal_rows_are_written_out_again_across_chunks(spark):
    rows = [(1, "a")] * 7 + [(2, None)] * 2 + [(None, None)] + [(3, "c")] * 4
    out = flag_equal_rows(spark.createDataFrame(rows, "x int, y string"), chunk=3).collect()
    assert sorted(((r["x"], r["y"]) for r in out), key=str) == sorted(rows, key=str)
    assert sorted((r["x"] or 0) for r in out if not r["is_copy"]) == [0, 1, 2, 3]
