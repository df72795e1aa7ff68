import json

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from quarry.plans import synthetic
from quarry.sources.api import enrich_by_key, fetch_all_pages, fetch_rows
from quarry.sources.synthetic import linspace


def test_synthetic_rows_recover_planted_coefficients(spark, small_dir):
    d = synthetic.synthetic_labelled_rows(spark, small_dir)
    assert d.count() == spark.read.parquet(f"{small_dir}/card_payments.parquet").count()
    again = synthetic.synthetic_labelled_rows(spark, small_dir).repartition(3)
    assert sorted(map(tuple, d.collect())) == sorted(map(tuple, again.collect()))
    v = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="f").transform(d)
    m = LinearRegression(featuresCol="f", labelCol="y").fit(v)
    assert list(m.coefficients) == pytest.approx(synthetic.COEF, abs=0.05)


def test_linspace(spark):
    xs = [r["x"] for r in linspace(spark, -1.0, 1.0, 5).orderBy("i").collect()]
    assert xs == pytest.approx([-1.0, -0.5, 0.0, 0.5, 1.0])


class Flaky:
    """A made-up paged service: page 1 reports 3 pages; odd keys fail once with 503."""

    def __init__(self):
        self.seen = set()

    def __call__(self, params, timeout):
        key = (params["team"], params["page"])
        if params["team"] % 2 and key not in self.seen:
            self.seen.add(key)
            return 503, None
        return 200, json.dumps({"data": [params["page"]], "meta": {"total_pages": 3}})


def test_paged_fetch_retries_and_expands(spark):
    req = spark.createDataFrame([(1,), (2,)], "team int")
    out = fetch_all_pages(req, ["team"], Flaky(), clients=2, pause=0.0)
    rows = sorted((r["team"], r["page"], r["status"], r["attempts"]) for r in out.collect())
    assert rows == [(1, 1, 200, 2), (1, 2, 200, 2), (1, 3, 200, 2), (2, 1, 200, 1), (2, 2, 200, 1), (2, 3, 200, 1)]


def test_failures_become_rows(spark):
    def broken(params, timeout):
        raise TimeoutError("no answer")

    out = fetch_rows(spark.createDataFrame([(7,)], "k int"), ["k"], broken, clients=1, attempts=2, pause=0.0).first()
    assert out["status"] == 0 and out["attempts"] == 2 and "TimeoutError" in out["body"]


def test_enrich_fetches_each_key_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def service(params, timeout):
        calls.add(1)
        return 200, json.dumps({"info": [{"v": params["k"] * 10}]})

    df = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, None)], "id int, k int")
    out = {r["id"]: r["v"] for r in enrich_by_key(df, "k", service, "info array<struct<v:int>>", {"v": "info[0].v"},
                                                  clients=2, pause=0.0).collect()}
    assert out == {1: 50, 2: 50, 3: 60, 4: None}
    assert calls.value == 2


def test_responses_are_handed_on_by_the_size_of_their_bodies():
    from quarry.sources.api import response_frames

    made = []

    def rows():
        for i in range(5):
            made.append(i)
            yield {"id": i, "body": "x" * 10 if i else None}

    frames = response_frames(rows(), ["id", "body"], held_chars=20)
    assert next(frames)["id"].tolist() == [0, 1, 2] and made == [0, 1, 2]
    assert [f["id"].tolist() for f in frames] == [[3, 4]]
