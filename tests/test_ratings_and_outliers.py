import os

import numpy as np
import pytest

from quarry.operators.outliers import mahalanobis_distance
from quarry.operators.ratings import margin_ratings
from quarry.plans import payments
from tests.conftest import data_root
from tests.oracle import duck


def test_unlinked_teams_each_average_zero(spark):
    played = [(1, "a", "b", 6), (1, "a", "b", 2), (1, "c", "d", 10), (1, "d", "e", 3), (2, "a", "c", 1)]
    sides = [(s, *x) for s, a, b, m in played for x in ((a, b, m), (b, a, -m))]
    got = margin_ratings(spark.createDataFrame(sides, "s int, t string, o string, m int"), "s", "t", "o", "m").collect()
    rating = {(r["s"], r["t"]): r["rating"] for r in got}
    assert rating[1, "a"] == pytest.approx(2) and rating[1, "b"] == pytest.approx(-2) and rating[2, "a"] == pytest.approx(0.5)
    assert sum(rating[1, t] for t in "cde") == pytest.approx(0) and rating[1, "c"] - rating[1, "d"] == pytest.approx(10)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_outlier_scores_equal_numpy(spark, which):
    folder = os.path.join(data_root(), which)
    rows = np.array(duck(folder).execute(f"SELECT payment_id, {', '.join(payments.V_COLS)} FROM card_payments").fetchall(), float)
    finite = np.isfinite(rows).all(axis=1)
    x = rows[finite, 1:]
    apart = x - x.mean(axis=0)
    want = np.sqrt(np.einsum("ni,ij,nj->n", apart, np.linalg.inv(np.cov(x.T)), apart))
    got = payments.payment_outlier_scores(spark, folder).collect()
    assert len(got) == len(rows) and sum(r["score"] is None for r in got) == (~finite).sum()
    assert sorted(r["score"] for r in got if r["score"] is not None) == pytest.approx(sorted(want), rel=1e-6)
    assert sum(r["score"] ** 2 for r in got if r["score"] is not None) == pytest.approx(28 * (len(x) - 1))


def test_no_scores_without_an_inverse(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(a), float(b), float(a + b)) for i, (a, b) in enumerate(rng.normal(size=(50, 2)))]
    rows += [(50, float("nan"), 1.0, 1.0), (51, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    assert mahalanobis_distance(df, ["a", "b", "c"], "score").where("score is not null").count() == 0
    assert mahalanobis_distance(df, ["a", "b"], "score").where("score is null").count() == 2
    assert mahalanobis_distance(df.limit(0), ["a", "b"], "score").count() == 0
