import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans import payments
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (payments.amount_min_max_scale, payments.AMOUNT_MIN_MAX_SCALE_SQL),
    (payments.payment_standard_scale, payments.PAYMENT_STANDARD_SCALE_SQL),
    (payments.payment_poly_features, payments.PAYMENT_POLY_FEATURES_SQL),
    (payments.payment_correlations, payments.PAYMENT_CORRELATIONS_SQL),
    (payments.payment_amount_capping, payments.PAYMENT_AMOUNT_CAPPING_SQL),
    (payments.replicate_scaled_payments, payments.REPLICATE_SCALED_PAYMENTS_SQL),
    (payments.payments_page_slice, payments.PAYMENTS_PAGE_SLICE_SQL),
    (payments.rule_confusion_matrix, payments.RULE_CONFUSION_MATRIX_SQL),
    (payments.rule_binary_metrics, payments.RULE_BINARY_METRICS_SQL),
    (payments.slope_loss_grid, payments.SLOPE_LOSS_GRID_SQL),
    (payments.payment_numeric_profile, payments.PAYMENT_NUMERIC_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_split_is_stable_and_sized(spark, mid_dir):
    a = payments.payment_train_test_split(spark, mid_dir)
    b = payments.payment_train_test_split(spark, mid_dir).repartition(7)
    n = a.count()
    assert a.select("payment_id").distinct().count() == n
    ta = {r[0] for r in a.where("split = 'test'").select("payment_id").collect()}
    tb = {r[0] for r in b.where("split = 'test'").select("payment_id").collect()}
    assert ta == tb
    assert abs(len(ta) - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_approx_quantiles_rank_error(spark, odd_dir):
    vals = sorted(r[0] for r in spark.read.parquet(f"{odd_dir}/card_payments.parquet").where("amount is not null").select("amount").collect())
    n = len(vals)
    for r in payments.approx_amount_quantiles(spark, odd_dir).collect():
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n


def test_clean_and_classify(spark, mid_dir):
    rows = {r["split"]: r for r in payments.clean_and_classify(spark, mid_dir).collect()}
    labelled = spark.read.parquet(f"{mid_dir}/card_payments.parquet").where("class is not null").count()
    assert rows["train"]["n"] + rows["test"]["n"] == labelled
    if rows["test"]["n_pos"] >= 10:
        assert rows["test"]["precision"] >= 0.5 and rows["test"]["recall"] >= 0.5


def test_forest_importance_and_search(spark, mid_dir):
    imp = payments.fraud_forest_importance(spark, mid_dir).collect()
    assert len(imp) == 30 and all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 31))
    s = payments.forest_tree_count_search(spark, mid_dir).collect()
    assert sorted(r["num_trees"] for r in s) == [10, 50, 100]
    assert sum(r["is_best"] for r in s) == 1


def test_forest_finds_rare_frauds(spark, tmp_path):
    # Payments made up for this test: 2% are frauds, which differ from the others in three features.
    rng = np.random.default_rng(8)
    n = 5_000
    fraud = (np.arange(n) % 50 == 0).astype(int)
    rows = pd.DataFrame({f"v{i}": rng.normal(size=n) + (2.5 * fraud if i in (3, 14, 17) else 0) for i in range(1, 29)})
    rows = rows.assign(payment_id=np.arange(n), time_s=np.arange(n, dtype=float), amount=rng.exponential(80, n), **{"class": fraud})
    schema = spark.read.parquet(f"{data_root()}/sf0.001/card_payments.parquet").schema
    made = spark.createDataFrame(rows)
    made.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{tmp_path}/card_payments.parquet")
    test = next(r for r in payments.clean_and_classify(spark, str(tmp_path)).collect() if r["split"] == "test")
    assert test["n_pos"] >= 10
    assert test["precision"] >= 0.5 and test["recall"] >= 0.5
