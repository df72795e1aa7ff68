import os

import numpy as np
import pytest

from quarry.plans import customers
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (customers.shopper_cohort_retention, customers.SHOPPER_COHORT_RETENTION_SQL),
    (customers.category_pair_affinity, customers.CATEGORY_PAIR_AFFINITY_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, which, fn, sql):
    folder = os.path.join(data_root(), which)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_whole_cohort_buys_in_its_first_month(spark, small_dir):
    first = customers.shopper_cohort_retention(spark, small_dir).where("months_since = 0").collect()
    n = duck(small_dir).execute(f"SELECT count(DISTINCT cust_id) FROM retail_txns WHERE qty > 0 AND "
                                f"{customers.SALE_DATE_SQL.format(c='tran_date')} IS NOT NULL").fetchone()[0]
    assert all(r["share"] == 1 for r in first) and sum(r["cohort_size"] for r in first) == n


def test_segments_are_compact_and_repeatable(spark):
    folder = os.path.join(data_root(), "sf0.01")
    first, second = (customers.shopper_segments(spark, folder).toPandas().sort_values("cust_id") for _ in range(2))
    assert (first.to_numpy() == second.to_numpy()).all() and len(first) >= 100
    x = np.log1p(first[["recency_days", "n_lines", "amount"]].clip(lower=0).to_numpy(float))
    x = (x - x.mean(0)) / x.std(0)
    segment = first["segment"].to_numpy()
    assert set(segment) == {0, 1, 2, 3}
    means = np.stack([x[segment == k].mean(0) for k in range(4)])
    away = ((x[:, None] - means) ** 2).sum(2)
    assert (away.argmin(1) == segment).mean() >= 0.95
    assert away[np.arange(len(x)), segment].sum() <= 0.5 * (x ** 2).sum()
