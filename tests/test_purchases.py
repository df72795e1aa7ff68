import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.search import ranked_search
from quarry.plans import candles, companies, purchases, reviews
from quarry.sources.loads import PartitionLoads
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (purchases.txn_union_extracts, purchases.TXN_UNION_EXTRACTS_SQL),
    (purchases.shop_extract_changes, purchases.SHOP_EXTRACT_CHANGES_SQL),
    (purchases.shop_daily_refresh, purchases.SHOP_DAILY_REFRESH_SQL),
    (companies.company_search_ranking, companies.COMPANY_SEARCH_RANKING_SQL),
    (purchases.txn_missing_amounts, purchases.TXN_MISSING_AMOUNTS_SQL),
    (purchases.shopper_last_purchase, purchases.SHOPPER_LAST_PURCHASE_SQL),
    (purchases.txn_analysis_table, purchases.TXN_ANALYSIS_TABLE_SQL),
    (companies.company_exclusion_filter, companies.COMPANY_EXCLUSION_FILTER_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, which, fn, sql):
    folder = os.path.join(data_root(), which)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_close_coefficients_leave_residuals_that_sum_to_zero(spark, small_dir):
    found = {r["term"]: r["coefficient"] for r in candles.candle_close_coefficients(spark, small_dir).collect()}
    assert set(found) == {"intercept", "open", "high", "low", "volume"}
    rows = candles.typed_candles(spark, small_dir)
    guess = sum((F.col(c) * v for c, v in found.items() if c != "intercept"), F.lit(found["intercept"]))
    total, size = rows.agg(F.sum(F.col("close") - guess), F.sum(F.abs("close"))).first()
    assert abs(total) < 1e-6 * size


def test_verdicts_are_predicted_better_than_the_commonest(spark):
    out = reviews.payment_pipeline_labels(spark, os.path.join(data_root(), "sf0.1")).cache()
    assert out.where("predicted is null").count() == 0
    test = out.where("split = 'test'")
    n, right = test.agg(F.count(F.lit(1)), F.avg((F.col("predicted") == F.col("verdict")).cast("int"))).first()
    assert n >= 500 and right >= test.groupBy("verdict").count().agg(F.max("count")).first()[0] / n + 0.1


def test_loads_replace_the_days_they_cover(spark, tmp_path, monkeypatch):
    table = PartitionLoads(spark, str(tmp_path / "table"), "day")

    schema = StructType.fromDDL("day date, n int")

    def load(*rows):
        table.replace(spark.createDataFrame([(dt.date(2024, 1, day), n) for day, n in rows], schema))

    def stored():
        return sorted((r["day"].day, r["n"]) for r in table.read(schema).collect())

    load((1, 10), (2, 20), (2, 21))
    load((2, 30), (3, 31))
    assert stored() == [(1, 10), (2, 30), (3, 31)]
    load((2, 30), (3, 31))
    assert stored() == [(1, 10), (2, 30), (3, 31)]
    with monkeypatch.context() as crash:
        # The data is written, but the load breaks off before it is marked as done.
        crash.setattr(type(spark), "read", property(lambda self: 1 / 0))
        crash.setattr(table, "_markers", lambda: None)
        with pytest.raises(ZeroDivisionError):
            load((1, 99), (4, 99))
    assert stored() == [(1, 10), (2, 30), (3, 31)]
    load((1, 40))
    assert stored() == [(1, 40), (2, 30), (3, 31)]


def test_search_ignores_case_and_punctuation(spark):
    texts = ["Silver night, silver-harbor", "SILVER; NIGHT? silver/harbor", "the night_bus", "...", None, "nights silvery"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r["id"]: (r["n_matched"], r["score"]) for r in ranked_search(docs, "id", "t", ["Silver", "harbor", "night"]).collect()}
    assert set(got) == {0, 1, 2} and got[0] == got[1] and got[0][0] == 3 and 0 < got[2][1] < got[0][1]
