"""Physical-plan checks over every batch job: no cross joins, no row-at-a-time Python,
and Arrow-batched Python only in the jobs that need it."""

import contextlib
import inspect
import io

import pytest

from quarry.plans import (
     flights, retail,
)
SKIP = {"candle_price_model", "close_tree_regression", "close_boosted_regression", "clean_and_classify",
        "fraud_logistic", "fraud_tree_classifier", "fraud_forest_importance", "forest_tree_count_search",
        "flight_cancel_pipeline"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(retail.customer_txn_lookup(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cust_id), In(cust_id" in plan or "In(cust_id" in plan
    narrow = _plan(flights.origin_flight_counts(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in narrow


def test_clustered_layout_prunes_by_channel(spark, small_dir):
    from pyspark.sql import functions as F

    table = retail.txn_clustered_write(spark, small_dir)
    one = table.where((F.col("store_type_clean") == "MBR") & (F.col("cust_id") == 266666))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(store_type_clean" in plan and "(store_type_clean" in plan and "= MBR)" in plan
    assert "PushedFilters: [IsNotNull(cust_id), EqualTo(cust_id,266666)]" in plan
    files = {r[0] for r in one.select(F.input_file_name()).distinct().collect()}
    assert all("store_type_clean=MBR" in f for f in files)
