import pytest

from quarry.plans import retail
from tests.oracle import assert_same, duck

CASES = [
    (retail.retail_report, retail.RETAIL_REPORT_SQL),
    (retail.customer_spend_summary, retail.CUSTOMER_SPEND_SUMMARY_SQL),
    (retail.year_store_crosstab, retail.YEAR_STORE_CROSSTAB_SQL),
    (retail.category_revenue_share, retail.CATEGORY_REVENUE_SHARE_SQL),
    (retail.unknown_customer_txns, retail.UNKNOWN_CUSTOMER_TXNS_SQL),
    (retail.inactive_shoppers, retail.INACTIVE_SHOPPERS_SQL),
    (retail.customer_master_union, retail.CUSTOMER_MASTER_UNION_SQL),
    (retail.customer_txn_lookup, retail.CUSTOMER_TXN_LOOKUP_SQL),
    (retail.repeated_transaction_ids, retail.REPEATED_TRANSACTION_IDS_SQL),
    (retail.txn_duplicate_flags, retail.TXN_DUPLICATE_FLAGS_SQL),
    (retail.store_type_counts, retail.STORE_TYPE_COUNTS_SQL),
    (retail.store_type_one_hot, retail.STORE_TYPE_ONE_HOT_SQL),
    (retail.store_type_index, retail.STORE_TYPE_INDEX_SQL),
    (retail.table_shape, retail.TABLE_SHAPE_SQL),
    (retail.txn_null_profile, retail.TXN_NULL_PROFILE_SQL),
    (retail.txn_row_nulls, retail.TXN_ROW_NULLS_SQL),
    (retail.txn_domain_check, retail.TXN_DOMAIN_CHECK_SQL),
    (retail.txn_amount_bands, retail.TXN_AMOUNT_BANDS_SQL),
    (retail.extreme_amount_rows, retail.EXTREME_AMOUNT_ROWS_SQL),
    (retail.category_sale_median, retail.CATEGORY_SALE_MEDIAN_SQL),
    (retail.txn_box_by_store, retail.TXN_BOX_BY_STORE_SQL),
    (retail.amount_histogram, retail.AMOUNT_HISTOGRAM_SQL),
    (retail.txn_describe, retail.TXN_DESCRIBE_SQL),
    (retail.txn_period_filter, retail.TXN_PERIOD_FILTER_SQL),
    (retail.txn_clustered_write, retail.TXN_CLUSTERED_WRITE_SQL),
    (retail.txn_csv_ingest, retail.TXN_CSV_INGEST_SQL),
    (retail.shopper_fill_missing, retail.SHOPPER_FILL_MISSING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_drop_null_columns_keeps_only_complete_columns(spark, odd_dir):
    out = retail.drop_null_columns(spark, odd_dir)
    con = duck(odd_dir)
    for c in out.columns:
        assert con.execute(f"select count(*) from retail_txns where {c} is null").fetchone()[0] == 0
    assert "transaction_id" in out.columns and "total_amt" not in out.columns


@pytest.mark.parametrize("which", ["small", "odd"])
def test_added_sql_and_outer_join(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(retail.channel_sales_sql(spark, d), duck(d), retail.CHANNEL_SALES_SQL_SQL)
    assert_same(retail.shopper_activity_outer(spark, d), duck(d), retail.SHOPPER_ACTIVITY_OUTER_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_return_lag_self_join(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(retail.txn_return_lag(spark, d), duck(d), retail.TXN_RETURN_LAG_SQL)
    assert_same(retail.customer_id_reconciliation(spark, d), duck(d), retail.CUSTOMER_ID_RECONCILIATION_SQL)
