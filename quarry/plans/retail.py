"""Retail point-of-sale jobs over ``retail_txns``, ``shoppers`` and ``product_cats``.

Every job is ``job(spark, data_dir) -> DataFrame`` and reads the raw tables of that folder.
Shared rules:

* the sales channel is cleaned by ``functions.cleaning.clean_channel`` (outer blanks and
  letter case removed, unknown spellings null);
* sale days are read as ``dd-MM-yyyy``, ``dd/MM/yyyy`` or ``yyyy-MM-dd``; other text gives
  null;
* one customer may hold a large share of all rows, so per-customer work is pre-aggregated
  before any join on ``cust_id`` and no window is partitioned by customer.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import CHANNELS, clean_channel, parse_day_first_date, parse_mixed_date
from quarry.operators.cleaning import (
    drop_null_columns as _drop_null_columns,
    flag_equal_rows,
    mode_values,
    null_profile,
    outside_count,
    row_null_distribution,
)
from quarry.operators.features import indicator_columns
from quarry.operators.joins import broadcast_if_small
from quarry.operators.profiling import box_stats, describe, histogram, normalized_crosstab
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.relational import except_distinct
from quarry.sources.delimited import read_padded_csv, write_padded_csv
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

TXN_COLUMNS = [
    "transaction_id", "cust_id", "tran_date", "prod_subcat_code", "prod_cat_code",
    "qty", "rate", "tax", "total_amt", "store_type",
]
TXN_SCHEMA = (
    "transaction_id bigint, cust_id bigint, tran_date string, prod_subcat_code int, "
    "prod_cat_code int, qty int, rate double, tax double, total_amt double, store_type string"
)

# DuckDB forms of the shared cleaning rules, used by the SQL statements below.
CLEAN_CHANNEL_SQL = (
    "CASE lower(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')) "
    "WHEN 'e-shop' THEN 'e-Shop' WHEN 'mbr' THEN 'MBR' "
    "WHEN 'flagship store' THEN 'Flagship store' WHEN 'teleshop' THEN 'TeleShop' END"
)
SALE_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN try_strptime({c}, '%d-%m-%Y') "
    "WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y') "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END"
)
_CH = CLEAN_CHANNEL_SQL.format(c="store_type")
_YR = "CAST(year(" + SALE_DATE_SQL.format(c="tran_date") + ") AS INTEGER)"


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_txns")


def _sale_year(c="tran_date"):
    return F.year(parse_mixed_date(F.col(c))).cast("int")


# --------------------------------------------------------------------------- flagship


def retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per year, channel and product category after cleaning, written as a table.

    Cleaning, in order: drop whole-row copies (ignoring the transaction id); clean the
    channel and fill missing ones with the commonest cleaned channel of the deduplicated
    rows; unknown subcategory becomes -1; drop rows with no amount at all. Then shoppers and
    product categories are left-joined and lines, customers, known customers, the amount
    and returns are totalled per (year, channel, category).

    Plan: one shuffle deduplicates; the rows are then pre-aggregated per (year, channel,
    codes, customer), which collapses a heavy customer to a handful of rows before the
    shopper join, and the channel mode is read from that pre-aggregate (persisted, so the
    raw data is scanned once). Product categories are a small fixed table and are
    broadcast after a size check.
    """
    txns = _txns(spark, data_dir)
    deduped = txns.dropDuplicates([c for c in TXN_COLUMNS if c != "transaction_id"])
    rows = deduped.select(
        _sale_year().alias("yr"),
        clean_channel(F.col("store_type")).alias("channel"),
        F.col("prod_cat_code"),
        F.coalesce(F.col("prod_subcat_code"), F.lit(-1)).alias("subcat"),
        F.col("cust_id"),
        F.col("qty"),
        F.col("total_amt"),
        (F.col("rate").isNotNull() | F.col("tax").isNotNull() | F.col("total_amt").isNotNull()).alias("has_amount"),
    )
    pre = rows.groupBy("yr", "channel", "prod_cat_code", "subcat", "cust_id", "has_amount").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_amt").alias("amt"),
        F.count_if(F.col("qty") < 0).alias("n_returns"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fill = (
            pre.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.sum("n_lines").alias("n"))
            .orderBy(F.col("n").desc(), F.col("channel").asc()).limit(1).collect()
        )
        fill_value = fill[0]["channel"] if fill else None
        kept = pre.where("has_amount").withColumn(
            "channel", F.coalesce(F.col("channel"), F.lit(fill_value).cast("string"))
        )
        cats = broadcast_if_small(read_table(spark, data_dir, "product_cats"))
        with_cat = kept.join(
            cats,
            (kept.prod_cat_code == cats.prod_cat_code) & (kept.subcat == cats.prod_sub_cat_code),
            "left",
        ).select("yr", "channel", "prod_cat", "cust_id", "n_lines", "amt", "n_returns")
        per_customer = with_cat.groupBy("yr", "channel", "prod_cat", "cust_id").agg(
            F.sum("n_lines").alias("n_lines"), F.sum("amt").alias("amt"), F.sum("n_returns").alias("n_returns")
        )
        known = read_table(spark, data_dir, "shoppers").select(
            F.col("customer_id").alias("cust_id"), F.lit(True).alias("known")
        ).dropDuplicates(["cust_id"])
        joined = per_customer.join(known, "cust_id", "left")
        summary = joined.groupBy(F.col("yr"), F.col("channel").alias("store_type"), F.col("prod_cat")).agg(
            F.sum("n_lines").cast("long").alias("n_lines"),
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(F.col("known").isNotNull()).alias("n_known_customers"),
            F.sum("amt").alias("total_amt"),
            F.sum("n_returns").cast("long").alias("n_returns"),
        )
        out = fresh_dir(spark, "retail_report")
        summary.write.parquet(out)
    finally:
        pre.unpersist()
    return spark.read.parquet(out)


RETAIL_REPORT_SQL = f"""
WITH d AS (
  SELECT DISTINCT cust_id, tran_date, prod_subcat_code, prod_cat_code, qty, rate, tax, total_amt, store_type
  FROM retail_txns),
c AS (SELECT *, {_CH} AS channel FROM d),
m AS (SELECT channel FROM c WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel ASC LIMIT 1),
f AS (
  SELECT {_YR} AS yr, coalesce(c.channel, (SELECT channel FROM m)) AS store_type,
         prod_cat_code, coalesce(prod_subcat_code, -1) AS subcat, cust_id, qty, total_amt
  FROM c WHERE NOT (rate IS NULL AND tax IS NULL AND total_amt IS NULL))
SELECT f.yr, f.store_type, p.prod_cat,
       count(*) AS n_lines,
       count(DISTINCT f.cust_id) AS n_customers,
       count(DISTINCT CASE WHEN s.customer_id IS NOT NULL THEN f.cust_id END) AS n_known_customers,
       sum(f.total_amt) AS total_amt,
       count(*) FILTER (WHERE f.qty < 0) AS n_returns
FROM f
LEFT JOIN (SELECT DISTINCT customer_id FROM shoppers) s ON f.cust_id = s.customer_id
LEFT JOIN product_cats p ON f.prod_cat_code = p.prod_cat_code AND f.subcat = p.prod_sub_cat_code
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- summaries


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer after dropping whole-row copies: lines, amount range and total, and the
    number of cleaned channels used. Grouped aggregation with partial combine, so a heavy
    customer costs no more shuffle than a light one."""
    d = _txns(spark, data_dir).dropDuplicates()
    return d.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("total_amt").alias("min_amt"),
        F.max("total_amt").alias("max_amt"),
        F.sum("total_amt").alias("sum_amt"),
        F.count_distinct(clean_channel(F.col("store_type"))).alias("n_store_types"),
    )


CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT cust_id, count(*) AS n_lines, min(total_amt) AS min_amt, max(total_amt) AS max_amt,
       sum(total_amt) AS sum_amt, count(DISTINCT {_CH}) AS n_store_types
FROM (SELECT DISTINCT * FROM retail_txns) GROUP BY cust_id
"""


def year_store_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by channel counts after dropping copies, zero cells kept, with each cell's share
    of its channel's lines."""
    d = _txns(spark, data_dir).dropDuplicates().select(
        _sale_year().alias("yr"), clean_channel(F.col("store_type")).alias("store_type")
    )
    return normalized_crosstab(d, "yr", "store_type", normalize_by="store_type").select(
        "yr", "store_type", "n", "share"
    )


YEAR_STORE_CROSSTAB_SQL = f"""
WITH b AS (
  SELECT {_YR} AS yr, {_CH} AS store_type FROM (SELECT DISTINCT * FROM retail_txns)),
k AS (SELECT * FROM b WHERE yr IS NOT NULL AND store_type IS NOT NULL),
p AS (SELECT yr, store_type, count(*) AS n FROM k GROUP BY 1, 2),
g AS (SELECT y.yr, s.store_type FROM (SELECT DISTINCT yr FROM k) y, (SELECT DISTINCT store_type FROM k) s)
SELECT g.yr, g.store_type, coalesce(p.n, 0) AS n,
       coalesce(p.n, 0) / sum(coalesce(p.n, 0)) OVER (PARTITION BY g.store_type) AS share
FROM g LEFT JOIN p ON g.yr = p.yr AND g.store_type = p.store_type
"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and subcategory, with shares of the total and of the category.

    Lines are aggregated per code pair first, then joined to the small category table, so
    the join and the share windows run over a handful of rows."""
    t = _txns(spark, data_dir)
    per_code = t.groupBy("prod_cat_code", "prod_subcat_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("total_amt").alias("revenue")
    )
    cats = broadcast_if_small(read_table(spark, data_dir, "product_cats"))
    j = per_code.join(
        cats,
        (per_code.prod_cat_code == cats.prod_cat_code) & (per_code.prod_subcat_code == cats.prod_sub_cat_code),
        "inner",
    )
    per = j.groupBy("prod_cat", "prod_subcat").agg(
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    # ``per`` has one row per category pair of the fixed category table.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    cat_total = F.sum("revenue").over(Window.partitionBy("prod_cat"))
    return per.select(
        "prod_cat", "prod_subcat", "n_lines", "revenue",
        F.when(total != 0, F.col("revenue") / total).alias("share"),
        F.when(cat_total != 0, F.col("revenue") / cat_total).alias("cat_share"),
    )


CATEGORY_REVENUE_SHARE_SQL = """
WITH j AS (
  SELECT p.prod_cat, p.prod_subcat, t.total_amt FROM retail_txns t
  JOIN product_cats p ON t.prod_cat_code = p.prod_cat_code AND t.prod_subcat_code = p.prod_sub_cat_code),
g AS (SELECT prod_cat, prod_subcat, count(*) AS n_lines, coalesce(sum(total_amt), 0.0) AS revenue FROM j GROUP BY 1, 2)
SELECT prod_cat, prod_subcat, n_lines, revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS share,
       revenue / nullif(sum(revenue) OVER (PARTITION BY prod_cat), 0) AS cat_share
FROM g
"""


# --------------------------------------------------------------------------- anti / semi joins


def unknown_customer_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose customer has no shopper row.

    The distinct customer ids of the transactions (partially aggregated, so a heavy
    customer is one row) are anti-joined to the shoppers; the resulting id set is broadcast
    into a semi join when it is small, so the transactions are not shuffled at all."""
    t = _txns(spark, data_dir)
    shopper_ids = read_table(spark, data_dir, "shoppers").select(F.col("customer_id").alias("cust_id"))
    unknown = t.select("cust_id").distinct().join(shopper_ids, "cust_id", "left_anti")
    return t.join(broadcast_if_small(unknown, materialize=True), "cust_id", "left_semi").select(*TXN_COLUMNS)


UNKNOWN_CUSTOMER_TXNS_SQL = """
SELECT * FROM retail_txns t WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = t.cust_id)
"""


def inactive_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers who never appear in any transaction (returns count as appearing)."""
    s = read_table(spark, data_dir, "shoppers")
    seen = _txns(spark, data_dir).select(F.col("cust_id").alias("customer_id")).distinct()
    return s.join(seen, "customer_id", "left_anti")


INACTIVE_SHOPPERS_SQL = """
SELECT * FROM shoppers s WHERE NOT EXISTS (SELECT 1 FROM retail_txns t WHERE t.cust_id = s.customer_id)
"""


def customer_master_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper master plus one stub row per transaction customer missing from it."""
    s = read_table(spark, data_dir, "shoppers")
    stub_ids = (
        _txns(spark, data_dir).select(F.col("cust_id").alias("customer_id")).distinct()
        .join(s.select("customer_id"), "customer_id", "left_anti")
    )
    stubs = stub_ids.select(
        "customer_id",
        F.lit(None).cast("string").alias("dob"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("int").alias("city_code"),
        F.lit("stub").alias("source"),
    )
    return s.withColumn("source", F.lit("master")).unionByName(stubs)


CUSTOMER_MASTER_UNION_SQL = """
SELECT customer_id, dob, gender, city_code, 'master' AS source FROM shoppers
UNION ALL
SELECT DISTINCT cust_id, NULL, NULL, CAST(NULL AS INTEGER), 'stub' FROM retail_txns t
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = t.cust_id)
"""


def customer_txn_lookup(spark: SparkSession, data_dir: str, customer_ids=(266666, 300000)) -> DataFrame:
    """Every transaction of the listed customers; the filter is pushed into the scan."""
    return _txns(spark, data_dir).where(F.col("cust_id").isin(list(customer_ids)))


CUSTOMER_TXN_LOOKUP_SQL = "SELECT * FROM retail_txns WHERE cust_id IN (266666, 300000)"


# --------------------------------------------------------------------------- duplicates


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on two or more rows, with their row count, distinct-row count and
    whether any of them is a return. Whole rows are counted first (nulls equal nulls),
    so exact copies collapse before the per-id grouping."""
    rows = _txns(spark, data_dir).groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        rows.groupBy("transaction_id").agg(
            F.sum("c").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.coalesce(F.max(F.col("qty") < 0), F.lit(False)).alias("has_return"),
        ).where(F.col("n_rows") >= 2)
    )


REPEATED_TRANSACTION_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM retail_txns GROUP BY ALL)
SELECT transaction_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       coalesce(bool_or(qty < 0), false) AS has_return
FROM d GROUP BY transaction_id HAVING sum(c) >= 2
"""


def txn_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with ``is_copy`` true on all but one occurrence of each
    distinct row."""
    return flag_equal_rows(read_table(spark, data_dir, "retail_txns").select(*TXN_COLUMNS))


TXN_DUPLICATE_FLAGS_SQL = """
SELECT * EXCLUDE (rn), rn > 1 AS is_copy FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, cust_id, tran_date, prod_subcat_code,
         prod_cat_code, qty, rate, tax, total_amt, store_type) AS rn
  FROM retail_txns)
"""


# --------------------------------------------------------------------------- channel labels


def store_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw channel spelling, with the clean channel it maps to."""
    return (
        _txns(spark, data_dir).groupBy(F.col("store_type").alias("raw_value")).agg(F.count(F.lit(1)).alias("n"))
        .select("raw_value", clean_channel(F.col("raw_value")).alias("store_type"), "n")
    )


STORE_TYPE_COUNTS_SQL = f"""
SELECT raw_value, {CLEAN_CHANNEL_SQL.format(c='raw_value')} AS store_type, n
FROM (SELECT store_type AS raw_value, count(*) AS n FROM retail_txns GROUP BY 1)
"""


def _indicator_name(level: str) -> str:
    return "is_" + level.lower().replace("-", "_").replace(" ", "_")


def store_type_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per channel for every transaction row (all 0 for unknown channels)."""
    flags = indicator_columns(clean_channel(F.col("store_type")), CHANNELS, _indicator_name)
    return _txns(spark, data_dir).select("transaction_id", "qty", *[c.alias(n) for n, c in flags.items()])


STORE_TYPE_ONE_HOT_SQL = f"""
SELECT transaction_id, qty,
  CAST(coalesce({_CH} = 'e-Shop', false) AS INTEGER) AS is_e_shop,
  CAST(coalesce({_CH} = 'MBR', false) AS INTEGER) AS is_mbr,
  CAST(coalesce({_CH} = 'Flagship store', false) AS INTEGER) AS is_flagship_store,
  CAST(coalesce({_CH} = 'TeleShop', false) AS INTEGER) AS is_teleshop
FROM retail_txns
"""


def store_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel labels indexed by frequency (most frequent is 0, ties alphabetical), the
    same ordering as MLlib's ``StringIndexer(stringOrderType='frequencyDesc')``; the rows
    double as the reverse mapping. Ranking runs over the few distinct labels only."""
    counts = (
        _txns(spark, data_dir).select(clean_channel(F.col("store_type")).alias("store_type"))
        .where(F.col("store_type").isNotNull()).groupBy("store_type").agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("n").desc(), F.col("store_type").asc())
    return counts.select("store_type", "n", (F.row_number().over(w) - 1).cast("double").alias("index"))


STORE_TYPE_INDEX_SQL = f"""
SELECT store_type, n, CAST(row_number() OVER (ORDER BY n DESC, store_type) - 1 AS DOUBLE) AS index
FROM (SELECT {_CH} AS store_type, count(*) AS n FROM retail_txns WHERE {_CH} IS NOT NULL GROUP BY 1)
"""


# --------------------------------------------------------------------------- profiling


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the transaction table: position, name, Spark type, rows, non-nulls.
    One aggregation pass; the per-column rows come from unpivoting it."""
    t = _txns(spark, data_dir)
    fields = t.schema.fields
    one = t.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("n_rows"), F.col(f"_nn{i}").alias("n_non_null"),
        ) for i, f in enumerate(fields)
    ]))
    return one.select(rows.alias("_r")).select("_r.*")


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS n_rows, "
    f"count({c}) AS n_non_null FROM retail_txns"
    for i, (c, ty) in enumerate(zip(TXN_COLUMNS, ["bigint", "bigint", "string", "int", "int", "int",
                                                  "double", "double", "double", "string"]))
)


def txn_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and their share, the worst columns, and a total row."""
    return null_profile(_txns(spark, data_dir), TXN_COLUMNS)


TXN_NULL_PROFILE_SQL = (
    "WITH p AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n FROM retail_txns"
        for c in TXN_COLUMNS
    )
    + ")\nSELECT column_name, n_null, n_null / n AS null_share, n_null = max(n_null) OVER () AS is_worst FROM p\n"
    "UNION ALL\nSELECT '__total__', CAST(sum(n_null) AS BIGINT), sum(n_null) / (max(n) * 10), false FROM p"
)


def txn_row_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many transaction rows have exactly k null cells, for each k that occurs."""
    return row_null_distribution(_txns(spark, data_dir), TXN_COLUMNS)


TXN_ROW_NULLS_SQL = (
    "SELECT k, count(*) AS n_rows, k > 0 AS incomplete FROM (SELECT CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in TXN_COLUMNS)
    + " AS INTEGER) AS k FROM retail_txns) GROUP BY k"
)


def txn_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells outside their allowed values, per checked column (null counts as outside).

    Allowed category codes and code pairs come from the small category table, broadcast
    after a size check; the five counts are one aggregation."""
    t = _txns(spark, data_dir)
    cats = read_table(spark, data_dir, "product_cats")
    codes = broadcast_if_small(cats.select(F.col("prod_cat_code").alias("_cat"), F.lit(True).alias("_cat_ok")).distinct())
    pairs = broadcast_if_small(
        cats.select(F.col("prod_cat_code").alias("_pc"), F.col("prod_sub_cat_code").alias("_ps"),
                    F.lit(True).alias("_pair_ok")).distinct()
    )
    j = t.join(codes, t.prod_cat_code == codes._cat, "left").join(
        pairs, (t.prod_cat_code == pairs._pc) & (t.prod_subcat_code == pairs._ps), "left"
    )
    checks = {
        "store_type": F.col("store_type").isin(CHANNELS),
        "prod_cat_code": F.col("_cat_ok"),
        "prod_subcat_code": F.col("_pair_ok"),
        "qty": F.col("qty").between(-5, 5) & (F.col("qty") != 0),
        "tran_date": F.try_to_date(F.col("tran_date"), "dd-MM-yyyy").isNotNull()
        & F.col("tran_date").rlike(r"^\d{2}-\d{2}-\d{4}$"),
    }
    one = j.agg(F.count(F.lit(1)).alias("n_checked"), *[outside_count(ok).alias(k) for k, ok in checks.items()])
    return one.unpivot("n_checked", list(checks), "column_name", "n_outside").select(
        "column_name", "n_checked", "n_outside"
    )


TXN_DOMAIN_CHECK_SQL = """
WITH f AS (
  SELECT
    coalesce(store_type IN ('e-Shop', 'MBR', 'Flagship store', 'TeleShop'), false) AS ok_store,
    coalesce(EXISTS (SELECT 1 FROM product_cats p WHERE p.prod_cat_code = t.prod_cat_code), false) AS ok_cat,
    coalesce(EXISTS (SELECT 1 FROM product_cats p WHERE p.prod_cat_code = t.prod_cat_code
                     AND p.prod_sub_cat_code = t.prod_subcat_code), false) AS ok_sub,
    coalesce(qty BETWEEN -5 AND 5 AND qty <> 0, false) AS ok_qty,
    coalesce(regexp_full_match(tran_date, '\\d{2}-\\d{2}-\\d{4}') AND try_strptime(tran_date, '%d-%m-%Y') IS NOT NULL, false) AS ok_date
  FROM retail_txns t)
SELECT 'store_type' AS column_name, count(*) AS n_checked, count(*) FILTER (WHERE NOT ok_store) AS n_outside FROM f
UNION ALL SELECT 'prod_cat_code', count(*), count(*) FILTER (WHERE NOT ok_cat) FROM f
UNION ALL SELECT 'prod_subcat_code', count(*), count(*) FILTER (WHERE NOT ok_sub) FROM f
UNION ALL SELECT 'qty', count(*), count(*) FILTER (WHERE NOT ok_qty) FROM f
UNION ALL SELECT 'tran_date', count(*), count(*) FILTER (WHERE NOT ok_date) FROM f
"""


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table without its partly or wholly empty columns."""
    return _drop_null_columns(_txns(spark, data_dir), how="any")


def txn_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per band: refund, small, medium, large, unknown."""
    a = F.col("total_amt")
    band = (F.when(a.isNull(), "unknown").when(a < 0, "refund").when(a < 500, "small")
            .when(a < 2000, "medium").otherwise("large"))
    return _txns(spark, data_dir).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(a).alias("sum_amt")
    )


TXN_AMOUNT_BANDS_SQL = """
SELECT band, count(*) AS n_rows, sum(total_amt) AS sum_amt FROM (
  SELECT total_amt, CASE WHEN total_amt IS NULL THEN 'unknown' WHEN total_amt < 0 THEN 'refund'
    WHEN total_amt < 500 THEN 'small' WHEN total_amt < 2000 THEN 'medium' ELSE 'large' END AS band
  FROM retail_txns) GROUP BY band
"""


def extreme_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows tied at the smallest or the largest amount, labelled; one scan after the
    one-row min/max aggregate."""
    t = _txns(spark, data_dir)
    r = t.agg(F.min("total_amt").alias("lo"), F.max("total_amt").alias("hi")).first()
    if r["lo"] is None:
        return t.withColumn("extreme", F.lit(None).cast("string")).limit(0)
    a = F.col("total_amt")
    labels = F.array_compact(F.array(F.when(a == F.lit(r["lo"]), F.lit("min")), F.when(a == F.lit(r["hi"]), F.lit("max"))))
    return t.where((a == F.lit(r["lo"])) | (a == F.lit(r["hi"]))).select(*TXN_COLUMNS, F.explode(labels).alias("extreme"))


EXTREME_AMOUNT_ROWS_SQL = """
SELECT *, 'min' AS extreme FROM retail_txns WHERE total_amt = (SELECT min(total_amt) FROM retail_txns)
UNION ALL
SELECT *, 'max' AS extreme FROM retail_txns WHERE total_amt = (SELECT max(total_amt) FROM retail_txns)
"""


def category_sale_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: count, min, max and exact median of positive-quantity sale amounts;
    categories without sales stay with 0 and nulls. The median comes from the distributed
    exact-quantile operator, so a dominant category does not need to fit in one task."""
    t = _txns(spark, data_dir)
    cats = t.select("prod_cat_code").distinct()
    sales = t.where((F.col("qty") > 0) & F.col("total_amt").isNotNull())
    stats = sales.groupBy("prod_cat_code").agg(
        F.count(F.lit(1)).alias("n_sales"), F.min("total_amt").alias("min_sale"), F.max("total_amt").alias("max_sale")
    )
    med = exact_quantiles(sales, "total_amt", {"median_sale": 0.5}, ["prod_cat_code"]).drop("n")
    return cats.join(stats, "prod_cat_code", "left").join(med, "prod_cat_code", "left").select(
        "prod_cat_code", F.coalesce("n_sales", F.lit(0)).alias("n_sales"), "min_sale", "max_sale", "median_sale"
    )


CATEGORY_SALE_MEDIAN_SQL = """
SELECT prod_cat_code,
       count(*) FILTER (WHERE qty > 0 AND total_amt IS NOT NULL) AS n_sales,
       min(total_amt) FILTER (WHERE qty > 0) AS min_sale,
       max(total_amt) FILTER (WHERE qty > 0) AS max_sale,
       quantile_cont(total_amt, 0.5) FILTER (WHERE qty > 0 AND total_amt IS NOT NULL) AS median_sale
FROM retail_txns GROUP BY prod_cat_code
"""


def txn_box_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of amounts per clean channel."""
    t = _txns(spark, data_dir).select(clean_channel(F.col("store_type")).alias("store_type"), "total_amt")
    return box_stats(t, "total_amt", "store_type")


TXN_BOX_BY_STORE_SQL = f"""
WITH b AS (SELECT {_CH} AS store_type, total_amt AS v FROM retail_txns),
k AS (SELECT * FROM b WHERE store_type IS NOT NULL AND v IS NOT NULL),
q AS (SELECT store_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM k GROUP BY 1),
w AS (SELECT q.*, q3 - q1 AS iqr FROM q)
SELECT w.store_type, w.n, w.q1, w.median, w.q3, w.iqr,
       min(k.v) FILTER (WHERE k.v >= w.q1 - 1.5 * w.iqr) AS whisker_lo,
       max(k.v) FILTER (WHERE k.v <= w.q3 + 1.5 * w.iqr) AS whisker_hi,
       count(*) FILTER (WHERE k.v < w.q1 - 1.5 * w.iqr OR k.v > w.q3 + 1.5 * w.iqr) AS n_outliers
FROM w JOIN k ON k.store_type = w.store_type
GROUP BY w.store_type, w.n, w.q1, w.median, w.q3, w.iqr
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of transaction amounts, last bin closed, empty bins kept."""
    return histogram(_txns(spark, data_dir), "total_amt", 10)


AMOUNT_HISTOGRAM_SQL = """
WITH s AS (SELECT min(total_amt) AS lo, max(total_amt) AS hi, (max(total_amt) - min(total_amt)) / 10 AS w
           FROM retail_txns),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) r(i), s WHERE s.lo < s.hi OR i = 1),
v AS (SELECT CASE WHEN s.lo = s.hi THEN 1
                  ELSE least(greatest(CAST(floor((t.total_amt - s.lo) / s.w) AS INTEGER) + 1, 1), 10) END AS bin
      FROM retail_txns t, s WHERE t.total_amt IS NOT NULL)
SELECT b.bin,
       CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + (b.bin - 1) * s.w END AS bin_lo,
       CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + b.bin * s.w END AS bin_hi,
       (SELECT count(*) FROM v WHERE v.bin = b.bin) AS n
FROM b, s
"""


def txn_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of qty, rate, tax and total_amt."""
    return describe(_txns(spark, data_dir), ["qty", "rate", "tax", "total_amt"])


TXN_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM retail_txns"
    for c in ["qty", "rate", "tax", "total_amt"]
)


# --------------------------------------------------------------------------- filters, layouts, round trips


def txn_period_filter(spark: SparkSession, data_dir: str, start="2022-01-01", end="2023-01-01") -> DataFrame:
    """Sales in [start, end) with qty > 0, amount >= 100, and category 3 or 4 or the
    e-Shop channel. Comparisons are pushed into the scan where Parquet can evaluate them."""
    t = _txns(spark, data_dir)
    day = parse_mixed_date(F.col("tran_date"))
    cond = (
        (day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))
        & (F.col("qty") > 0) & (F.col("total_amt") >= 100)
        & (F.col("prod_cat_code").isin(3, 4) | (clean_channel(F.col("store_type")) == F.lit("e-Shop")))
    )
    return t.where(F.coalesce(cond, F.lit(False)))


TXN_PERIOD_FILTER_SQL = f"""
SELECT * FROM retail_txns
WHERE {SALE_DATE_SQL.format(c='tran_date')} >= DATE '2022-01-01'
  AND {SALE_DATE_SQL.format(c='tran_date')} < DATE '2023-01-01'
  AND qty > 0 AND total_amt >= 100
  AND (prod_cat_code IN (3, 4) OR {_CH} = 'e-Shop')
"""


def txn_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions partitioned by clean channel and sorted by customer in each file,
    then read the table back.

    Rows are range-partitioned on (channel, customer, transaction id): each task writes a
    contiguous customer range of one channel, files carry tight min/max statistics on
    ``cust_id``, and the transaction id splits a heavy customer across tasks. A lookup by
    channel and customer reads one channel folder and skips row groups by statistics.
    """
    t = _txns(spark, data_dir).withColumn("store_type_clean", clean_channel(F.col("store_type")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = fresh_dir(spark, "txn_clustered_write")
    (
        t.repartitionByRange(parts, "store_type_clean", "cust_id", "transaction_id")
        .sortWithinPartitions("store_type_clean", "cust_id")
        .write.partitionBy("store_type_clean").parquet(out)
    )
    return spark.read.parquet(out).select(*TXN_COLUMNS, F.col("store_type_clean").cast("string"))


TXN_CLUSTERED_WRITE_SQL = f"SELECT *, {_CH} AS store_type_clean FROM retail_txns"


def txn_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip through the shop extracts' delimited text: write the transactions as
    comma-and-tab separated text with a header, then read it back by column name with the
    declared types, stripping stray tabs and spaces from names and values."""
    out = fresh_dir(spark, "txn_csv_ingest")
    write_padded_csv(_txns(spark, data_dir), out)
    return read_padded_csv(spark, out, TXN_SCHEMA)


TXN_CSV_INGEST_SQL = """
SELECT transaction_id, cust_id,
       nullif(regexp_replace(tran_date, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS tran_date,
       prod_subcat_code, prod_cat_code, qty, rate, tax, total_amt,
       nullif(regexp_replace(store_type, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS store_type
FROM retail_txns
"""


# --------------------------------------------------------------------------- shoppers


def shopper_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the shopper master: gender (trimmed, upper-cased) and city by their modes,
    birth year by the lower median of the known birth years."""
    s = read_table(spark, data_dir, "shoppers")
    gender = F.upper(F.trim(F.col("gender")))
    birth = F.year(parse_day_first_date(F.col("dob"))).cast("int")
    modes = mode_values(s, {"gender": gender, "city_code": F.col("city_code")})
    g_mode, c_mode = modes["gender"], modes["city_code"]
    med = exact_quantiles(s.select(birth.alias("b")), "b", {"m": 0.5}, interpolation="lower").first()
    b_med = int(med["m"]) if med and med["m"] is not None else None
    return s.select(
        "customer_id",
        F.coalesce(gender, F.lit(g_mode).cast("string")).alias("gender"),
        F.coalesce(F.col("city_code"), F.lit(c_mode).cast("int")).alias("city_code"),
        F.coalesce(birth, F.lit(b_med).cast("int")).alias("birth_year"),
    )


SHOPPER_FILL_MISSING_SQL = """
WITH s AS (
  SELECT customer_id, upper(trim(gender)) AS g, city_code,
         CASE WHEN regexp_full_match(dob, '\\d{2}-\\d{2}-\\d{4}') THEN CAST(year(try_strptime(dob, '%d-%m-%Y')) AS INTEGER) END AS b
  FROM shoppers),
gm AS (SELECT g FROM s WHERE g IS NOT NULL GROUP BY g ORDER BY count(*) DESC, g LIMIT 1),
cm AS (SELECT city_code FROM s WHERE city_code IS NOT NULL GROUP BY city_code ORDER BY count(*) DESC, city_code LIMIT 1),
bm AS (SELECT list_sort(list(b))[CAST(floor((count(b) - 1) / 2) AS BIGINT) + 1] AS b FROM s WHERE b IS NOT NULL)
SELECT customer_id, coalesce(s.g, (SELECT g FROM gm)) AS gender,
       coalesce(s.city_code, (SELECT city_code FROM cm)) AS city_code,
       coalesce(s.b, (SELECT b FROM bm)) AS birth_year
FROM s
"""


# --------------------------------------------------------------------------- SQL and outer joins


def channel_sales_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly lines, amount and returns per clean channel, written as Spark SQL over a
    temporary view of the cleaned transactions (the SQL goes through the same optimiser
    as DataFrame code)."""
    lines = _txns(spark, data_dir).select(
        _sale_year().alias("yr"), clean_channel(F.col("store_type")).alias("store_type"), "qty", "total_amt"
    )
    view = f"retail_lines_{uuid.uuid4().hex}"
    lines.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT yr, store_type, count(*) AS n_lines, sum(total_amt) AS total_amt, "
        f"count_if(qty < 0) AS n_returns FROM {view} GROUP BY yr, store_type"
    )


CHANNEL_SALES_SQL_SQL = f"""
SELECT {_YR} AS yr, {_CH} AS store_type, count(*) AS n_lines, sum(total_amt) AS total_amt,
       count(*) FILTER (WHERE qty < 0) AS n_returns
FROM retail_txns GROUP BY 1, 2
"""


def shopper_activity_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer id seen in the shopper master or in the transactions (a full outer
    join of the master with per-customer line counts): whether it is in the master and
    how many lines it has. Lines are counted per customer before the join."""
    master = read_table(spark, data_dir, "shoppers").select("customer_id", F.lit(True).alias("_m")).dropDuplicates(
        ["customer_id"]
    )
    activity = _txns(spark, data_dir).groupBy(F.col("cust_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("_n"))
    j = master.join(activity, "customer_id", "full")
    return j.select(
        "customer_id", F.col("_m").isNotNull().alias("in_master"), F.coalesce("_n", F.lit(0)).alias("n_lines")
    )


SHOPPER_ACTIVITY_OUTER_SQL = """
SELECT coalesce(m.customer_id, a.cust_id) AS customer_id, m.customer_id IS NOT NULL AS in_master,
       coalesce(a.n, 0) AS n_lines
FROM (SELECT DISTINCT customer_id FROM shoppers) m
FULL OUTER JOIN (SELECT cust_id, count(*) AS n FROM retail_txns GROUP BY cust_id) a ON m.customer_id = a.cust_id
"""


def txn_return_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns matched to their sales: a return reuses its sale's transaction id, so the
    table is joined to itself on the id. Copies are dropped and each side is reduced to
    one row per id first, so the self join is one-to-one and a repeated id cannot
    multiply rows. One row per id with both a sale and a return: sale and return days
    (earliest sale, latest return), days between, units sold and returned."""
    d = _txns(spark, data_dir).dropDuplicates().select(
        "transaction_id", "qty", parse_mixed_date(F.col("tran_date")).alias("day")
    )
    sales = d.where(F.col("qty") > 0).groupBy("transaction_id").agg(
        F.min("day").alias("sale_date"), F.sum("qty").cast("long").alias("qty_sold")
    )
    returns = d.where(F.col("qty") < 0).groupBy("transaction_id").agg(
        F.max("day").alias("return_date"), (-F.sum("qty")).cast("long").alias("qty_returned")
    )
    j = sales.join(returns, "transaction_id", "inner")
    return j.select(
        "transaction_id", "sale_date", "return_date",
        F.date_diff(F.col("return_date"), F.col("sale_date")).alias("days_between"), "qty_sold", "qty_returned",
    )


TXN_RETURN_LAG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM retail_txns),
t AS (SELECT transaction_id, qty, CAST({SALE_DATE_SQL.format(c='tran_date')} AS DATE) AS day FROM d),
s AS (SELECT transaction_id, min(day) AS sale_date, CAST(sum(qty) AS BIGINT) AS qty_sold FROM t WHERE qty > 0 GROUP BY 1),
r AS (SELECT transaction_id, max(day) AS return_date, CAST(-sum(qty) AS BIGINT) AS qty_returned FROM t WHERE qty < 0 GROUP BY 1)
SELECT s.transaction_id, sale_date, return_date, CAST(return_date - sale_date AS INTEGER) AS days_between, qty_sold, qty_returned
FROM s JOIN r ON s.transaction_id = r.transaction_id
"""


def customer_id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer ids between the transactions and the shopper master with set
    operations: ids only in the transactions (EXCEPT), only in the master (EXCEPT the
    other way), and in both (INTERSECT); together they are the distinct union of both id
    sets. Each set operation is a distinct aggregation, so a heavy customer is one row."""
    txn_ids = _txns(spark, data_dir).select(F.col("cust_id").alias("customer_id"))
    master_ids = read_table(spark, data_dir, "shoppers").select("customer_id")
    parts = [
        ("only_in_txns", except_distinct(txn_ids, master_ids)),
        ("only_in_master", except_distinct(master_ids, txn_ids)),
        ("in_both", txn_ids.intersect(master_ids)),
    ]
    out = None
    for name, ids in parts:
        d = ids.select(F.lit(name).alias("id_set"), "customer_id")
        out = d if out is None else out.unionByName(d)
    return out


CUSTOMER_ID_RECONCILIATION_SQL = """
SELECT 'only_in_txns' AS id_set, customer_id FROM (SELECT cust_id AS customer_id FROM retail_txns EXCEPT SELECT customer_id FROM shoppers)
UNION ALL
SELECT 'only_in_master', customer_id FROM (SELECT customer_id FROM shoppers EXCEPT SELECT cust_id FROM retail_txns)
UNION ALL
SELECT 'in_both', customer_id FROM (SELECT cust_id AS customer_id FROM retail_txns INTERSECT SELECT customer_id FROM shoppers)
"""
