"""Jobs that prepare purchase lines: merging extracts, finding gaps, last purchases and an
analysis table with the caller's own functions."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_channel, clean_label, parse_mixed_date
from quarry.operators.apply import apply_rows, apply_scalar
from quarry.operators.joins import broadcast_if_small
from quarry.operators.relational import changed_rows, map_values, replace_values, rows_missing_any, union_distinct
from quarry.plans.retail import CLEAN_CHANNEL_SQL, SALE_DATE_SQL, TXN_COLUMNS
from quarry.sources.loads import PartitionLoads
from quarry.sources.tables import read_table, written_by_outcome
from quarry.workspace import fresh_dir

AMOUNTS = ["rate", "tax", "total_amt"]
STORE_CODES = {"e-Shop": 1, "TeleShop": 2, "MBR": 3, "Flagship store": 4}
GENDER_CODES = {"M": 0, "F": 1}


def txn_union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping extracts as one table, matched by column name, without repeated rows."""
    return union_distinct(*(read_table(spark, data_dir, f"shop_extract_{x}") for x in "ab")).select(*TXN_COLUMNS)


TXN_UNION_EXTRACTS_SQL = f"""
SELECT {", ".join(TXN_COLUMNS)} FROM shop_extract_a UNION SELECT {", ".join(TXN_COLUMNS)} FROM shop_extract_b
"""


def shop_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping extracts into one table of lines by sale day; the later one replaces
    the days it has. Returns each day's source, lines and amount.

    Lines without a readable sale day are written apart with a reason and never loaded."""
    base = fresh_dir(spark, "shop_daily_refresh")
    table = PartitionLoads(spark, f"{base}/lines", "sale_day")
    for source in "ab":
        lines = extract_by_day(read_table(spark, data_dir, f"shop_extract_{source}"), source, f"{base}/extract_{source}")
        table.replace(lines)
    return table.read(lines.schema).groupBy("sale_day").agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("n_lines"), F.sum("total_amt").alias("total_amt"))


def extract_by_day(extract: DataFrame, source: str, path: str) -> DataFrame:
    """An extract's distinct lines with their ``sale_day`` and ``source``, ready to load.

    All lines are written below ``path``, those without a readable day apart from the others."""
    lines = extract.select(*TXN_COLUMNS).distinct().withColumns({
        "sale_day": parse_mixed_date(F.col("tran_date")), "source": F.lit(source)})
    reason = F.when(F.col("sale_day").isNull(), F.lit("no readable sale day"))
    return written_by_outcome(lines.withColumn("reason", reason), path)[0]


SHOP_DAILY_REFRESH_SQL = f"""
WITH a AS (SELECT DISTINCT {", ".join(TXN_COLUMNS)} FROM shop_extract_a), b AS (SELECT DISTINCT {", ".join(TXN_COLUMNS)} FROM shop_extract_b),
l AS (SELECT *, 'a' AS source FROM a UNION ALL SELECT *, 'b' FROM b),
d AS (SELECT *, CAST({SALE_DATE_SQL.format(c="tran_date")} AS DATE) AS sale_day FROM l)
SELECT sale_day, source, count(*) AS n_lines, sum(total_amt) AS total_amt FROM d WHERE sale_day IS NOT NULL
GROUP BY sale_day, source QUALIFY source = max(source) OVER (PARTITION BY sale_day)
"""


LINE_COLUMNS = ["transaction_id", "cust_id", "prod_cat_code", "prod_subcat_code", "qty", "rate", "tax", "store_type"]


def shop_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that a later shop extract added, removed or corrected on the days both extracts cover.

    Only the amount of a line can be corrected; any other change shows as a line removed and one
    added. Lines without a readable sale day are left out."""
    old, new = (read_table(spark, data_dir, f"shop_extract_{x}").withColumn("sale_day", parse_mixed_date(F.col("tran_date")))
                for x in "ab")
    days = broadcast_if_small(old.select("sale_day").intersect(new.select("sale_day")), materialize=True)
    old, new = (lines.withColumnRenamed("total_amt", "amt").join(days, "sale_day", "left_semi") for lines in (old, new))
    return changed_rows(old, new, ["sale_day", *LINE_COLUMNS], "amt")


SHOP_EXTRACT_CHANGES_SQL = f"""
WITH a AS (SELECT DISTINCT CAST({SALE_DATE_SQL.format(c="tran_date")} AS DATE) AS sale_day, {", ".join(LINE_COLUMNS)}, total_amt FROM shop_extract_a),
b AS (SELECT DISTINCT CAST({SALE_DATE_SQL.format(c="tran_date")} AS DATE) AS sale_day, {", ".join(LINE_COLUMNS)}, total_amt FROM shop_extract_b),
l AS (SELECT *, 'a' AS x FROM a WHERE sale_day IN (SELECT sale_day FROM b)
      UNION ALL SELECT *, 'b' FROM b WHERE sale_day IN (SELECT sale_day FROM a)),
g AS (SELECT sale_day, {", ".join(LINE_COLUMNS)}, count(*) FILTER (x = 'a') AS n_a, count(*) FILTER (x = 'b') AS n_b,
             list_sort(list(coalesce(CAST(total_amt AS VARCHAR), '')) FILTER (x = 'a')) AS amts_a,
             list_sort(list(coalesce(CAST(total_amt AS VARCHAR), '')) FILTER (x = 'b')) AS amts_b,
             sum(total_amt) FILTER (x = 'a') AS old_amt, sum(total_amt) FILTER (x = 'b') AS new_amt
      FROM l GROUP BY ALL)
SELECT sale_day, {", ".join(LINE_COLUMNS)},
       CASE WHEN n_a = 0 THEN 'added' WHEN n_b = 0 THEN 'removed' ELSE 'corrected' END AS change, old_amt, new_amt
FROM g WHERE amts_a IS DISTINCT FROM amts_b
"""


def txn_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction lines that lack any of their amounts."""
    return rows_missing_any(read_table(spark, data_dir, "retail_txns"), AMOUNTS)


TXN_MISSING_AMOUNTS_SQL = "SELECT * FROM retail_txns WHERE " + " OR ".join(f"{c} IS NULL OR isnan({c})" for c in AMOUNTS)


def shopper_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shopper, the last day with a purchase, and that day's lines and amount.

    Lines are summed per shopper and day before the join, so a heavy customer is one row."""
    lines = read_table(spark, data_dir, "retail_txns").distinct().withColumn("day", parse_mixed_date(F.col("tran_date")))
    days = lines.where("qty > 0 and day is not null").groupBy("cust_id", "day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.nanvl("total_amt", F.lit(None))).alias("amount"))
    last = days.groupBy("cust_id").agg(F.max_by(F.struct("day", "n_lines", "amount"), "day").alias("last"))
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id")
    return last.join(shoppers, last["cust_id"] == shoppers["customer_id"], "right").select(
        "customer_id", F.col("last.day").alias("last_day"), F.coalesce("last.n_lines", F.lit(0)).alias("n_lines"), "last.amount")


SHOPPER_LAST_PURCHASE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM retail_txns),
d AS (SELECT cust_id, CAST({SALE_DATE_SQL.format(c="tran_date")} AS DATE) AS day, total_amt FROM t WHERE qty > 0),
g AS (SELECT cust_id, day, count(*) AS n, sum(total_amt) AS amount FROM d WHERE day IS NOT NULL GROUP BY cust_id, day
      QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY day DESC) = 1)
SELECT customer_id, day AS last_day, coalesce(n, 0) AS n_lines, amount FROM g RIGHT JOIN shoppers ON cust_id = customer_id
"""


def joined_key(category: pd.Series, subcategory: pd.Series) -> pd.Series:
    """Category and subcategory codes as one text key, missing if either is."""
    both = category.notna() & subcategory.notna()
    key = category[both].astype("int64").astype(str) + "-" + subcategory[both].astype("int64").astype(str)
    return key.reindex(category.index).astype(object).where(both, None)


def with_unit_price(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole rows with their price per piece, missing where there is no quantity."""
    price = rows["total_amt"] / rows["qty"].where(rows["qty"] != 0)
    return rows.drop(columns=["total_amt", "qty"]).assign(unit_price=price)


def txn_analysis_table(spark: SparkSession, data_dir: str, key: Callable = joined_key, rows: Callable = with_unit_price) -> DataFrame:
    """Distinct transaction lines recoded for analysis: date parts, store and gender codes, and
    what the caller's own functions make of single values (``key``) and whole rows (``rows``)."""
    lines = read_table(spark, data_dir, "retail_txns").distinct()
    gender = F.col("gender")
    shoppers = read_table(spark, data_dir, "shoppers").select(
        F.col("customer_id").alias("cust_id"), map_values(clean_label(gender, list(GENDER_CODES)), GENDER_CODES).alias("gender_code"))
    day = parse_mixed_date(F.col("tran_date"))
    # Channels without a code of their own, missing ones included, get 0.
    store = replace_values(F.coalesce(clean_channel(F.col("store_type")), F.lit("other")), {k: str(v) for k, v in STORE_CODES.items()} | {"other": "0"})
    out = lines.join(shoppers, "cust_id", "left").select(
        "transaction_id", "cust_id", F.dayofmonth(day).alias("day"), F.month(day).alias("month"), F.year(day).alias("year"),
        store.cast("int").alias("store_code"), "gender_code",
        apply_scalar(key, "string")("prod_cat_code", "prod_subcat_code").alias("product_key"), "total_amt", "qty")
    return apply_rows(out, rows, "transaction_id bigint, cust_id bigint, day int, month int, year int, store_code int, "
                                 "gender_code int, product_key string, unit_price double")


TXN_ANALYSIS_TABLE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM retail_txns),
d AS (SELECT *, {SALE_DATE_SQL.format(c="tran_date")} AS dt, {CLEAN_CHANNEL_SQL.format(c="store_type")} AS ch FROM t)
SELECT transaction_id, cust_id, CAST(day(dt) AS INTEGER) AS day, CAST(month(dt) AS INTEGER) AS month, CAST(year(dt) AS INTEGER) AS year,
       CASE ch WHEN 'e-Shop' THEN 1 WHEN 'TeleShop' THEN 2 WHEN 'MBR' THEN 3 WHEN 'Flagship store' THEN 4 ELSE 0 END AS store_code,
       CASE upper(trim(gender)) WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS gender_code,
       prod_cat_code || '-' || prod_subcat_code AS product_key, CASE WHEN qty <> 0 THEN total_amt / qty END AS unit_price
FROM d LEFT JOIN shoppers ON cust_id = customer_id
"""
