"""What customers' purchases say about them: segments, loyalty and products bought together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import parse_mixed_date
from quarry.plans.retail import SALE_DATE_SQL
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

SEGMENTS, SEGMENT_SEED = 4, 11


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a positive quantity and a readable sale ``day``."""
    lines = read_table(spark, data_dir, "retail_txns").where("qty > 0")
    return lines.withColumn("day", parse_mixed_date(F.col("tran_date"))).where("day is not null")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's recency, number of lines and amount, and one of four k-means segments.

    The features are logarithms brought to mean 0 and deviation 1. The customers are written in a
    fixed order before fitting, so that the starting centres are drawn alike each time."""
    lines = _purchases(spark, data_dir).distinct()
    per = lines.groupBy("cust_id").agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.nanvl("total_amt", F.lit(None))), F.lit(0.0)).alias("amount"))
    path = fresh_dir(spark, "shopper_segments")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per.repartition(parts, "cust_id").sortWithinPartitions("cust_id").write.parquet(path)
    per = spark.read.parquet(path)
    latest = per.agg(F.max("last")).first()[0]
    per = per.select("cust_id", F.datediff(F.lit(latest), "last").alias("recency_days"), "n_lines", "amount")
    if latest is None:
        return per.withColumn("segment", F.lit(0))
    names = ["_recency", "_lines", "_amount"]
    logs = per.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0))).alias(n) for c, n in zip(per.columns[1:], names)])
    vectors = VectorAssembler(inputCols=names, outputCol="_raw").transform(logs)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=SEGMENTS, seed=SEGMENT_SEED, featuresCol="_features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("cust_id", "recency_days", "n_lines", "amount", "segment")


def shopper_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    A customer is reduced to its set of months, so a heavy buyer costs no more than the others."""
    months = _purchases(spark, data_dir).select("cust_id", F.trunc("day", "month").alias("month"))
    customers = months.groupBy("cust_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", since).agg(F.count(F.lit(1)).alias("n_active"))
    # One row for each cohort and month: the first of them counts the whole cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("n_active") / F.col("cohort_size"))


SHOPPER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT cust_id, date_trunc('month', {SALE_DATE_SQL.format(c="tran_date")}) AS m FROM retail_txns WHERE qty > 0),
c AS (SELECT cust_id, min(m) AS cohort FROM p WHERE m IS NOT NULL GROUP BY cust_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       count(DISTINCT cust_id) AS n_active, cohort_size, count(DISTINCT cust_id) / cohort_size AS share
FROM p JOIN c USING (cust_id) JOIN s USING (cohort) WHERE m IS NOT NULL GROUP BY cohort, m, cohort_size
"""


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers bought, against what chance would give.

    Each customer becomes the sorted set of products it bought, and gives every pair of them
    once; the heaviest buyer gives at most all pairs of the catalogue."""
    lines = read_table(spark, data_dir, "retail_txns").where("qty > 0 and prod_subcat_code is not null and prod_cat_code is not null")
    product = F.struct(F.col("prod_cat_code").alias("cat"), F.col("prod_subcat_code").alias("subcat"))
    path = fresh_dir(spark, "category_pair_affinity")
    lines.groupBy("cust_id").agg(F.array_sort(F.collect_set(product)).alias("products")).write.parquet(path)
    customers = spark.read.parquet(path)
    # A product is paired with itself too: that counts its buyers.
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 1, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    both = customers.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n_both"))
    buyers = both.where("a = b").select("a", F.col("n_both").alias("n"))
    n = F.lit(customers.count())
    out = both.where("a <> b").join(buyers.withColumnRenamed("n", "n_a"), "a").join(buyers.toDF("b", "n_b"), "b")
    return out.select(F.col("a.cat").alias("cat_a"), F.col("a.subcat").alias("subcat_a"), F.col("b.cat").alias("cat_b"),
                      F.col("b.subcat").alias("subcat_b"), "n_both", "n_a", "n_b",
                      (F.col("n_both") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


CATEGORY_PAIR_AFFINITY_SQL = """
WITH p AS (SELECT DISTINCT cust_id, prod_cat_code AS cat, prod_subcat_code AS subcat FROM retail_txns WHERE qty > 0 AND prod_subcat_code IS NOT NULL),
n AS (SELECT cat, subcat, count(*) AS n FROM p GROUP BY cat, subcat), t AS (SELECT count(DISTINCT cust_id) AS n_all FROM p)
SELECT a.cat AS cat_a, a.subcat AS subcat_a, b.cat AS cat_b, b.subcat AS subcat_b, count(*) AS n_both, na.n AS n_a, nb.n AS n_b,
       count(*) * n_all / (na.n * nb.n) AS lift
FROM p a JOIN p b ON a.cust_id = b.cust_id AND (a.cat, a.subcat) < (b.cat, b.subcat)
JOIN n na ON (na.cat, na.subcat) = (a.cat, a.subcat) JOIN n nb ON (nb.cat, nb.subcat) = (b.cat, b.subcat) CROSS JOIN t
GROUP BY a.cat, a.subcat, b.cat, b.subcat, na.n, nb.n, n_all
"""
