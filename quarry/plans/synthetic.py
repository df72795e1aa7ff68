"""Seeded labelled data generated on the cluster, one synthetic row per source row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.synthetic import class_label, make_regression
from quarry.sources.tables import read_table

COEF = [2.0, -1.0, 0.5]
SEED = 42


def synthetic_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regression target and a class label over seeded features, one row per payment
    id of ``card_payments``, so the generated table grows with the data it stands in for."""
    ids = read_table(spark, data_dir, "card_payments").select(F.col("payment_id").alias("row_id"))
    rows = make_regression(ids, "row_id", COEF, noise=0.1, seed=SEED)
    return rows.withColumn("label", class_label(F.col("row_id"), COEF, seed=SEED + 1))
