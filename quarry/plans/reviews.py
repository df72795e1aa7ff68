"""Learning the text verdicts of reviewed payments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import null_if_blank
from quarry.operators.features import hash_fold
from quarry.sources.tables import read_table

NUMBERS = ["amount", "hour", "distance_km", "account_days", "prior_disputes"]
TEXTS = ["entry_mode", "merchant_type"]
SEED = 17


def payment_pipeline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted verdict, in words, for every payment.

    Text labels and text features are indexed, missing numbers filled with medians, and a
    forest is fitted on the training rows alone. Missing text is a level of its own."""
    verdict = null_if_blank(F.lower(F.regexp_replace("verdict", r"^\s+|\s+$", "")))
    rows = read_table(spark, data_dir, "payment_reviews").withColumn("verdict", verdict)
    rows = rows.select("payment_id", "verdict", *(F.col(c).cast("double").alias(c) for c in NUMBERS), *(F.coalesce(c, F.lit("?")).alias(c) for c in TEXTS))
    fold = hash_fold(["payment_id"], 10, SEED)
    rows = rows.withColumn("split", F.when(F.col("verdict").isNull(), "unlabelled").when(fold < 3, "test").otherwise("train"))
    train = rows.where("split = 'train'")
    label = StringIndexer(inputCol="verdict", outputCol="label").fit(train)
    model = Pipeline(stages=[
        Imputer(inputCols=NUMBERS, outputCols=[f"{c}_filled" for c in NUMBERS], strategy="median"),
        StringIndexer(inputCols=TEXTS, outputCols=[f"{c}_index" for c in TEXTS], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in NUMBERS] + [f"{c}_index" for c in TEXTS], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=8, seed=SEED),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=label.labels),
    ]).fit(label.transform(train))
    return model.transform(rows).select("payment_id", "split", "verdict", "predicted")
