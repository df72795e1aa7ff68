"""Card-payment jobs over ``card_payments``: feature scaling, reproducible splits, profile
statistics, fraud models and the metrics of a fixed rule.

Model jobs share one preparation: labelled rows, a key-hash train/test split on
``payment_id`` (stable under repartitioning and retries), and imputation statistics fitted
on training rows only. Metrics are labelled with their split.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cleaning import cap_values
from quarry.operators.features import (
    hash_fold,
    hash_split,
    min_max_columns,
    polynomial_columns,
    standard_columns,
)
from quarry.operators.metrics import binary_scores, confusion_cells
from quarry.operators.ordering import top_rows
from quarry.operators.outliers import mahalanobis_distance
from quarry.operators.profiling import describe, pairwise_correlations
from quarry.operators.quantiles import approx_quantiles, exact_quantiles
from quarry.operators.relational import numeric_columns
from quarry.sources.tables import read_table

V_COLS = [f"v{i}" for i in range(1, 29)]
MODEL_FEATURES = V_COLS + ["time_s", "amount"]
SPLIT_SEED = 17
FOREST_SEED = 29


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_payments")


# --------------------------------------------------------------------------- scaling and features


def amount_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment time and amount scaled to [0, 1] by their minimum and maximum."""
    p = _payments(spark, data_dir)
    cols = min_max_columns(p, ["time_s", "amount"])
    return p.select("payment_id", cols["time_s"].alias("time_scaled"), cols["amount"].alias("amount_scaled"))


def _min_max_sql(c: str) -> str:
    return (f"CASE WHEN (SELECT max({c}) - min({c}) FROM card_payments) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
            f"ELSE ({c} - (SELECT min({c}) FROM card_payments)) / "
            f"((SELECT max({c}) FROM card_payments) - (SELECT min({c}) FROM card_payments)) END")


AMOUNT_MIN_MAX_SCALE_SQL = (
    f"SELECT payment_id, {_min_max_sql('time_s')} AS time_scaled, {_min_max_sql('amount')} AS amount_scaled FROM card_payments"
)


def payment_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of v1, v2, v3 and amount with the population deviation."""
    p = _payments(spark, data_dir)
    cols = ["v1", "v2", "v3", "amount"]
    z = standard_columns(p, cols)
    return p.select("payment_id", *[z[c].alias(f"z_{c}") for c in cols])


def _z_sql(c: str) -> str:
    return (f"CASE WHEN coalesce((SELECT stddev_pop({c}) FROM card_payments), 0) = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
            f"ELSE ({c} - (SELECT avg({c}) FROM card_payments)) / (SELECT stddev_pop({c}) FROM card_payments) END")


PAYMENT_STANDARD_SCALE_SQL = (
    "SELECT payment_id, " + ", ".join(f"{_z_sql(c)} AS z_{c}" for c in ["v1", "v2", "v3", "amount"]) + " FROM card_payments"
)


def payment_poly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two expansion of v1, v2, v3 without a bias term (the same monomials as
    MLlib's ``PolynomialExpansion``, as named columns)."""
    p = _payments(spark, data_dir)
    poly = polynomial_columns(["v1", "v2", "v3"], 2)
    return p.select("payment_id", "v1", "v2", "v3", *[e.alias(n) for n, e in poly.items()])


PAYMENT_POLY_FEATURES_SQL = """
SELECT payment_id, v1, v2, v3, v1 * v1 AS v1_v1, v1 * v2 AS v1_v2, v1 * v3 AS v1_v3, v2 * v2 AS v2_v2,
       v2 * v3 AS v2_v3, v3 * v3 AS v3_v3
FROM card_payments
"""


def payment_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment labelled 'train' or 'test' (about 20%) by a hash of its id and a seed."""
    return hash_split(_payments(spark, data_dir), ["payment_id"], 0.2, SPLIT_SEED)


def payment_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's distance from ordinary payments, as a first look for fraud before there are labels."""
    return mahalanobis_distance(_payments(spark, data_dir), V_COLS, "score").select("payment_id", "score")


def payment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of v1, v2, v3, v14 and amount, on rows
    where both are present; all 25 pairs come from one aggregation pass."""
    return pairwise_correlations(_payments(spark, data_dir), ["v1", "v2", "v3", "v14", "amount"])


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp(CASE WHEN {both} THEN {a} END) <> 0 "
        f"AND stddev_samp(CASE WHEN {both} THEN {b} END) <> 0 THEN covar_samp(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END) "
        f"/ (stddev_samp(CASE WHEN {both} THEN {a} END) * stddev_samp(CASE WHEN {both} THEN {b} END)) END AS corr FROM card_payments"
    )


PAYMENT_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in ["v1", "v2", "v3", "v14", "amount"] for b in ["v1", "v2", "v3", "v14", "amount"]
)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of amounts in one pass
    (Greenwald-Khanna summaries merged across tasks)."""
    probs = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    q = approx_quantiles(_payments(spark, data_dir), "amount", probs, accuracy=10_000)
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.col(k).alias("value")) for k, p in probs.items()]))
    return q.select(rows.alias("r")).select("r.p", "r.value")


def payment_amount_capping(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 10_000.0) -> DataFrame:
    """Each payment's amount, the amount limited to [lo, hi], and whether it was low,
    high, ok or missing; dropping outliers is the filter ``status = 'ok'``."""
    a = F.col("amount")
    status = F.when(a.isNull(), "missing").when(a < lo, "low").when(a > hi, "high").otherwise("ok")
    return _payments(spark, data_dir).select("payment_id", "amount", cap_values(a, lo, hi).alias("capped"), status.alias("status"))


PAYMENT_AMOUNT_CAPPING_SQL = """
SELECT payment_id, amount,
       CASE WHEN amount < 0 THEN 0.0 WHEN amount > 10000 THEN 10000.0 ELSE amount END AS capped,
       CASE WHEN amount IS NULL THEN 'missing' WHEN amount < 0 THEN 'low' WHEN amount > 10000 THEN 'high' ELSE 'ok' END AS status
FROM card_payments
"""


def replicate_scaled_payments(spark: SparkSession, data_dir: str, factors=(1.0, 1.25, 1.5)) -> DataFrame:
    """Each payment once per factor with its amount multiplied (a narrow explode, no shuffle)."""
    p = _payments(spark, data_dir)
    return p.select("payment_id", F.explode(F.array(*[F.lit(float(f)) for f in factors])).alias("factor"), "amount", "class").select(
        "payment_id", "factor", (F.col("amount") * F.col("factor")).alias("amount"), "class"
    )


REPLICATE_SCALED_PAYMENTS_SQL = """
SELECT payment_id, f AS factor, amount * f AS amount, class FROM card_payments, (VALUES (1.0), (1.25), (1.5)) t(f)
"""


def payments_page_slice(spark: SparkSession, data_dir: str, start: int = 101, stop: int = 150, ends: int = 5) -> DataFrame:
    """Positions ``start``..``stop`` of the payments ordered by amount (descending, nulls
    last), time and id, plus the first and last ``ends`` rows. Each part is a bounded
    top-k (each task keeps its own best rows), never a full sort to one task."""
    p = _payments(spark, data_dir).select("payment_id", "amount", "time_s")
    order = [F.col("amount").desc_nulls_last(), F.col("time_s").asc(), F.col("payment_id").asc()]
    reverse = [F.col("amount").asc_nulls_first(), F.col("time_s").desc(), F.col("payment_id").desc()]
    w = Window.partitionBy(F.lit(0))
    n = p.count()
    head = top_rows(p, order, ends).withColumn("position", F.row_number().over(w.orderBy(*order)))
    page = top_rows(p, order, stop).withColumn("position", F.row_number().over(w.orderBy(*order))).where(
        F.col("position") >= start
    )
    tail = top_rows(p, reverse, ends).withColumn("position", F.lit(n) + 1 - F.row_number().over(w.orderBy(*reverse)))
    parts = [("head", head), ("slice", page), ("tail", tail)]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("part"), F.col("position").cast("long"), "payment_id", "amount", "time_s")
        out = df if out is None else out.unionByName(df)
    return out


PAYMENTS_PAGE_SLICE_SQL = """
WITH o AS (SELECT payment_id, amount, time_s,
                  row_number() OVER (ORDER BY amount DESC NULLS LAST, time_s ASC, payment_id ASC) AS position,
                  count(*) OVER () AS n FROM card_payments)
SELECT 'head' AS part, position, payment_id, amount, time_s FROM o WHERE position <= 5
UNION ALL SELECT 'slice', position, payment_id, amount, time_s FROM o WHERE position BETWEEN 101 AND 150
UNION ALL SELECT 'tail', position, payment_id, amount, time_s FROM o WHERE position > n - 5
"""


# --------------------------------------------------------------------------- rule metrics and loss grid


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payments(spark, data_dir).where(F.col("class").isNotNull())


def _rule(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", F.coalesce((F.col("v14") < -2.5).cast("int"), F.lit(0)))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the rule 'v14 < -2.5 means fraud' against the labels."""
    return confusion_cells(_rule(_labelled(spark, data_dir)), "class", "predicted")


RULE_CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT class AS actual, CAST(coalesce(v14 < -2.5, false) AS INTEGER) AS predicted FROM card_payments WHERE class IS NOT NULL),
c AS (SELECT * FROM (VALUES (0, 0, 'TN'), (0, 1, 'FP'), (1, 0, 'FN'), (1, 1, 'TP')) t(actual, predicted, tag))
SELECT c.actual, c.predicted, c.tag, count(p.actual) AS n
FROM c LEFT JOIN p ON c.actual = p.actual AND c.predicted = p.predicted GROUP BY 1, 2, 3
"""


def rule_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, f1 and false-positive rate of the same rule."""
    return binary_scores(_rule(_labelled(spark, data_dir)), "class", "predicted")


RULE_BINARY_METRICS_SQL = """
WITH p AS (SELECT class = 1 AS y, coalesce(v14 < -2.5, false) AS f FROM card_payments WHERE class IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y AND f) AS tp, count(*) FILTER (WHERE NOT y AND f) AS fp,
             count(*) FILTER (WHERE y AND NOT f) AS fn, count(*) FILTER (WHERE NOT y AND NOT f) AS tn FROM p),
s AS (SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS pr, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS re FROM c)
SELECT n, tp, fp, fn, tn, CAST(tp + tn AS DOUBLE) / nullif(n, 0) AS accuracy, pr AS precision, re AS recall,
       2 * pr * re / nullif(pr + re, 0) AS f1, CAST(fp AS DOUBLE) / nullif(fp + tn, 0) AS fpr
FROM s
"""

SLOPES = [(i - 10) / 10 for i in range(31)]


def slope_loss_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of predicting v2 as b * v1 for each candidate slope b in
    -1.0, -0.9, ..., 2.0, and the best slope; all candidates in one aggregation pass."""
    p = _payments(spark, data_dir)
    one = p.agg(*[F.avg(F.pow(F.col("v2") - F.lit(b) * F.col("v1"), 2)).alias(f"m{i}") for i, b in enumerate(SLOPES)])
    long = one.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("slope"), F.col(f"m{i}").alias("mse")) for i, b in enumerate(SLOPES)
    ])).alias("r")).select("r.*")
    best = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("mse").asc(), F.col("slope").asc()))
    return long.withColumn("is_best", best == 1)


SLOPE_LOSS_GRID_SQL = """
WITH b AS (SELECT (i - 10) / 10 AS slope FROM range(0, 31) r(i)),
m AS (SELECT slope, avg(pow(v2 - slope * v1, 2)) AS mse FROM b, card_payments GROUP BY slope)
SELECT slope, mse, row_number() OVER (ORDER BY mse, slope) = 1 AS is_best FROM m
"""


# --------------------------------------------------------------------------- fraud models


def fraud_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments with the split and missing amounts replaced by the median amount
    of the training rows (exact, from the distributed quantile operator)."""
    d = hash_split(_labelled(spark, data_dir), ["payment_id"], 0.2, SPLIT_SEED)
    med = exact_quantiles(d.where(F.col("split") == "train"), "amount", {"m": 0.5}).first()
    fill = float(med["m"]) if med and med["m"] is not None else 0.0
    return d.withColumn("amount", F.coalesce(F.col("amount"), F.lit(fill)))


def _assemble(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return VectorAssembler(inputCols=cols or MODEL_FEATURES, outputCol="features").transform(
        df.withColumn("label", F.col("class").cast("double"))
    )


def _class_scores(pred: DataFrame) -> DataFrame:
    y = F.col("class") == 1
    p = F.col("predicted") == 1
    c = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y).alias("n_pos"),
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"),
        F.count_if(F.col("class") == F.col("predicted")).alias("ok"), F.count_if(~y).alias("n_neg"),
    )
    prec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return c.select(
        "split", "n", "n_pos", (F.col("ok") / F.col("n")).alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
        F.try_divide(2 * prec * rec, prec + rec).alias("f1"), (F.col("n_neg") / F.col("n")).alias("baseline_accuracy"),
    )


def clean_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fraud job: split; fit the median imputation, the 99th-percentile cap and
    min-max scaling on training rows only; train a seeded random forest; score both
    splits against the always-'not fraud' baseline. A fraud weighs the root of how many
    times rarer it is in the training rows, or the trees would miss many of them."""
    d = hash_split(_labelled(spark, data_dir), ["payment_id"], 0.2, SPLIT_SEED)
    train = d.where(F.col("split") == "train")
    stats = exact_quantiles(train, "amount", {"med": 0.5, "p99": 0.99}).first()
    med = float(stats["med"]) if stats and stats["med"] is not None else 0.0
    cap = float(stats["p99"]) if stats and stats["p99"] is not None else None
    d = d.withColumn("amount", cap_values(F.coalesce(F.col("amount"), F.lit(med)), None, cap))
    scaled = min_max_columns(d, MODEL_FEATURES, fit=d.where(F.col("split") == "train"))
    d = d.select("payment_id", "class", "split", *[scaled[c].alias(c) for c in MODEL_FEATURES])
    data = _assemble(d).select("features", "label", "class", "split").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("split") == "train")
        n_neg, n_pos = train.agg(F.count_if(F.col("class") == 0), F.count_if(F.col("class") == 1)).first()
        weight = F.when(F.col("class") == 1, F.lit(math.sqrt(n_neg / n_pos) if n_neg and n_pos else 1.0)).otherwise(1.0)
        model = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=50, maxDepth=8,
                                       seed=FOREST_SEED).fit(train.withColumn("weight", weight))
        pred = model.transform(data).withColumn("predicted", F.col("prediction").cast("int"))
        rows = _class_scores(pred).collect()
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "split string, n bigint, n_pos bigint, accuracy double, precision double, recall double, f1 double, baseline_accuracy double"
    )


def fraud_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on features standardised with training statistics, with an L2
    penalty of strength 1 on the summed log-loss (MLlib's regParam = 1 / n_train, the
    equivalent of C = 1); probability of fraud and the 0.5-threshold class per test row."""
    d = fraud_frame(spark, data_dir)
    train = d.where(F.col("split") == "train")
    z = standard_columns(d, MODEL_FEATURES, fit=train)
    d = d.select("payment_id", "class", "split", *[z[c].alias(c) for c in MODEL_FEATURES])
    data = _assemble(d)
    n_train = max(train.count(), 1)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n_train, elasticNetParam=0.0,
                            standardization=False, maxIter=200)
    model = lr.fit(data.where(F.col("split") == "train"))
    test = model.transform(data.where(F.col("split") == "test"))
    prob = vector_to_array(F.col("probability"))[1]
    return test.select("payment_id", "class", prob.alias("probability"), (prob >= 0.5).cast("int").alias("predicted"))


def fraud_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree of depth at most 5 (at least one row per leaf); test predictions."""
    data = _assemble(fraud_frame(spark, data_dir))
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5, minInstancesPerNode=1,
                                   seed=FOREST_SEED).fit(data.where(F.col("split") == "train"))
    test = model.transform(data.where(F.col("split") == "test"))
    return test.select("payment_id", "class", F.col("prediction").cast("int").alias("predicted"))


def fraud_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 100-tree random forest and the ranked importance of each feature."""
    data = _assemble(fraud_frame(spark, data_dir))
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, seed=FOREST_SEED).fit(
        data.where(F.col("split") == "train")
    )
    imp = model.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(MODEL_FEATURES, imp)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


def forest_tree_count_search(spark: SparkSession, data_dir: str, candidates=(10, 50, 100)) -> DataFrame:
    """3-fold cross-validated area under ROC of the fraud forest for each tree count, on
    training rows (folds from a key hash, input cached once for all fits)."""
    data = _assemble(fraud_frame(spark, data_dir))
    train = data.where(F.col("split") == "train").select(
        "features", "label", hash_fold(["payment_id"], 3, SPLIT_SEED + 1).alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=FOREST_SEED)
        grid = ParamGridBuilder().addGrid(rf.numTrees, list(candidates)).build()
        cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, numFolds=3, foldCol="fold", parallelism=3,
                            evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"))
        model = cv.fit(train)
        scores = [(int(pm[rf.numTrees]), float(m)) for pm, m in zip(grid, model.avgMetrics)]
    finally:
        train.unpersist()
    best = sorted(scores, key=lambda r: (-r[1], r[0]))[0][0]
    return spark.createDataFrame([(n, m, n == best) for n, m in scores], "num_trees int, mean_auc double, is_best boolean")


def payment_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column of
    the payments table except the id, the columns picked from the schema by type."""
    p = _payments(spark, data_dir)
    cols = [c for c in numeric_columns(p) if c != "payment_id"]
    return describe(p, cols)


PAYMENT_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM card_payments"
    for c in ["time_s", *V_COLS, "amount", "class"]
)
