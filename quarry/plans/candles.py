"""Hourly exchange-candle jobs over the raw ``candles`` fetch table.

``candle_ingest`` turns positional text arrays into typed candles (invalid rows are
quarantined, the latest fetch of each candle wins) and writes the typed table; the other
jobs start from the same typed candles. Models use a reproducible key-hash split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import hash_fold, hash_split
from quarry.operators.metrics import prediction_residuals, regression_metrics
from quarry.operators.profiling import gaussian_kde, histogram_2d
from quarry.operators.rolling import neighbours, trailing_means
from quarry.functions.time import utc_day
from quarry.sources.candles import CANDLE_COLUMNS, CANDLE_KEY, latest_candles, latest_fetches, tag_candles
from quarry.sources.tables import read_table, written_by_outcome
from quarry.workspace import fresh_dir

FEATURES = ["open", "high", "low", "volume"]
LABEL = "close"
SPLIT_SEED = 2023


def typed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid candles, one per (symbol, interval, open time), latest fetch winning."""
    return latest_candles(read_table(spark, data_dir, "candles"))


def candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type raw candle fetches, quarantine unusable rows with a reason, keep the latest
    fetch per candle, and write both tables; returns the typed table as written."""
    raw = read_table(spark, data_dir, "candles")
    out = fresh_dir(spark, "candle_ingest")
    valid, _ = written_by_outcome(tag_candles(raw), f"{out}/fetches")
    latest_fetches(valid).select(*CANDLE_COLUMNS).write.parquet(f"{out}/candles")
    return spark.read.parquet(f"{out}/candles")


# DuckDB form of the typed, deduplicated candles, shared by the SQL statements below.
TYPED_CANDLES_SQL = """
WITH raw AS (
  SELECT *, len(kline) = 12
         AND list_bool_and(list_transform(kline[1:11], lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS ok
  FROM candles),
typed AS (
  SELECT symbol, "interval",
         epoch_ms(CAST(TRY_CAST(kline[1] AS DOUBLE) AS BIGINT)) AS open_time,
         TRY_CAST(kline[2] AS DOUBLE) AS open, TRY_CAST(kline[3] AS DOUBLE) AS high,
         TRY_CAST(kline[4] AS DOUBLE) AS low, TRY_CAST(kline[5] AS DOUBLE) AS close,
         TRY_CAST(kline[6] AS DOUBLE) AS volume,
         epoch_ms(CAST(TRY_CAST(kline[7] AS DOUBLE) AS BIGINT)) AS close_time,
         TRY_CAST(kline[8] AS DOUBLE) AS quote_volume,
         CAST(trunc(TRY_CAST(kline[9] AS DOUBLE)) AS BIGINT) AS n_trades,
         TRY_CAST(kline[10] AS DOUBLE) AS taker_base_volume, TRY_CAST(kline[11] AS DOUBLE) AS taker_quote_volume,
         fetched_at, array_to_string(kline, ',') AS kt
  FROM raw WHERE ok),
cdl AS (
  SELECT * EXCLUDE (rn, kt) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY fetched_at DESC, kt DESC) AS rn
    FROM typed) WHERE rn = 1)
"""

CANDLE_INGEST_SQL = TYPED_CANDLES_SQL + "SELECT * FROM cdl"


def candle_change_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage move from open to close of each candle (null when open is 0)."""
    c = typed_candles(spark, data_dir)
    return c.select(
        "symbol", "open_time", "open", "close",
        F.when(F.col("open") != 0, (F.col("close") - F.col("open")) / F.col("open") * 100).alias("change_pct"),
    )


CANDLE_CHANGE_PCT_SQL = TYPED_CANDLES_SQL + """
SELECT symbol, open_time, open, close, CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS change_pct FROM cdl
"""


def candle_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per symbol and UTC day: first open, last close, high, low, volume,
    trades and hours. A grouped aggregation (``min_by`` / ``max_by`` for the ends)."""
    c = typed_candles(spark, data_dir)
    return c.groupBy("symbol", utc_day(F.col("open_time")).alias("day")).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_trades").alias("n_trades"),
        F.count(F.lit(1)).alias("n_hours"),
    )


CANDLE_DAILY_BARS_SQL = TYPED_CANDLES_SQL + """
SELECT symbol, CAST(open_time AS DATE) AS day, arg_min(open, open_time) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, open_time) AS close, sum(volume) AS volume,
       CAST(sum(n_trades) AS BIGINT) AS n_trades, count(*) AS n_hours
FROM cdl GROUP BY 1, 2
"""


def candle_return_volume_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 x 10 grid of price change against log10 volume, with the mean trade count per
    non-empty cell; candles with open 0 or volume 0 are skipped."""
    c = typed_candles(spark, data_dir).where((F.col("open") != 0) & (F.col("volume") != 0))
    grid = histogram_2d(
        c, (F.col("close") - F.col("open")) / F.col("open") * 100, F.log10(F.col("volume")), 10,
        extra=F.col("n_trades"),
    )
    return grid.select("x_bin", "y_bin", "n", F.col("mean_extra").alias("mean_trades"))


CANDLE_RETURN_VOLUME_GRID_SQL = TYPED_CANDLES_SQL + """,
p AS (SELECT (close - open) / open * 100 AS x, log10(volume) AS y, n_trades FROM cdl WHERE open <> 0 AND volume <> 0),
s AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM p),
b AS (
  SELECT CASE WHEN xl = xh THEN 1 ELSE least(greatest(CAST(floor((x - xl) / ((xh - xl) / 10)) AS INTEGER) + 1, 1), 10) END AS x_bin,
         CASE WHEN yl = yh THEN 1 ELSE least(greatest(CAST(floor((y - yl) / ((yh - yl) / 10)) AS INTEGER) + 1, 1), 10) END AS y_bin,
         n_trades
  FROM p, s)
SELECT x_bin, y_bin, count(*) AS n, avg(n_trades) AS mean_trades FROM b GROUP BY 1, 2
"""


def candle_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide to long: one row per candle and field in open, high, low, close, volume."""
    c = typed_candles(spark, data_dir)
    return c.unpivot(["symbol", "open_time"], ["open", "high", "low", "close", "volume"], "field", "value")


CANDLE_MELT_SQL = TYPED_CANDLES_SQL + """
SELECT symbol, open_time, field, value FROM cdl
UNPIVOT (value FOR field IN (open, high, low, close, volume))
"""


def change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of hourly percentage changes on a 1000-point grid."""
    c = typed_candles(spark, data_dir).where(F.col("open") != 0)
    return gaussian_kde(c, (F.col("close") - F.col("open")) / F.col("open") * 100, 1000)


CHANGE_DENSITY_SQL = TYPED_CANDLES_SQL + """,
x AS (SELECT (close - open) / open * 100 AS v FROM cdl WHERE open <> 0),
s AS (SELECT count(v) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM x),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo - (hi - lo) / 2 AS st,
             ((hi + (hi - lo) / 2) - (lo - (hi - lo) / 2)) / 999 AS step FROM s),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, st + i * step AS gx FROM range(0, 1000) r(i), p)
SELECT grid_index, gx AS x, sum(exp(-pow((gx - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, x, p GROUP BY grid_index, gx, n, h
"""


def naive_close_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the rule 'close equals open' per symbol and overall ('__all__'); the
    overall row comes from the same aggregation as a grand-total grouping."""
    c = typed_candles(spark, data_dir).withColumn("pred", F.col("open"))
    return regression_metrics(c, LABEL, "pred", ["symbol"], total_label="__all__")


NAIVE_CLOSE_METRICS_SQL = TYPED_CANDLES_SQL + """,
m AS (
  SELECT symbol, count(*) AS n, avg(pow(close - open, 2)) AS mse, avg(abs(close - open)) AS mae,
         sum(pow(close - open, 2)) AS sse, var_pop(close) * count(close) AS sst, avg(close) AS mc
  FROM cdl GROUP BY GROUPING SETS ((symbol), ()))
SELECT coalesce(symbol, '__all__') AS symbol, n, mse, sqrt(mse) AS rmse, mae,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, CASE WHEN mc <> 0 THEN mae / mc END AS mae_over_mean
FROM m
"""


def naive_close_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-candle residuals of the rule 'close equals open'."""
    c = typed_candles(spark, data_dir).select("symbol", "open_time", "close", F.col("open").alias("pred"))
    return c.withColumns(prediction_residuals(F.col("close"), F.col("pred")))


NAIVE_CLOSE_RESIDUALS_SQL = TYPED_CANDLES_SQL + """
SELECT symbol, open_time, close, open AS pred, close - open AS err, abs(close - open) AS abs_err,
       (close - open) * (close - open) AS sq_err, CASE WHEN close <> 0 THEN abs(close - open) / close * 100 END AS pct_err
FROM cdl
"""


# --------------------------------------------------------------------------- models


def _model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    c = typed_candles(spark, data_dir)
    c = hash_split(c, CANDLE_KEY, 0.2, SPLIT_SEED).withColumn("fold", hash_fold(CANDLE_KEY, 3, SPLIT_SEED + 1))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(c).select("features", LABEL, "split", "fold")


def _split_metrics(pred: DataFrame, cols: list[str]) -> DataFrame:
    m = regression_metrics(pred, LABEL, "prediction", ["split"])
    return m.select("split", *cols)


def candle_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised linear model for the close, tuned by 3-fold cross-validated RMSE over
    regularisation {0, 0.5, 1} x elastic-net mixing {0, 0.5, 1}, refitted on all training
    rows; metrics per split with the chosen settings. Folds come from a key hash, and the
    rows are cached once for the 27 fits and the scoring."""
    data = _model_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=100)
        grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.5, 1.0]).addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build()
        cv = CrossValidator(
            estimator=lr, estimatorParamMaps=grid, numFolds=3, foldCol="fold", parallelism=3,
            evaluator=RegressionEvaluator(labelCol=LABEL, metricName="rmse"),
        )
        model = cv.fit(data.where(F.col("split") == "train"))
        best = model.bestModel
        reg, mix = best.getRegParam(), best.getElasticNetParam()
        pred = best.transform(data)
        out = _split_metrics(pred, ["n", "rmse", "mae", "r2"]).withColumns(
            {"best_reg": F.lit(float(reg)), "best_mix": F.lit(float(mix))}
        )
        rows = out.collect()
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "split string, n bigint, rmse double, mae double, r2 double, best_reg double, best_mix double")


def close_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree (depth at most 5) for the close, with n, rmse, mae, r2 per split."""
    data = _model_frame(spark, data_dir)
    model = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, maxDepth=5, seed=SPLIT_SEED).fit(
        data.where(F.col("split") == "train")
    )
    return _split_metrics(model.transform(data), ["n", "rmse", "mae", "r2"])


def close_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds of depth 3) for the close; train and test error
    side by side show how far the model overfits."""
    data = _model_frame(spark, data_dir).drop("fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=100, maxDepth=3, seed=SPLIT_SEED).fit(
            data.where(F.col("split") == "train")
        )
        rows = _split_metrics(model.transform(data), ["n", "mae", "rmse"]).collect()
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "split string, n bigint, mae double, rmse double")


def candle_close_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of an ordinary least-squares model of the close price."""
    terms = ["open", "high", "low", "volume"]
    rows = VectorAssembler(inputCols=terms, outputCol="features").transform(typed_candles(spark, data_dir)).select("features", LABEL)
    model = LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal", regParam=0.0).fit(rows)
    found = [("intercept", float(model.intercept)), *zip(terms, map(float, model.coefficients))]
    return spark.createDataFrame(found, "term string, coefficient double")


HOUR_MS = 3_600_000


def candle_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle's mean close price over the last day and the last week."""
    candles = typed_candles(spark, data_dir).select(*CANDLE_KEY, "close")
    spans = {"avg_day": 24 * HOUR_MS, "avg_week": 168 * HOUR_MS}
    return trailing_means(candles, ["symbol", "interval"], F.unix_millis("open_time"), "close", spans)


CANDLE_MOVING_AVERAGES_SQL = TYPED_CANDLES_SQL + """
SELECT symbol, "interval", open_time, close,
       avg(close) OVER (w RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS avg_day,
       avg(close) OVER (w RANGE BETWEEN 604799999 PRECEDING AND CURRENT ROW) AS avg_week
FROM cdl WINDOW w AS (PARTITION BY symbol, "interval" ORDER BY epoch_ms(open_time))
"""


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of hours between two hourly candles of a symbol that no usable fetch covers."""
    hourly = typed_candles(spark, data_dir).where("interval = '1h'")
    pairs = neighbours(hourly, ["symbol"], F.unix_millis("open_time")).where(F.col("after") - F.col("before") > HOUR_MS)
    return pairs.select("symbol", F.timestamp_millis("before").alias("last_before"), F.timestamp_millis("after").alias("first_after"),
                        F.expr(f"(after - before - 1) div {HOUR_MS}").alias("n_missing"))


CANDLE_GAP_REPORT_SQL = TYPED_CANDLES_SQL + """,
g AS (SELECT symbol, lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS last_before, open_time AS first_after
      FROM cdl WHERE "interval" = '1h')
SELECT *, (epoch_ms(first_after) - epoch_ms(last_before) - 1) // 3600000 AS n_missing
FROM g WHERE epoch_ms(first_after) - epoch_ms(last_before) > 3600000
"""
