"""Flight-record jobs over the headerless text table ``flight_lines``.

Origins are skewed (a few airports hold most flights); every per-origin result is a
grouped aggregation with partial combine, so a hot origin is reduced inside each task
before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import hash_sample
from quarry.operators.ordering import ranked_top
from quarry.operators.profiling import edges_histogram
from quarry.sources.flights import parse_flight_lines, tag_flight_lines
from quarry.sources.tables import read_table, written_by_outcome
from quarry.workspace import fresh_dir, shared_root

SAMPLE_SEED = 11


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_flight_lines(read_table(spark, data_dir, "flight_lines"))


def flight_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights from text lines; malformed lines are written apart with a
    reason, in the same pass. Returns the typed table as written."""
    tagged = tag_flight_lines(read_table(spark, data_dir, "flight_lines"))
    return written_by_outcome(tagged, fresh_dir(spark, "flight_lines_parse"))[0]


def _f(pos: int, kind: str) -> str:
    raw = f"parts[{pos + 1}]"
    present = f"CASE WHEN {raw} IN ('NA', '') THEN NULL ELSE {raw} END"
    return present if kind == "VARCHAR" else f"TRY_CAST({present} AS {kind})"


# DuckDB form of the typed flights, shared by the SQL statements below.
FLIGHTS_SQL = f"""
WITH p AS (SELECT src_file, line_no, string_split(line, ',') AS parts FROM flight_lines),
fl AS (
  SELECT src_file, line_no, {_f(0, 'INTEGER')} AS year, {_f(1, 'INTEGER')} AS month, {_f(2, 'INTEGER')} AS day,
         {_f(3, 'INTEGER')} AS day_of_week, {_f(4, 'INTEGER')} AS dep_time,
         CAST({_f(4, 'INTEGER')} // 100 AS INTEGER) AS dep_hour, {_f(5, 'INTEGER')} AS crs_dep_time,
         {_f(6, 'INTEGER')} AS arr_time, {_f(8, 'VARCHAR')} AS carrier, {_f(9, 'INTEGER')} AS flight_num,
         {_f(10, 'VARCHAR')} AS tail_num, {_f(14, 'INTEGER')} AS arr_delay, {_f(15, 'INTEGER')} AS dep_delay,
         {_f(16, 'VARCHAR')} AS origin, {_f(17, 'VARCHAR')} AS dest, {_f(18, 'INTEGER')} AS distance,
         {_f(21, 'INTEGER')} AS cancelled, {_f(22, 'VARCHAR')} AS cancellation_code, {_f(23, 'INTEGER')} AS diverted
  FROM p WHERE len(parts) = 24)
"""

FLIGHT_LINES_PARSE_SQL = FLIGHTS_SQL + "SELECT * FROM fl"


def origin_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and distinct destinations per origin (null is a group)."""
    return flights(spark, data_dir).groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_distinct("dest").alias("n_dest"),
    )


ORIGIN_FLIGHT_COUNTS_SQL = FLIGHTS_SQL + """
SELECT origin, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, count(DISTINCT dest) AS n_dest
FROM fl GROUP BY origin
"""


def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival delay statistics per carrier over flights not cancelled."""
    f = flights(spark, data_dir).where(F.col("cancelled") == 0)
    aggs = [F.count(F.lit(1)).alias("n")]
    for short, col in (("dep", "dep_delay"), ("arr", "arr_delay")):
        aggs += [F.avg(col).alias(f"{short}_mean"), F.min(col).alias(f"{short}_min"), F.max(col).alias(f"{short}_max"),
                 F.stddev_samp(col).alias(f"{short}_std")]
    return f.groupBy("carrier").agg(*aggs)


CARRIER_DELAY_SUMMARY_SQL = FLIGHTS_SQL + """
SELECT carrier, count(*) AS n, avg(dep_delay) AS dep_mean, min(dep_delay) AS dep_min, max(dep_delay) AS dep_max,
       stddev_samp(dep_delay) AS dep_std, avg(arr_delay) AS arr_mean, min(arr_delay) AS arr_min, max(arr_delay) AS arr_max,
       stddev_samp(arr_delay) AS arr_std
FROM fl WHERE cancelled = 0 GROUP BY carrier
"""


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The busiest (origin, destination) routes with their mean distance."""
    per = flights(spark, data_dir).where(F.col("origin").isNotNull() & F.col("dest").isNotNull()).groupBy(
        "origin", "dest"
    ).agg(F.count(F.lit(1)).alias("n_flights"), F.avg("distance").alias("mean_distance"))
    top = ranked_top(per, [F.col("n_flights").desc(), F.col("origin").asc(), F.col("dest").asc()], k)
    return top.select("rank", "origin", "dest", "n_flights", "mean_distance")


TOP_ROUTES_SQL = FLIGHTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, n_flights, mean_distance
FROM (SELECT origin, dest, count(*) AS n_flights, avg(distance) AS mean_distance FROM fl
      WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""


def flight_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Reproducible Bernoulli sample: a flight is kept by a hash of (src_file, line_no)
    and a seed, so reruns and repartitioning keep the same rows."""
    return hash_sample(flights(spark, data_dir), ["src_file", "line_no"], fraction, SAMPLE_SEED)


DELAY_EDGES = [-60, 0, 15, 60, 180, 1440]


def delay_histogram_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure and arrival delays on shared uneven bins, empty bins kept."""
    h = edges_histogram(flights(spark, data_dir), ["dep_delay", "arr_delay"], [float(e) for e in DELAY_EDGES])
    return h.select("series", "bin", F.col("bin_lo").cast("int"), F.col("bin_hi").cast("int"), "n")


DELAY_HISTOGRAM_EDGES_SQL = FLIGHTS_SQL + """,
e AS (SELECT * FROM (VALUES (1, -60, 0), (2, 0, 15), (3, 15, 60), (4, 60, 180), (5, 180, 1440)) t(bin, bin_lo, bin_hi)),
s AS (SELECT * FROM (VALUES ('dep_delay'), ('arr_delay')) t(series)),
v AS (SELECT 'dep_delay' AS series, dep_delay AS v FROM fl UNION ALL SELECT 'arr_delay', arr_delay FROM fl)
SELECT s.series, e.bin, e.bin_lo, e.bin_hi,
       (SELECT count(*) FROM v WHERE v.series = s.series AND v.v >= e.bin_lo
          AND (v.v < e.bin_hi OR (e.bin = 5 AND v.v <= e.bin_hi))) AS n
FROM s, e
"""

INDEX_FEATURES = ["month", "day_of_week", "dep_hour", "cancelled", "diverted", "distance"]


def flight_vector_index(spark: SparkSession, data_dir: str, max_categories: int = 10) -> DataFrame:
    """Which features are categorical (at most ``max_categories`` distinct values) and
    their category values in index order, as MLlib's ``VectorIndexer`` decides.

    Distinct (feature, value) pairs are counted first; values are collected only for
    features already known to have at most ``max_categories`` of them, so no group ever
    gathers an unbounded list."""
    f = flights(spark, data_dir)
    long = f.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in INDEX_FEATURES
    ])).alias("r")).select("r.*").where(F.col("v").isNotNull()).distinct()
    counts = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= max_categories)
    cats = long.join(F.broadcast(small.select("feature")), "feature").groupBy("feature").agg(
        F.array_sort(F.collect_list("v")).alias("categories")
    )
    names = spark.createDataFrame([(c,) for c in INDEX_FEATURES], "feature string")
    out = F.broadcast(names).join(counts, "feature", "left").join(cats, "feature", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return out.select("feature", n.alias("n_distinct"), (n <= max_categories).alias("is_categorical"), "categories")


FLIGHT_VECTOR_INDEX_SQL = FLIGHTS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) <= 10 AS is_categorical, "
    f"CASE WHEN count(DISTINCT {c}) <= 10 THEN list_sort(list(DISTINCT CAST({c} AS DOUBLE)) FILTER (WHERE {c} IS NOT NULL)) END AS categories FROM fl"
    for c in INDEX_FEATURES
)


def flight_cancel_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """An MLlib pipeline that predicts cancellation from the schedule: index the carrier
    and the label, assemble features, mark low-cardinality features as categorical, fit a
    tree, and map predictions back to label text. Accuracy per key-hash split, beside the
    majority-class baseline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer

    from quarry.operators.features import hash_split

    f = flights(spark, data_dir).where(F.col("cancelled").isNotNull()).select(
        "src_file", "line_no", "month", "day_of_week", F.expr("crs_dep_time div 100").alias("crs_hour"),
        F.coalesce("carrier", F.lit("?")).alias("carrier"), "distance", F.col("cancelled").cast("string").alias("outcome"),
    )
    # Each fitted stage reads these few columns again; the lines are parsed once.
    f = hash_split(f, ["src_file", "line_no"], 0.2, SAMPLE_SEED).drop("src_file", "line_no").persist(StorageLevel.MEMORY_AND_DISK)
    label_ix = StringIndexer(inputCol="outcome", outputCol="label", stringOrderType="alphabetAsc")
    stages = [
        StringIndexer(inputCol="carrier", outputCol="carrier_ix", handleInvalid="keep"),
        label_ix,
        VectorAssembler(inputCols=["month", "day_of_week", "crs_hour", "carrier_ix", "distance"], outputCol="raw",
                        handleInvalid="skip"),
        VectorIndexer(inputCol="raw", outputCol="features", maxCategories=10, handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5, maxBins=64, seed=SAMPLE_SEED),
    ]
    model = Pipeline(stages=stages).fit(f.where(F.col("split") == "train"))
    labels = model.stages[1].labels
    pred = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(model.transform(f))
    per = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("outcome") == F.col("predicted")).alias("_ok"),
        F.count_if(F.col("outcome") == "1").alias("n_cancelled"),
        F.count_if(F.col("predicted") == "1").alias("n_predicted_cancelled"),
    )
    shared_root(spark)
    scores = per.select(
        "split", "n", (F.col("_ok") / F.col("n")).alias("accuracy"),
        (F.greatest(F.col("n_cancelled"), F.col("n") - F.col("n_cancelled")) / F.col("n")).alias("baseline_accuracy"),
        "n_cancelled", "n_predicted_cancelled",
    ).checkpoint()
    f.unpersist()
    return scores
