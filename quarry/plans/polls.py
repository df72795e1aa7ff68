"""Poller-log jobs over ``poll_log`` (lines of minute-by-minute log files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_day
from quarry.sources.logs import PRODUCTS, READING_COLUMNS, classify_log_lines, tag_log_lines
from quarry.sources.tables import read_table, written_by_outcome
from quarry.workspace import fresh_dir


def block_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the poller log into ``(host, file, line_no, ts, product, sales)`` readings;
    unparseable lines are written apart with a reason, in the same pass."""
    tagged = tag_log_lines(read_table(spark, data_dir, "poll_log"))
    return written_by_outcome(tagged, fresh_dir(spark, "block_log_scan"))[0].select(*READING_COLUMNS)


# DuckDB form of the log classification, shared by the SQL statements below.
LOG_LINES_SQL = """
l AS (SELECT file, line_no, line,
             CASE WHEN regexp_full_match(line, '[A-Z][a-z]{2} [A-Z][a-z]{2} +\\d{1,2} \\d{2}:\\d{2}:\\d{2} [A-Za-z]{1,6} \\d{4}')
                  THEN try_strptime(regexp_replace(substr(line, 5), ' +', ' ', 'g'), '%b %d %H:%M:%S UTC %Y') END AS dts
      FROM poll_log),
f AS (SELECT *, last_value(dts IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts FROM l),
r AS (SELECT *, regexp_extract(file, '^(.*)/', 1) AS host,
             CASE WHEN position(':' IN line) > 0 THEN trim(split_part(line, ':', 1)) END AS product,
             CASE WHEN position(':' IN line) > 0 THEN trim(substr(line, position(':' IN line) + 1)) END AS val
      FROM f),
k AS (SELECT *, CASE WHEN dts IS NOT NULL THEN 'date' WHEN ts IS NULL THEN 'orphan' WHEN trim(line) = '' THEN 'blank'
                     WHEN val IS NULL THEN 'error' WHEN val = '' THEN 'empty'
                     WHEN regexp_full_match(val, '[+-]?\\d+') AND TRY_CAST(val AS INTEGER) IS NOT NULL THEN 'reading'
                     ELSE 'error' END AS kind
      FROM r)
"""

BLOCK_LOG_SCAN_SQL = "WITH " + LOG_LINES_SQL + """
SELECT host, file, line_no, ts, product, CAST(val AS INTEGER) AS sales FROM k WHERE kind = 'reading'
"""


def poll_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, UTC day and product: polls (date lines), readings with a count, empty
    values, errors, and polls with no line for the product at all."""
    c = classify_log_lines(read_table(spark, data_dir, "poll_log")).withColumn("day", utc_day(F.col("ts")))
    blocks = c.where(F.col("kind") == "date").groupBy("host", "day").agg(F.count(F.lit(1)).alias("n_blocks"))
    per = c.where(F.col("product").isin(PRODUCTS) & F.col("kind").isin("reading", "empty", "error")).groupBy(
        "host", "day", "product"
    ).agg(
        F.count_if(F.col("kind") == "reading").alias("n_ok"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.count_if(F.col("kind") == "error").alias("n_error"),
    )
    grid = blocks.select("host", "day", "n_blocks", F.explode(F.array(*[F.lit(p) for p in PRODUCTS])).alias("product"))
    j = grid.join(per, ["host", "day", "product"], "left").fillna(0, ["n_ok", "n_empty", "n_error"])
    seen = F.col("n_ok") + F.col("n_empty") + F.col("n_error")
    return j.select(
        "host", "day", "product", "n_blocks", "n_ok", "n_empty", "n_error",
        F.greatest(F.col("n_blocks") - seen, F.lit(0)).cast("long").alias("n_missing"),
    )


POLL_FAILURE_REPORT_SQL = "WITH " + LOG_LINES_SQL + """,
b AS (SELECT host, CAST(ts AS DATE) AS day, count(*) AS n_blocks FROM k WHERE kind = 'date' GROUP BY 1, 2),
p AS (SELECT * FROM (VALUES ('arc100'), ('arc200'), ('arc300'), ('nova50'), ('nova70')) t(product)),
c AS (SELECT host, CAST(ts AS DATE) AS day, product, count(*) FILTER (WHERE kind = 'reading') AS n_ok,
             count(*) FILTER (WHERE kind = 'empty') AS n_empty, count(*) FILTER (WHERE kind = 'error') AS n_error
      FROM k WHERE kind IN ('reading', 'empty', 'error') GROUP BY 1, 2, 3)
SELECT b.host, b.day, p.product, b.n_blocks, coalesce(c.n_ok, 0) AS n_ok, coalesce(c.n_empty, 0) AS n_empty,
       coalesce(c.n_error, 0) AS n_error,
       greatest(b.n_blocks - coalesce(c.n_ok, 0) - coalesce(c.n_empty, 0) - coalesce(c.n_error, 0), 0) AS n_missing
FROM b CROSS JOIN p LEFT JOIN c ON c.host = b.host AND c.day = b.day AND c.product = p.product
"""
