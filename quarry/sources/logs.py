"""Minute-by-minute poller logs: a ``date`` line opens a block, then ``product : count``
lines follow until the next date line.

Rows arrive as ``(file, line_no, line)``; ``read_log_files`` builds them from raw text
files. Parsing keeps every line's role (date, reading, or quarantined with a reason), so
readings, quarantine and per-product failure counts all come from one classification.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.fill import carry_forward

# A `date` line: weekday, month, day (possibly space-padded), time, zone, year.
DATE_LINE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2} [A-Za-z]{1,6} \d{4}$"
# The products a poller reports on.
PRODUCTS = ["arc100", "arc200", "arc300", "nova50", "nova70"]
READING_COLUMNS = ["host", "file", "line_no", "ts", "product", "sales"]


def date_line_instant(line: Column) -> Column:
    """The instant of a date line (weekday dropped, spaces squeezed), else null."""
    text = F.regexp_replace(F.substring(line, 5, 1 << 20), " +", " ")
    return F.when(line.rlike(DATE_LINE), F.try_to_timestamp(text, F.lit("MMM d HH:mm:ss z yyyy")))


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/", 1)


def classify_log_lines(lines: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Every log line with its block time ``ts``, its ``kind`` (date, reading, empty,
    error, blank, orphan) and, for product lines, ``product`` and ``sales``."""
    d = lines.select("file", "line_no", "line").withColumn("_date_ts", date_line_instant(F.col("line")))
    d = carry_forward(d, ["file"], "line_no", "_date_ts", "ts", bucket_size)
    parts = F.split(F.col("line"), ":", 2)
    has_colon = F.size(parts) == 2
    product = F.when(has_colon, F.trim(F.get(parts, 0)))
    value = F.when(has_colon, F.trim(F.get(parts, 1)))
    sales = F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast("int"))
    kind = (
        F.when(F.col("_date_ts").isNotNull(), F.lit("date"))
        .when(F.col("ts").isNull(), F.lit("orphan"))
        .when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(~has_colon, F.lit("error"))
        .when(value == "", F.lit("empty"))
        .when(sales.isNull(), F.lit("error"))
        .otherwise(F.lit("reading"))
    )
    return d.select(
        folder_of(F.col("file")).alias("host"), "file", "line_no", "line", "ts",
        F.when(F.col("_date_ts").isNull(), product).alias("product"),
        F.when(kind == "reading", sales).alias("sales"),
        kind.alias("kind"),
    )


_REASONS = {
    "orphan": "before the first date line",
    "blank": "blank line",
    "error": "not a count",
    "empty": "empty count",
}


def tag_log_lines(lines: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """All lines but dates, with the ``reason`` why a line is no reading, else null."""
    reason = F.create_map(*[x for k, v in _REASONS.items() for x in (F.lit(k), F.lit(v))])[F.col("kind")]
    return classify_log_lines(lines, bucket_size).where("kind <> 'date'").select(*READING_COLUMNS, "line", reason.alias("reason"))


def parse_poll_log(lines: DataFrame, bucket_size: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """(readings ``(host, file, line_no, ts, product, sales)``, quarantined lines)."""
    tagged = tag_log_lines(lines, bucket_size)
    bad = tagged.where("reason is not null").select("file", "line_no", "line", "reason")
    return tagged.where("reason is null").select(*READING_COLUMNS), bad


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as ``(file, line_no, line)``, where ``file`` is the path below
    ``path`` (host folder / file name). Files are read whole, so line numbers are exact;
    each poller file covers one day, which bounds its size."""
    root = re.escape(path.rstrip("/").split("://")[-1] + "/")
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return raw.select(
        F.regexp_replace(F.input_file_name(), r"^.*?" + root, "").alias("file"),
        F.posexplode(F.split(body, "\n")).alias("i", "line"),
    ).select("file", (F.col("i") + 1).cast("int").alias("line_no"), "line")
