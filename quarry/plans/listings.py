"""Ranking pages scraped from two listing sites (``listing_html``).

``aurora`` pages list ``div.lister-item`` blocks (title link, ``(year)``, a 10-point rating
with a decimal comma); ``borealis`` pages list ``li.product`` items (title, release date,
a 0-100 metascore). Records are extracted on the executors; the comparison of the two
sites is a Spark aggregation and join over those records.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.html import FieldSpec, RecordSpec, map_records
from quarry.sources.tables import read_table
from quarry.workspace import shared_root

RECORD_SCHEMA = "page_id bigint, source string, pos int, title string, year int, rating_raw string, rating_100 double"
COLUMNS = ["page_id", "source", "pos", "title", "year", "rating_raw", "rating_100"]

SPECS = {
    "aurora": RecordSpec(("div", "lister-item"), [
        FieldSpec("title", [("h3", "lister-item-header"), ("a", None)]),
        FieldSpec("year_text", [("span", "lister-item-year")]),
        FieldSpec("rating_raw", [("div", "ratings-bar"), ("strong", None)]),
    ]),
    "borealis": RecordSpec(("li", "product"), [
        FieldSpec("title", [("h3", "title")]),
        FieldSpec("year_text", [("span", "release")]),
        FieldSpec("rating_raw", [("div", "metascore")]),
    ]),
}

_PAREN_YEAR = re.compile(r"\((\d{4})\)")
_RELEASE_YEAR = re.compile(r"^[A-Z][a-z]{2} \d{1,2}, (\d{4})$")


def _number(text: str | None, comma_decimal: bool) -> float | None:
    if text is None:
        return None
    t = text.replace(",", ".") if comma_decimal else text
    try:
        return float(t)
    except ValueError:
        return None


def _aurora(rec: dict) -> dict:
    m = _PAREN_YEAR.search(rec.get("year_text") or "")
    v = _number(rec.get("rating_raw"), True)
    return {"year": int(m.group(1)) if m else None, "rating_100": None if v is None else v * 10}


def _borealis(rec: dict) -> dict:
    m = _RELEASE_YEAR.match(rec.get("year_text") or "")
    return {"year": int(m.group(1)) if m else None, "rating_100": _number(rec.get("rating_raw"), False)}


def extract_listings(pages: DataFrame) -> DataFrame:
    """One record per listed title: page, source, 1-based position, title, year and the
    rating as printed and on a 0-100 scale."""
    fn = map_records(SPECS, COLUMNS, {"aurora": _aurora, "borealis": _borealis})
    return pages.select("page_id", "source", "html").mapInPandas(fn, RECORD_SCHEMA)


def listing_html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_listings(read_table(spark, data_dir, "listing_html"))


def compare_sources(records: DataFrame, left: str = "aurora", right: str = "borealis") -> DataFrame:
    """Mean 0-100 rating per source of each upper-cased title that both sources rate, plus a ``__mean__`` row over the matched titles."""
    per = records.where(F.col("title").isNotNull()).groupBy(F.upper("title").alias("title_upper")).agg(
        *(F.avg(F.when(F.col("source") == s, F.col("rating_100"))).alias(f"{s}_rating") for s in (left, right))
    )
    both = F.col(f"{left}_rating").isNotNull() & F.col(f"{right}_rating").isNotNull()
    m = per.where(both).withColumn("diff", F.col(f"{left}_rating") - F.col(f"{right}_rating"))
    # Both the rows and their mean read the matched titles, so pages are parsed once.
    shared_root(records.sparkSession)
    m = m.checkpoint()
    mean = m.agg(F.avg(f"{left}_rating").alias(f"{left}_rating"), F.avg(f"{right}_rating").alias(f"{right}_rating")).select(
        F.lit("__mean__").alias("title_upper"), "*", (F.col(f"{left}_rating") - F.col(f"{right}_rating")).alias("diff")
    )
    return m.unionByName(mean)


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of titles listed on both sites, on one scale, and their differences."""
    return compare_sources(listing_html_records(spark, data_dir))
