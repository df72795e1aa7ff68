"""Headerless comma-separated flight records, typed by field position.

Each raw row is ``(src_file, line_no, line)``. A valid line has exactly 24 fields; ``NA``
and empty fields are missing, and numeric text that does not parse is missing too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.cleaning import null_if_blank

N_FIELDS = 24

# (position, name, type) of the fields kept from a flight line.
FIELDS = [
    (0, "year", "int"), (1, "month", "int"), (2, "day", "int"), (3, "day_of_week", "int"),
    (4, "dep_time", "int"), (5, "crs_dep_time", "int"), (6, "arr_time", "int"),
    (8, "carrier", "string"), (9, "flight_num", "int"), (10, "tail_num", "string"),
    (14, "arr_delay", "int"), (15, "dep_delay", "int"), (16, "origin", "string"), (17, "dest", "string"),
    (18, "distance", "int"), (21, "cancelled", "int"), (22, "cancellation_code", "string"), (23, "diverted", "int"),
]
FLIGHT_COLUMNS = [
    "src_file", "line_no", "year", "month", "day", "day_of_week", "dep_time", "dep_hour", "crs_dep_time",
    "arr_time", "carrier", "flight_num", "tail_num", "arr_delay", "dep_delay", "origin", "dest", "distance",
    "cancelled", "cancellation_code", "diverted",
]


def _field(parts: Column, pos: int, kind: str) -> Column:
    present = null_if_blank(F.get(parts, pos), ("NA", ""))
    return present if kind == "string" else present.try_cast(kind)


def tag_flight_lines(raw: DataFrame) -> DataFrame:
    """Lines typed by position, with the ``reason`` why a line is malformed, else null."""
    parts = raw.withColumn("_parts", F.split(F.col("line"), ",", -1))
    n = F.size("_parts")
    reason = F.when(F.col("line").isNull(), F.lit("missing line")).when(n != N_FIELDS, F.concat(F.lit("expected 24 fields, got "), n.cast("string")))
    typed = parts.select("src_file", "line_no", *[_field(F.col("_parts"), pos, kind).alias(name) for pos, name, kind in FIELDS],
                         reason.alias("reason"))
    return typed.withColumn("dep_hour", F.expr("dep_time div 100").cast("int")).select(*FLIGHT_COLUMNS, "reason")


def parse_flight_lines(raw: DataFrame) -> DataFrame:
    return tag_flight_lines(raw).where("reason is null").drop("reason")
