"""Delimited text as shop extracts produce it: headers and values padded with stray tabs
and spaces, headerless positional files, ``NA`` and empty strings for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from quarry.functions.cleaning import strip_blanks


def write_padded_csv(df: DataFrame, path: str, sep: str = ",", pad: str = "\t") -> None:
    """Write ``df`` as delimited text with a header, every field after a separator starting
    with ``pad`` (as the shop extracts do) and nulls as empty fields. Values are written as
    Spark casts them to text, which round-trips doubles exactly."""
    cols = df.columns
    out = df.select(
        *[
            (F.col(c).cast("string") if i == 0 else F.concat(F.lit(pad), F.coalesce(F.col(c).cast("string"), F.lit(""))))
            .alias(c if i == 0 else pad + c)
            for i, c in enumerate(cols)
        ]
    )
    (
        out.write.option("header", True).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "").option("emptyValue", "")
        .csv(path)
    )


def read_padded_csv(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Read delimited text with a header by column name into ``schema``.

    Header names and values lose leading and trailing tabs and spaces; empty fields become
    null; text that does not parse as the declared type becomes null. Columns are matched
    by their stripped header name, so files may order them differently.
    """
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    raw = (
        spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None).option("emptyValue", "")
        .csv(path)
    )
    by_name = {c.strip(" \t"): c for c in raw.columns}
    missing = [f.name for f in st.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"columns not found in the header: {missing}")
    out = []
    for f in st.fields:
        v = strip_blanks(F.col(f"`{by_name[f.name]}`"))
        v = F.when(v == "", F.lit(None)).otherwise(v)
        out.append((v if f.dataType.simpleString() == "string" else v.try_cast(f.dataType)).alias(f.name))
    return raw.select(*out)


def read_headerless(spark: SparkSession, path: str, names: list[str], sep: str = ",") -> DataFrame:
    """Read delimited text without a header, naming columns by position."""
    return spark.read.option("header", False).option("sep", sep).csv(path).toDF(*names)
