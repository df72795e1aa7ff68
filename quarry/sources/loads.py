"""A stored table whose partitions are replaced by later loads.

A load brings rows for some values of the partition column, say some days, and replaces those
days as a whole; days it doesn't bring stay as they are. Nothing is overwritten or deleted: each
load writes folders of its own, then one marker row for every value it covers. Reading takes each
value from the last load whose markers are there. A load that broke off has no markers and is never read,
and loading the same rows again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


class PartitionLoads:
    """The table below ``root``, partitioned by the column ``by``. One load runs at a time."""

    def __init__(self, spark: SparkSession, root: str, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/markers")
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return None

    def replace(self, rows: DataFrame) -> None:
        """Load ``rows``, whose ``by`` is never null. They replace all stored rows with the same ``by``.

        Rows are dealt by ``by``, a common value to several tasks, so each value has few files."""
        markers, attempt = self._markers(), uuid.uuid4().hex
        load = 1 + ((markers.agg(F.max("load")).first()[0] or 0) if markers else 0)
        data = f"{self.root}/data/attempt={attempt}"
        rows.hint("rebalance", self.by).write.partitionBy(self.by).parquet(data)
        covered = rows.sparkSession.read.schema(rows.schema).parquet(data).select(self.by).distinct()
        covered.select(self.by, F.lit(load).alias("load"), F.lit(attempt).alias("attempt")).coalesce(1).write.parquet(
            f"{self.root}/markers/{load}")

    def read(self, schema: StructType) -> DataFrame:
        """The rows of every partition value's last load. ``schema`` is that of the loaded rows."""
        markers = self._markers()
        if markers is None:
            raise ValueError(f"nothing is loaded in {self.root}")
        last = markers.groupBy(self.by).agg(F.max_by("attempt", "load").alias("attempt"))
        full = StructType([*schema.fields, StructField("attempt", StringType())])
        rows = self.spark.read.schema(full).option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        # A join on partition columns: folders of replaced and broken loads are not scanned.
        return rows.join(last, [self.by, "attempt"], "left_semi").select(*schema.names)
