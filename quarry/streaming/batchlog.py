"""An append-only table of micro-batch outputs that makes ``foreachBatch`` exactly-once.

Structured Streaming replays a micro-batch after a failure with the same input. Each
batch's rows are written to ``<root>/data/batch=<id>/attempt=<uuid>``, and only after that
write succeeds is a one-row marker ``(batch, attempt)`` written to ``<root>/commits``. A
replayed batch that already has a marker is skipped; an attempt that crashed before its
marker is never read. Nothing is overwritten or deleted, so restarts neither lose nor
repeat rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "batch long, attempt string"
# Input files of a micro-batch. Each batch has a fixed cost, so their number follows the bytes, not the files.
BATCH_BYTES = 1 << 30


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, batch: str = "") -> DataFrame | None:
        """The commit markers, or one batch's; None while there are none."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.root}/commits{batch}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return None

    def committed(self, batch_id: int) -> bool:
        return self._commits(f"/{batch_id}") is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows unless that batch is already committed."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/data/batch={batch_id}/attempt={attempt}")
        self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).write.parquet(
            f"{self.root}/commits/{batch_id}/{attempt}"
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """All committed rows, with the ``batch`` number they were written in."""
        st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        full = StructType(list(st.fields)).add("batch", "long").add("attempt", "string")
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], full).drop("attempt")
        # Folders of attempts without a marker are pruned by this join on the partition columns.
        data = self.spark.read.schema(full).option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        return data.join(commits, ["batch", "attempt"], "left_semi").select(*st.names, "batch")
