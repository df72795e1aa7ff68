"""Where jobs put the tables they write.

Jobs that must write (snapshots, partitioned layouts, round trips, streaming sinks and
checkpoints) write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Each call gets a fresh sub-folder, so a job never overwrites or removes anything it did
not create in the same run.

On a cluster the setting must be present; a machine-local folder would not be visible to
other executors. Only in local mode (tests, a laptop) is a fresh temporary folder created
and registered when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"
