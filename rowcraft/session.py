"""Session helpers: recommended settings and the shared work folder.

Jobs that must persist intermediate tables (graph search levels, merged loads,
stream state, saved models) write under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so a lost
executor never takes persisted data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution sizes shuffles
# from measured map output (so one shuffle-partition setting serves every
# scale), converts joins to broadcasts only after measuring the small side,
# splits skewed join partitions (long user histories, hub vertices, giant
# components) and splits hot partitions before partitioned writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_builder(app_name: str) -> SparkSession.Builder:
    """A session builder with ``RECOMMENDED_CONF``; the master comes from the launcher."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and written tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
        # Single-machine sessions only: every task runs on this host, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowcraft-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder for what later applications need too, such as fitted models.

    It lies directly in the folder that ``spark.checkpoint.dir`` names, while
    checkpoints and work folders lie in a part of it that each application names anew.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/rowcraft/{name}"


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rowcraft/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of every write as soon as it has ended.

    For jobs that write several large tables one after another: local disks then
    hold the shuffles of one write, not of all.  Spark before 4.1 ignores it.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
