"""Size of the batches in which rows reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

# 10,000 rows of long texts, the usual batch, can fill an executor.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Set the session's size of Arrow batches to ``BATCH_BYTES``; results do not depend on it."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
