"""Structured Streaming plumbing: file-table sources and a keyed upsert table sink.

A stream job keeps its running aggregates in Spark's state store and emits, per
micro-batch, the current values of the keys that changed (update mode).  The sink
puts those rows in place of the keys' old ones, so the stored table has one row for
each key (``sources.published``).  A batch replayed after a failure writes the same
values again.  Together with the checkpoint location (offsets, commits and state) a
stopped and restarted job neither loses nor repeats input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowcraft.sources.published import Published


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of the parquet files at ``path`` (a folder, or a single file).

    New files landing in the folder are picked up by later micro-batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"  # a one-name glob: the file source then takes a file
    return reader.parquet(path)


def upsert_writer(table: str, keys: Sequence[str]):
    """foreachBatch function that replaces the rows of the keys changed by a micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = Published(batch.sparkSession, table)
        changed = batch.persist()  # the changed buckets are listed first
        try:
            stored.publish({"rows": stored.upserted("rows", changed, keys)}, batch_id=batch_id)
        finally:
            changed.unpersist()

    return write


def run_available(
    aggregated: DataFrame, table: str, keys: Sequence[str], checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run an update-mode aggregate into the table with one row for each of ``keys``.

    Without ``processing_time`` it processes everything available now and
    returns; with it the returned query keeps running until the caller stops it.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(table, keys))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Current rows of a keyed table; ``schema`` gives its columns, so an empty table still reads."""
    return Published(spark, table).read("rows", schema)
