"""Loading daily rating deliveries into tables.

Two patterns, both as plain DataFrame jobs writing parquet:

* Deduplicated load: a row re-delivered in a later load (same user, movie,
  rating and rating time) is dropped; the kept row carries its first load day.
  The table is partitioned by load day.
* Latest-rating merge: a table keyed by (user, movie) holding the newest rating
  (greatest rating time, ties to the greater rating) and the number of input
  rows seen.  Each merge writes a new table version next to the ids of the
  loads merged so far; a load whose id is among them is skipped, so re-applying
  a load changes nothing, while a day may arrive in any number of loads.
  Per-key state is combined with ``max`` and ``sum``, which are associative, so
  the final table does not depend on how the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPY_KEY = ["user_id", "item_id", "rating", "rated_at"]
MERGE_KEY = ["user_id", "item_id"]


def first_deliveries(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie, rating, rating time), null ratings equal, with its earliest load day."""
    return ratings.groupBy(*COPY_KEY).agg(F.min("load_date").alias("load_date"))


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def append_deduplicated(spark: SparkSession, load: DataFrame, table: str) -> None:
    """Append a load's rows to the load-day partitioned ``table``, dropping copies already stored."""
    kept = first_deliveries(load)
    if _exists(spark, table):
        stored = spark.read.parquet(table).select(*COPY_KEY)
        cond = [kept[c] == stored[c] for c in ("user_id", "item_id", "rated_at")] + [kept["rating"].eqNullSafe(stored["rating"])]
        kept = kept.join(stored, cond, "left_anti")
    # Rebalance on the partition column over the session's shuffle width: each
    # load day is written by few tasks (few files), the days are written in
    # parallel, and adaptive execution splits a very large day across tasks.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = kept.select(*COPY_KEY, "load_date").hint("rebalance", writers, "load_date")
    out.write.mode("append").partitionBy("load_date").parquet(table)


def merge_latest(spark: SparkSession, load: DataFrame, load_id: str, current: str | None, out: str) -> str:
    """Merge a load into the version at ``current`` (None: empty) and return the newest version's path.

    The new version at ``out`` has ``rows`` (user_id, item_id, rating, rated_at,
    n_rows) and ``applied`` (the ids of the loads merged so far).  If ``load_id``
    is among them already, nothing is written and ``current`` stays the newest.
    """
    ids = spark.createDataFrame([(load_id,)], "load_id string")
    best = F.struct("rated_at", "rating").alias("best")
    rows = load.where(F.col("rating").isNotNull()).select(*MERGE_KEY, best, F.lit(1).cast("long").alias("n_rows"))
    if current is not None:
        applied = spark.read.parquet(f"{current}/applied")
        if not applied.where(F.col("load_id") == load_id).isEmpty():
            return current
        ids = ids.unionByName(applied).coalesce(1)  # one short row per load
        rows = rows.unionByName(spark.read.parquet(f"{current}/rows").select(*MERGE_KEY, best, "n_rows"))
    merged = rows.groupBy(*MERGE_KEY).agg(F.max("best").alias("best"), F.sum("n_rows").alias("n_rows"))
    merged.select(*MERGE_KEY, "best.rating", "best.rated_at", "n_rows").write.parquet(f"{out}/rows")
    ids.write.parquet(f"{out}/applied")
    return out
