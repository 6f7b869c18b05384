"""Rating sessions of each user, kept current while ratings arrive in any order.

A session is an unbroken run of a user's ratings, each less than ``GAP`` after the one
before.  Late ratings may lengthen a session, join two of them or start one in the
past, so no session is ever closed and no row is too late.  Two tables are published
together (``sources.published``):

* ``ratings``: every different rating seen, which tells copies apart; only added to
* ``sessions``: one row for each session

A micro-batch reads back only what its new ratings can touch.  If a user has very many new
ratings, they are first put into slots as long as the gap.  All ratings of a user in one slot
belong to one session, so a user has at most 48 slots a day to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcraft.operators.skew import hot_key_parts
from rowcraft.sources.published import Published

GAP = 30 * 60 * 1_000_000  # microseconds
RATINGS = "user_id long, item_id long, rating double, rated_at timestamp"
SESSIONS = "user_id long, started_at timestamp, ended_at timestamp, n_ratings long, n_movies long"
SESSION_KEY = ["user_id", "started_at"]
# With more new ratings of one user than this, ratings are put into slots before they are put in order.
HOT_USER_RATINGS = 1_000_000


def _slot(time: Column) -> Column:
    """The number of the slot that ``time`` lies in: shorter to shuffle than a time."""
    micros = F.unix_micros(time)
    return F.call_function("div", micros - F.pmod(micros, F.lit(GAP)), F.lit(GAP))


def _earliest(rows: DataFrame, time: str) -> int | None:
    return rows.agg(F.min(F.unix_micros(time))).first()[0]


def unseen_ratings(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The different ratings among ``rows`` that are not in ``seen``; null ratings are equal to each other."""
    new, old = rows.distinct().alias("new"), seen.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns]
    return new.join(old, same, "left_anti")


def _stretches(new: DataFrame, hot_user: int) -> DataFrame:
    """[user_id, _from, _to, _n]: new ratings one by one, or by slots if a user has more than ``hot_user``."""
    if hot_key_parts(new.select("user_id"), "user_id", hot_user) is None:
        return new.select("user_id", F.col("rated_at").alias("_from"), F.col("rated_at").alias("_to"), F.lit(1).cast("long").alias("_n"))
    slots = new.groupBy("user_id", _slot(F.col("rated_at"))).agg(
        F.min("rated_at").alias("_from"), F.max("rated_at").alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    return slots.select("user_id", "_from", "_to", "_n")


def touched_runs(new: DataFrame, sessions: DataFrame, hot_user: int = HOT_USER_RATINGS) -> DataFrame:
    """[user_id, started_at, lasted, replaced, n_ratings]: the runs that new ratings belong to, once they are counted in.

    ``lasted`` is in microseconds.  ``replaced`` are the starts of the sessions that a run
    takes in.  Sessions are at least a gap apart, so a session that no new rating comes near
    stays as it is.  ``n_ratings`` is 1 for a run of one new rating and null for others,
    which are still to be counted.
    """
    new_ones = _stretches(new, hot_user).withColumn("_was", F.lit(None).cast("timestamp"))
    near = sessions.join(new.select("user_id").distinct(), "user_id", "left_semi")
    near = near.select("user_id", F.col("started_at").alias("_from"), F.col("ended_at").alias("_to"), F.col("started_at").alias("_was"))
    in_order = Window.partitionBy("user_id").orderBy("_from")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    joined = new_ones.unionByName(near, allowMissingColumns=True).withColumn("_reached", F.max("_to").over(before))
    apart = F.col("_reached").isNull() | (F.unix_micros("_from") - F.unix_micros("_reached") >= GAP)
    start = F.last(F.when(apart, F.col("_from")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    alone = (F.count(F.lit(1)) == 1) & (F.sum("_n") == 1)
    runs = joined.withColumn("started_at", start).groupBy(*SESSION_KEY).agg(
        (F.unix_micros(F.max("_to")) - F.unix_micros("started_at")).alias("lasted"), F.collect_list("_was").alias("replaced"),
        F.when(alone, F.sum("_n")).alias("n_ratings"), F.count_if(F.col("_was").isNull()).alias("_new"),
    )
    return runs.where(F.col("_new") > 0).drop("_new")


def counted_sessions(runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``SESSIONS`` for the given runs, counted over the different ``ratings``."""
    slots = F.explode(F.sequence(_slot(F.col("started_at")), _slot(F.col("ended_at"))))
    spread = runs.select(*SESSION_KEY, "ended_at", slots.alias("_slot"))
    in_slots = ratings.select("user_id", _slot(F.col("rated_at")).alias("_slot"), "item_id")
    per_movie = in_slots.join(spread, ["user_id", "_slot"]).groupBy(*SESSION_KEY, "ended_at", "item_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_movie.groupBy(*SESSION_KEY, "ended_at").agg(F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"))


def add_ratings(spark: SparkSession, root: str, rows: DataFrame, **notes: int) -> Published:
    """Count ``rows`` into the sessions at ``root``, and return the tables there.

    Rows that were counted before change nothing, so a batch can be repeated.  Rows
    without a user or a time belong to no session.
    """
    stored = Published(spark, root)
    folder = stored.new_folder()
    columns = [c.split()[0] for c in RATINGS.split(", ")]
    rows = rows.select(*columns).where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    earliest = _earliest(rows, "rated_at")
    if earliest is None:
        return stored
    # A copy has its original's time, so older ratings need not be read.
    seen = stored.read("ratings", RATINGS).where(F.col("rated_at") >= F.timestamp_micros(F.lit(earliest)))
    unseen_ratings(rows, seen).write.parquet(f"{folder}/ratings", compression="zstd")
    new = spark.read.schema(RATINGS).parquet(f"{folder}/ratings")
    earliest = _earliest(new, "rated_at")
    if earliest is None:
        return stored

    within_reach = F.col("ended_at") > F.timestamp_micros(F.lit(earliest - GAP))
    touched_runs(new, stored.read("sessions", SESSIONS).where(within_reach)).write.parquet(f"{folder}/runs", compression="zstd")
    ended = F.timestamp_micros(F.unix_micros("started_at") + F.col("lasted"))
    runs = spark.read.parquet(f"{folder}/runs").withColumn("ended_at", ended)
    single, others = runs.where(F.col("n_ratings").isNotNull()), runs.where(F.col("n_ratings").isNull())
    ratings = stored.tables.get("ratings", {}) | {folder: f"{folder}/ratings"}
    first_start = _earliest(others, "started_at")
    needed = spark.read.schema(RATINGS).parquet(*ratings.values()).where(F.col("rated_at") >= F.timestamp_micros(F.lit(first_start).cast("long")))
    counted_sessions(others, needed).write.parquet(f"{folder}/counted", compression="zstd")
    columns = [c.split()[0] for c in SESSIONS.split(", ")]
    changed = single.withColumn("n_movies", F.lit(1).cast("long")).select(*columns).unionByName(
        spark.read.schema(SESSIONS).parquet(f"{folder}/counted")
    )
    gone = runs.select("user_id", "started_at", F.explode("replaced").alias("_was")).where(F.col("_was") != F.col("started_at"))
    changed = changed.withColumn("gone", F.lit(False)).unionByName(
        gone.select("user_id", F.col("_was").alias("started_at"), F.lit(True).alias("gone")), allowMissingColumns=True
    )
    stored.publish({"ratings": ratings, "sessions": stored.upserted("sessions", changed, SESSION_KEY, gone="gone")}, **notes)
    return stored


def keep_sessions(ratings: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Run a stream of ratings into the sessions at ``table``.

    Without ``processing_time`` it processes everything available now and returns; with
    it the returned query keeps running until the caller stops it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        add_ratings(batch.sparkSession, table, batch, batch_id=batch_id)

    writer = ratings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query
