"""Nightly refresh of the current-ratings table, with an account of every delivered row.

A load is all rows of one load day, and loads apply in the order of their days.  Each
row has one outcome, the first that fits:

* rejected: it has no number for a rating; it goes to a quarantine table
* duplicate: an equal row came in an earlier load, or before it in the same one
* inserted or updated: it is its load's newest rating of a user and movie, and the
  first or a newer one than the current; equally new ones rank by their rating
* stale: all others

Any number of loads can be applied together with the same result as one by one.
All tables of a refresh are published at once (``sources.published``), next to the
days that were applied, so a load that comes again changes no table:

* ``current``: one row for each user and movie
* ``delivered``: every different row that was not rejected, with its first load day
* ``quarantine``: rejected rows as they came
* ``movies``: number and mean of each movie's current ratings
* ``report``: what became of the rows of each load
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcraft.sources.published import Published

KEY = ["user_id", "item_id"]
RATING = "user_id long, item_id long, rating double, rated_at timestamp"
SCHEMAS = {
    "current": RATING,
    "delivered": f"{RATING}, load_date date, outcome string, copies long",
    "quarantine": f"{RATING}, load_date date",
    "movies": "item_id long, n_ratings long, mean_rating double",
    "report": "load_date date, n_rows long, n_rejected long, n_duplicate long, n_inserted long, n_updated long, n_stale long, n_current long",
}


def outcomes(rows: DataFrame, current: DataFrame, delivered: DataFrame) -> DataFrame:
    """[user_id, item_id, rating, rated_at, load_date, outcome, copies]: what becomes of new rows that have ratings.

    Equal rows of a load are one row here, with the number of ``copies`` after the
    first, or of all of them if the outcome is duplicate.  ``current`` and ``delivered``
    are the state before: current ratings, and rows of earlier loads.
    """
    new = rows.groupBy(*KEY, "rating", "rated_at", "load_date").agg(F.count(F.lit(1)).alias("_n"))
    asked = new.select(*KEY).distinct()
    known = [t.select(*KEY, "rating", "rated_at").join(asked, KEY, "left_semi") for t in (current, delivered)]
    before = known[0].unionByName(known[1]).distinct()
    before = before.select("*", F.lit(None).cast("date").alias("load_date"), F.lit(0).cast("long").alias("_n"))
    # Rows from before come first; all windows share one shuffle by user and movie.
    day = F.coalesce(F.unix_date("load_date"), F.lit(-(2**30)))
    together = new.unionByName(before).repartition(*KEY).withColumn("_day", day)
    equal = Window.partitionBy(*KEY, "rating", "rated_at")
    together = together.withColumn("_again", F.min("_day").over(equal) < F.col("_day"))
    rank = F.when(~F.col("_again"), F.struct("rated_at", "rating"))
    best = F.max(rank).over(Window.partitionBy(*KEY, "_day"))
    so_far = F.max(F.struct("rated_at", "rating")).over(
        Window.partitionBy(*KEY).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    )
    told = together.withColumn("_best", best == F.struct("rated_at", "rating")).withColumn("_so_far", so_far)
    outcome = (
        F.when(F.col("_again"), "duplicate")
        .when(~F.col("_best"), "stale")
        .when(F.col("_so_far").isNull(), "inserted")
        .when(F.struct("rated_at", "rating") > F.col("_so_far"), "updated")
        .otherwise("stale")
    )
    told = told.where(F.col("_n") > 0).withColumn("outcome", outcome)
    copies = F.when(F.col("outcome") == "duplicate", F.col("_n")).otherwise(F.col("_n") - 1)
    return told.select(*KEY, "rating", "rated_at", "load_date", "outcome", copies.alias("copies"))


def account(told: DataFrame, rejected: DataFrame, n_current: int) -> DataFrame:
    """The ``report`` rows of new loads; ``n_current`` is the number of current ratings before them."""
    one = lambda outcome: F.sum((F.col("outcome") == outcome).cast("long"))
    counted = told.groupBy("load_date").agg(
        F.sum("copies").alias("n_duplicate"), one("inserted").alias("n_inserted"), one("updated").alias("n_updated"), one("stale").alias("n_stale")
    )
    refused = rejected.groupBy("load_date").agg(F.count(F.lit(1)).alias("n_rejected"))
    both = counted.join(refused, "load_date", "full").na.fill(0)
    parts = ["n_rejected", "n_duplicate", "n_inserted", "n_updated", "n_stale"]
    total = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    # One row for each load day, so a single window over all of them stays small.
    growth = F.sum("n_inserted").over(Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0))
    return both.select("load_date", total.alias("n_rows"), *parts, (growth + n_current).alias("n_current"))


def apply_loads(spark: SparkSession, root: str, ratings: DataFrame) -> Published:
    """Apply the loads in ``ratings`` that were not applied before, and return the tables at ``root``.

    A day that was applied is left out, however often its rows come again.  A new day
    before the last one applied fails, as its rows could no longer take their turn.
    """
    tables = Published(spark, root)
    read = lambda name: tables.read(name, SCHEMAS[name])
    report = read("report")
    columns = [c.split()[0] for c in SCHEMAS["quarantine"].split(", ")]
    new = ratings.select(*columns).join(report.select("load_date"), "load_date", "left_anti").select(*columns)
    first_day, earliest = new.agg(F.min("load_date"), F.min(F.when(F.col("rating").isNotNull(), F.col("rated_at")))).first()
    if first_day is None:
        return tables
    last_day, n_current = report.agg(F.max("load_date"), F.max("n_current")).first()
    if last_day is not None and first_day < last_day:
        raise ValueError(f"the load of {first_day} comes after that of {last_day} was applied")

    folder = tables.new_folder()
    refused = F.col("rating").isNull() | F.isnan("rating")
    new.where(refused).write.parquet(f"{folder}/quarantine")
    rejected = spark.read.schema(SCHEMAS["quarantine"]).parquet(f"{folder}/quarantine")
    # A copy has its original's rating time, so older deliveries need not be read.
    recent = read("delivered").where(F.col("rated_at") >= F.lit(earliest)) if earliest else read("delivered").limit(0)
    outcomes(new.where(~refused), read("current"), recent).write.parquet(f"{folder}/outcomes")
    told = spark.read.schema(SCHEMAS["delivered"]).parquet(f"{folder}/outcomes")
    account(told, rejected, n_current or 0).coalesce(1).write.parquet(f"{folder}/report")

    applied = told.where(F.col("outcome").isin("inserted", "updated"))
    newest = applied.groupBy(*KEY).agg(F.max(F.struct("rated_at", "rating")).alias("_r"))
    current = tables.upserted("current", newest.select(*KEY, "_r.rating", "_r.rated_at"), KEY)
    scores = spark.read.schema(SCHEMAS["current"]).parquet(*current.values()) if current else read("current")
    scores = scores.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    scores.write.parquet(f"{folder}/movies")
    more = lambda name, path: tables.tables.get(name, {}) | {folder: f"{folder}/{path}"}
    tables.publish(
        {
            "current": current,
            "delivered": more("delivered", "outcomes"),
            "quarantine": more("quarantine", "quarantine"),
            "report": more("report", "report"),
            "movies": {"all": f"{folder}/movies"},
        }
    )
    return tables
