"""Streaming jobs: running aggregates over tables read as streams of files.

Each job of (spark, data_dir) streams a table's files through an update-mode
aggregate into a keyed table, processes everything available, and returns the
table's current rows.  Passing the same ``root`` folder again continues from the
saved progress (offsets, commits and state), so only files that arrived since
are read.  For an always-on job, hand the same aggregate builders to
``streaming.keyed.run_available`` with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions.catalog import current_titles
from rowcraft.functions.tokens import word_tokens
from rowcraft.functions.units import tenths_celsius_to_fahrenheit, utc_date
from rowcraft.functions.catalog import with_titles
from rowcraft.operators.ranking import top_k
from rowcraft.session import work_path
from rowcraft.sources.published import Published
from rowcraft.sources.tables import read_table, table_path
from rowcraft.streaming import sessions
from rowcraft.streaming.keyed import read_keyed, run_available, stream_parquet


def _run(spark, job, source, build, keys, schema, processing_time=None, root=None):
    root = root or work_path(spark, job)
    run_available(build(stream_parquet(spark, source)), f"{root}/table", keys, f"{root}/checkpoint", processing_time)
    return read_keyed(spark, f"{root}/table", schema)


def rating_histogram_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def customer_spend_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n_lines"))


def station_max_values(readings: DataFrame) -> DataFrame:
    tmax = readings.where(F.col("entry_type") == "TMAX")
    agg = tmax.groupBy("station_id").agg(F.max("value").alias("_v"))
    return agg.select("station_id", tenths_celsius_to_fahrenheit(F.col("_v")).alias("max_temp_f"))


def word_count_updates(lines: DataFrame) -> DataFrame:
    words = lines.select(F.explode(word_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def item_count_updates(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def daily_item_count_updates(ratings: DataFrame) -> DataFrame:
    """Counts per movie and UTC day of rating.

    Every row counts, however late it arrives, so no day is ever closed.  The state
    holds one row per movie and day, as the result does.
    """
    return ratings.groupBy("item_id", utc_date(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated")
    )


def rating_histogram_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running rating histogram over ratings arriving as files."""
    return _run(
        spark, "rating_histogram_stream", table_path(data_dir, "ratings"), rating_histogram_counts,
        ["rating"], "rating double, n long", root=root,
    )


def customer_spend_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-customer spend totals kept in a keyed table while purchases arrive."""
    return _run(
        spark, "customer_spend_stream", table_path(data_dir, "purchases"), customer_spend_totals,
        ["customer_id"], "customer_id long, total decimal(22,2), n_lines long", root=root,
    )


def station_max_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each station's hottest TMAX in Fahrenheit, kept current while readings arrive."""
    return _run(
        spark, "station_max_stream", table_path(data_dir, "readings"), station_max_values,
        ["station_id"], "station_id string, max_temp_f double", root=root,
    )


def word_count_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running lower-cased word counts while text lines arrive."""
    return _run(
        spark, "word_count_stream", table_path(data_dir, "book_lines"), word_count_updates,
        ["word"], "word string, n long", root=root,
    )


def movie_daily_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ratings per movie and day of rating, revised as late rows arrive."""
    return _run(
        spark, "movie_daily_counts_stream", table_path(data_dir, "ratings"), daily_item_count_updates,
        ["item_id", "day"], "item_id long, day date, n long, n_rated long", root=root,
    )


def most_rated_movies_stream(spark: SparkSession, data_dir: str, k: int = 10, root: str | None = None) -> DataFrame:
    """The k most-rated movies, from running per-movie counts kept in a keyed table."""
    counts = _run(
        spark, "most_rated_movies_stream", table_path(data_dir, "ratings"), item_count_updates,
        ["item_id"], "item_id long, n long", root=root,
    )
    titles = current_titles(read_table(spark, data_dir, "movies"))
    head = top_k(counts, [F.desc("n"), F.asc("item_id")], k)
    return with_titles(head, titles).select("rank", "item_id", "title", "n").orderBy("rank")


def rating_sessions_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each user's runs of ratings less than 30 minutes apart, corrected as late ratings arrive."""
    root = root or work_path(spark, "rating_sessions_stream")
    sessions.keep_sessions(stream_parquet(spark, table_path(data_dir, "ratings")), f"{root}/table", f"{root}/checkpoint")
    return Published(spark, f"{root}/table").read("sessions", sessions.SESSIONS)


RATING_SESSIONS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings),
gaps AS (SELECT *, lag(rated_at) OVER w AS before FROM r WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
runs AS (SELECT *, count(*) FILTER (before IS NULL OR rated_at - before >= INTERVAL 30 MINUTE)
                   OVER (PARTITION BY user_id ORDER BY rated_at) AS run FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT item_id) AS n_movies
FROM runs GROUP BY user_id, run
"""
