"""Aggregates over rating events: histograms, popularity and per-key statistics.

All of them are single-pass ``groupBy`` aggregates with combinable buffers
(count, sum, min, max, max_by, sketches), so Spark merges partial results
map-side before the shuffle and a hot movie or user never sends its raw rows
to one task.  Distinct raters or movies are counted apart from the other
statistics, so that a task remembers bare pairs of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.functions.catalog import GENRE_NAMES, current_genres, with_titles
from rowcraft.functions.units import utc_date
from rowcraft.operators.ranking import top_k


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """[rating, n]: rows per rating value, the null value included, null first."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("rating").asc_nulls_first())


def item_counts(ratings: DataFrame) -> DataFrame:
    """[item_id, n]: rating rows per movie, every row counting once."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def popular_items(ratings: DataFrame) -> DataFrame:
    """[item_id, n], least rated first, ties by id, so the most rated movie is last."""
    return item_counts(ratings).orderBy("n", "item_id")


def popular_items_named(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """[item_id, title, n], least rated first; movies sharing a title stay apart."""
    named = with_titles(item_counts(ratings), titles)
    return named.select("item_id", "title", "n").orderBy("n", "item_id")


def most_rated_items(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """[rank, item_id, title, n]: the k movies with most rating rows, most first."""
    head = top_k(item_counts(ratings), [F.desc("n"), F.asc("item_id")], k)
    return with_titles(head, titles).select("rank", "item_id", "title", "n").orderBy("rank")


def stats_and_distinct(rows: DataFrame, key: str, counted: str, *stats: Column) -> DataFrame:
    """[key, *stats, _distinct]: statistics for each ``key``, and its number of different ``counted`` values.

    Within one aggregate, every pair of ids would carry a running value of each statistic.
    """
    pairs = rows.select(F.col(key).alias("_key"), counted).distinct()
    distinct = pairs.groupBy("_key").agg(F.count(counted).alias("_distinct"))
    return rows.groupBy(key).agg(*stats).join(distinct, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, valued ratings, distinct raters, mean, lowest and highest rating."""
    stats = stats_and_distinct(
        ratings, "item_id", "user_id",
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return stats.select("item_id", "n_rows", "n_rated", F.col("_distinct").alias("n_users"), "avg_rating", "min_rating", "max_rating")


def top_items_by_mean(ratings: DataFrame, titles: DataFrame, min_count: int = 100, k: int = 20) -> DataFrame:
    """[rank, item_id, title, avg_rating, n]: best mean rating among movies with enough ratings."""
    stats = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )
    order = [F.desc(F.round("avg_rating", 6)), F.desc("n"), F.asc("item_id")]
    head = top_k(stats, order, k)
    return with_titles(head, titles).select("rank", "item_id", "title", "avg_rating", "n").orderBy("rank")


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    stats = stats_and_distinct(
        ratings, "user_id", "item_id",
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return stats.select("user_id", "n_rows", F.col("_distinct").alias("n_movies"), "avg_rating", "first_rated_at", "last_rated_at")


def item_ratings_by_year(ratings: DataFrame) -> DataFrame:
    """[item_id, year, n, avg_rating] with the UTC calendar year of rating."""
    return (
        ratings.withColumn("year", F.year(utc_date(F.col("rated_at"))))
        .groupBy("item_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    )


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """[genre, n_ratings, n_movies, avg_rating]; a rating counts once for each genre of its movie.

    Ratings are first reduced to one row per movie, so the fan-out to genres and
    the join touch only as many rows as there are rated movies.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_cnt"),
    )
    names = F.array(*[F.lit(g) for g in GENRE_NAMES])
    genres = current_genres(movies).select(
        "item_id", F.explode(F.transform("genres", lambda i: F.element_at(names, i + 1))).alias("genre")
    )
    joined = per_item.join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_cnt").cast("double")).alias("avg_rating"),
    )


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """[item_id, n_rows, n_users_est]: HLL sketch estimate of distinct raters per movie.

    The sketch starts as an exact list and grows to at most 2^lg_config_k
    registers (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14),
    so many small movies stay cheap and one huge movie stays bounded.
    """
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_users_est"),
    )


def late_arrivals_by_load_date(ratings: DataFrame, late_days: int = 2) -> DataFrame:
    """[load_date, n_rows, n_late, max_delay_days]; delay is load day minus UTC rating day."""
    delay = F.datediff(F.col("load_date"), utc_date(F.col("rated_at")))
    return (
        ratings.withColumn("delay", delay)
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") >= late_days).alias("n_late"),
            F.max("delay").alias("max_delay_days"),
        )
    )
