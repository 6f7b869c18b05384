"""Jobs over the ratings and movies tables: histograms, popularity, statistics.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame.  The SQL constants state the same results in plain SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.functions.catalog import current_titles
from rowcraft.operators import ratings as R
from rowcraft.operators.near_titles import near_duplicate_movies
from rowcraft.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_titles(read_table(spark, data_dir, "movies"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rating value (null included), in rating order."""
    return R.rating_histogram(_ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie, least rated first."""
    return R.popular_items(_ratings(spark, data_dir))


POPULAR_MOVIES_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n, item_id
"""

CURRENT_TITLES_CTE = """
titles AS (SELECT item_id, arg_max(title, line_no) AS title FROM movies GROUP BY item_id)
"""


def popular_movies_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie with its current title, least rated first."""
    return R.popular_items_named(_ratings(spark, data_dir), _titles(spark, data_dir))


POPULAR_MOVIES_NAMED_SQL = f"""
WITH {CURRENT_TITLES_CTE},
counts AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id)
SELECT c.item_id, t.title, c.n FROM counts c LEFT JOIN titles t USING (item_id)
ORDER BY c.n, c.item_id
"""


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-rated movies with titles, most rated first."""
    return R.most_rated_items(_ratings(spark, data_dir), _titles(spark, data_dir), k)


MOST_RATED_MOVIES_SQL = f"""
WITH {CURRENT_TITLES_CTE},
counts AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n FROM counts)
SELECT r.rank, r.item_id, t.title, r.n FROM ranked r LEFT JOIN titles t USING (item_id)
WHERE r.rank <= 10 ORDER BY r.rank
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: rows, valued ratings, distinct raters, mean, min and max rating."""
    return R.item_rating_stats(_ratings(spark, data_dir))


MOVIE_RATING_STATS_SQL = """
SELECT item_id, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY item_id
"""


def top_movies_by_mean(spark: SparkSession, data_dir: str, min_count: int = 100, k: int = 20) -> DataFrame:
    """Best mean rating among movies with at least ``min_count`` valued ratings."""
    return R.top_items_by_mean(_ratings(spark, data_dir), _titles(spark, data_dir), min_count, k)


TOP_MOVIES_BY_MEAN_SQL = f"""
WITH {CURRENT_TITLES_CTE},
stats AS (SELECT item_id, avg(rating) AS avg_rating, count(*) AS n FROM ratings
          WHERE rating IS NOT NULL GROUP BY item_id HAVING count(*) >= 100),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY round(avg_rating, 6) DESC, n DESC, item_id) AS INTEGER) AS rank,
                  item_id, avg_rating, n FROM stats)
SELECT r.rank, r.item_id, t.title, r.avg_rating, r.n FROM ranked r LEFT JOIN titles t USING (item_id)
WHERE r.rank <= 20 ORDER BY r.rank
"""


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return R.user_activity(_ratings(spark, data_dir))


USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


def movie_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean rating per movie and UTC calendar year of rating."""
    return R.item_ratings_by_year(_ratings(spark, data_dir))


MOVIE_RATINGS_BY_YEAR_SQL = """
SELECT item_id, CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS year, count(*) AS n, avg(rating) AS avg_rating
FROM ratings GROUP BY 1, 2
"""


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, rated movies and mean rating per genre of the current catalog line."""
    return R.genre_popularity(_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


GENRE_POPULARITY_SQL = """
WITH latest AS (SELECT item_id, arg_max(genre_flags, line_no) AS flags FROM movies GROUP BY item_id),
names AS (SELECT ['unknown', 'Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime',
                  'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery',
                  'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western'] AS g),
item_genres AS (SELECT l.item_id, names.g[i] AS genre
                FROM latest l, names, range(1, 20) r(i) WHERE l.flags[i] > 0)
SELECT genre, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_movies, avg(rating) AS avg_rating
FROM ratings r JOIN item_genres USING (item_id) GROUP BY genre
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: exact rows and a sketch estimate of distinct raters."""
    return R.approx_distinct_raters(_ratings(spark, data_dir))


def late_ratings_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, rows at least two days late, and the largest delay."""
    return R.late_arrivals_by_load_date(_ratings(spark, data_dir))


LATE_RATINGS_BY_LOAD_DATE_SQL = """
WITH d AS (SELECT load_date, CAST(load_date - CAST(timezone('UTC', rated_at) AS DATE) AS INTEGER) AS delay FROM ratings)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (WHERE delay >= 2) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY load_date
"""


def catalog_near_duplicates(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Movies whose titles differ by a few letters, and how their ratings are split."""
    return near_duplicate_movies(read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings"), max_edits)
