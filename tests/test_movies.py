import pytest

from rowcraft.plans import movies as M
from tests.oracle import assert_same, rows_of_spark

ORDERED = [
    (M.rating_histogram, M.RATING_HISTOGRAM_SQL),
    (M.popular_movies, M.POPULAR_MOVIES_SQL),
    (M.popular_movies_named, M.POPULAR_MOVIES_NAMED_SQL),
    (M.most_rated_movies, M.MOST_RATED_MOVIES_SQL),
    (M.top_movies_by_mean, M.TOP_MOVIES_BY_MEAN_SQL),
]
UNORDERED = [
    (M.movie_rating_stats, M.MOVIE_RATING_STATS_SQL),
    (M.user_activity_stats, M.USER_ACTIVITY_STATS_SQL),
    (M.movie_ratings_by_year, M.MOVIE_RATINGS_BY_YEAR_SQL),
    (M.genre_popularity, M.GENRE_POPULARITY_SQL),
    (M.late_ratings_by_load_date, M.LATE_RATINGS_BY_LOAD_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql, ordered=True)


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def test_histogram_counts_add_up(spark, odd):
    rows = rows_of_spark(M.rating_histogram(spark, odd))
    total = spark.read.parquet(f"{odd}/ratings.parquet").count()
    assert sum(n for _, n in rows) == total
    assert rows[0][0] is None


def test_approx_distinct_raters_within_five_percent(spark, odd):
    from tests.oracle import rows_of_sql

    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(M.approx_distinct_raters(spark, odd))}
    want = rows_of_sql(odd, "SELECT item_id, count(*), count(DISTINCT user_id) FROM ratings GROUP BY 1")
    assert len(got) == len(want)
    for item, n, d in want:
        assert got[item][0] == n
        assert abs(got[item][1] - d) <= 0.05 * d


def test_genre_with_only_null_ratings_has_null_mean(spark):
    from rowcraft.operators import ratings as R

    ratings = spark.createDataFrame([(1, 7, None), (2, 7, None)], "user_id long, item_id long, rating double")
    movies = spark.createDataFrame([(7, "X", [0, 1] + [0] * 17, 1)], "item_id long, title string, genre_flags array<int>, line_no long")
    assert rows_of_spark(R.genre_popularity(ratings, movies)) == [("Action", 2, 1, None)]


def test_distinct_counts_with_null_ids_and_copies(spark):
    from rowcraft.operators import ratings as R

    rows = [(1, 7, 2.0), (1, 7, 2.0), (2, 7, None), (None, 7, 5.0), (None, None, None), (3, None, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double").selectExpr("*", "timestamp_seconds(0) AS rated_at")
    assert set(rows_of_spark(R.item_rating_stats(ratings))) == {(7, 4, 3, 2, 3.0, 2.0, 5.0), (None, 2, 1, 1, 1.0, 1.0, 1.0)}
    users = R.user_activity(ratings).select("user_id", "n_rows", "n_movies", "avg_rating")
    assert set(rows_of_spark(users)) == {(1, 2, 1, 2.0), (2, 1, 1, None), (3, 1, 0, 1.0), (None, 2, 1, 5.0)}


@pytest.mark.parametrize("job", [M.movie_rating_stats, M.user_activity_stats], ids=lambda j: j.__name__)
def test_pairs_of_ids_are_remembered_without_statistics(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "avg(" in plan
    assert not [line for line in plan.splitlines() if "avg(" in line and "distinct" in line]
