import os
import tempfile

import pytest

from rowcraft.plans import movies, text, weather
from rowcraft.streaming import jobs as S
from rowcraft.streaming.keyed import read_keyed, run_available, stream_parquet
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (S.rating_histogram_stream, movies.RATING_HISTOGRAM_SQL),
    (S.customer_spend_stream, """SELECT customer_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total, count(*) AS n_lines
                                  FROM purchases GROUP BY 1"""),
    (S.station_max_stream, "SELECT station_id, max_temp_f FROM (" + weather.MAX_TEMPERATURE_BY_STATION_SQL + ")"),
    (S.word_count_stream, text.WORD_COUNTS_NORMALIZED_SQL),
    (S.movie_daily_counts_stream, """SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n,
                                      count(rating) AS n_rated FROM ratings GROUP BY 1, 2"""),
    (S.most_rated_movies_stream, movies.MOST_RATED_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_state_matches_batch(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


SOURCES = ["ratings", "purchases", "readings", "book_lines", "ratings", "ratings"]


def test_caller_can_stop_a_running_stream(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-running-")
    counts = S.rating_histogram_counts(stream_parquet(spark, f"{odd}/ratings.parquet"))
    query = run_available(counts, f"{root}/table", ["rating"], f"{root}/checkpoint", processing_time="1 second")
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    got = rows_of_spark(read_keyed(spark, f"{root}/table", "rating double, n long"))
    assert sorted(got, key=str) == sorted(rows_of_sql(odd, "SELECT rating, count(*) FROM ratings GROUP BY 1"), key=str)
