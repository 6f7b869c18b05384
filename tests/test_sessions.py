"""Rating sessions under late, repeated and joining ratings."""

import random
from datetime import datetime, timedelta, timezone
from rowcraft.streaming import sessions as S
from rowcraft.streaming.jobs import RATING_SESSIONS_STREAM_SQL, rating_sessions_stream
from tests.oracle import assert_same

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def scanned(rows):
    """The sessions of ``rows``, by one pass over each user's ratings in order of time."""
    out = []
    for user in {r[0] for r in rows}:
        run = []
        for row in sorted({r for r in rows if r[0] == user}, key=lambda r: r[3]) + [None]:
            if run and (row is None or row[3] - run[-1][3] >= timedelta(minutes=30)):
                out.append((user, run[0][3], run[-1][3], len(run), len({r[1] for r in run})))
                run = []
            run.append(row)
    return sorted(out)


def test_runs_of_one_new_rating_need_no_counting(spark):
    at = lambda minutes: START + timedelta(minutes=minutes)
    new = spark.createDataFrame([(1, 7, 4.0, at(0)), (1, 7, 4.0, at(60)), (1, 8, 4.0, at(70)), (2, 7, 4.0, at(25))], S.RATINGS)
    old = spark.createDataFrame([(2, at(0), at(0), 1, 1), (3, at(0), at(0), 1, 1)], S.SESSIONS)
    for hot_user in (S.HOT_USER_RATINGS, 1):
        runs = S.touched_runs(new, old, hot_user).selectExpr("user_id", "lasted div 60000000", "size(replaced)", "n_ratings").collect()
        assert sorted(map(tuple, runs), key=str) == [(1, 0, 0, 1), (1, 10, 0, None), (2, 25, 1, None)]


def test_stream_matches_sql(spark, sf001):
    assert_same(rating_sessions_stream(spark, sf001), sf001, RATING_SESSIONS_STREAM_SQL)
