import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rowcraft.operators import records as O
from rowcraft.operators import weather as W
from rowcraft.plans import records as P
from rowcraft.plans import weather as WP
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (P.teenagers_sql, P.TEENAGERS_SQL, False),
    (P.friends_by_age, P.FRIENDS_BY_AGE_SQL, True),
    (P.friends_by_name, P.FRIENDS_BY_NAME_SQL, True),
    (P.customer_spend, P.CUSTOMER_SPEND_SQL, True),
    (P.customer_item_spend, P.CUSTOMER_ITEM_SPEND_SQL, False),
    (P.item_revenue, P.ITEM_REVENUE_SQL, True),
    (P.hotel_traveler_mix, P.HOTEL_TRAVELER_MIX_SQL, False),
    (P.hotel_score_by_traveler_type, P.HOTEL_SCORE_BY_TRAVELER_TYPE_SQL, False),
    (P.hotel_traveler_pair_counts, P.HOTEL_TRAVELER_PAIR_COUNTS_SQL, False),
    (P.hotel_review_correlations, P.HOTEL_REVIEW_CORRELATIONS_SQL, False),
    (WP.max_temperature_by_station, WP.MAX_TEMPERATURE_BY_STATION_SQL, True),
    (WP.max_precipitation_by_station, WP.MAX_PRECIPITATION_BY_STATION_SQL, True),
    (WP.station_temperature_extremes, WP.STATION_TEMPERATURE_EXTREMES_SQL, False),
    (WP.station_monthly_max, WP.STATION_MONTHLY_MAX_SQL, False),
    (WP.station_daily_range, WP.STATION_DAILY_RANGE_SQL, False),
    (WP.readings_quality_split, WP.READINGS_QUALITY_SPLIT_SQL, False),
    (WP.station_weekly_precipitation, WP.STATION_WEEKLY_PRECIPITATION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf001, odd, job, sql, ordered):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql, ordered=ordered)


def test_truncated_mean(spark):
    df = spark.createDataFrame([Row(age=30, num_friends=1), Row(age=30, num_friends=2), Row(age=None, num_friends=5)])
    assert rows_of_spark(O.truncated_mean_by(df, "age", "num_friends")) == [(30, 1)]


def test_exact_decimal_spend(spark):
    df = spark.createDataFrame([(1, 7, "0.10"), (1, 8, "0.20"), (2, 7, None)], "customer_id long, item_id long, a string")
    df = df.selectExpr("customer_id", "item_id", "CAST(a AS DECIMAL(12,2)) AS amount")
    got = rows_of_spark(O.spend_by_customer(df))
    assert [(c, str(t) if t is not None else None) for c, t in got] == [(1, "0.3"), (2, None)]


def test_max_temperature_line(spark):
    df = spark.createDataFrame(
        [("S1", "d1", "TMAX", -75), ("S1", "d2", "TMAX", 323), ("S1", "d3", "TMIN", 400), ("S2", "d1", "PRCP", 5)],
        "station_id string, obs_date string, entry_type string, value int",
    )
    got = rows_of_spark(W.max_temperature_by_station(df))
    assert got == [("S1", 90.14, "S1 max temperature: 90.14 F")]


def test_quantiles_within_rank_error(spark, odd):
    got = rows_of_spark(WP.station_temperature_quantiles(spark, odd))
    values = {}
    for s, v in rows_of_sql(odd, "SELECT station_id, value FROM readings WHERE entry_type = 'TMAX'"):
        values.setdefault(s, []).append(v)
    assert len(got) == len(values)
    for s, n, p50, p90 in got:
        vs = sorted(values[s])
        assert n == len(vs)
        for q, p in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for v in vs if v < p)
            hi = sum(1 for v in vs if v <= p)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_quality_counts_add_up(spark, odd):
    got = rows_of_spark(WP.readings_quality_split(spark, odd))
    per_station = dict(rows_of_sql(odd, "SELECT station_id, count(*) FROM readings GROUP BY 1"))
    assert {s: a + b + c for s, a, b, c in got} == per_station


def test_quality_split_keeps_every_row(spark, odd):
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    readings = readings.unionByName(readings.limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(25)))).drop("_n"))
    clean, quarantined = W.quality_split(readings, run=10)
    again = clean.unionByName(quarantined.drop("reason"))
    assert again.exceptAll(readings).isEmpty() and readings.exceptAll(again).isEmpty()
    assert clean.count() == clean.distinct().count()


def test_correlations_of_constant_or_missing_measures_are_null(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, float("nan")), (4.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "b double, a double, c double")
    got = sorted(rows_of_spark(O.pair_correlations(df, ["b", "a", "c"])))
    assert got == [("a", "b", 3, None, None), ("a", "c", 1, None, None), ("b", "c", 1, None, None)]
    assert [r[2] for r in rows_of_spark(O.pair_correlations(df.limit(0), ["b", "a", "c"]))] == [0, 0, 0]
