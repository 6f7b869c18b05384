import tempfile

from pyspark.sql import functions as F

from rowcraft.operators import loads as L
from rowcraft.plans import loads as P
from tests.oracle import assert_same


def test_dedup_load_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(P.ratings_dedup_load(spark, d), d, P.RATINGS_DEDUP_LOAD_SQL)


def test_merge_matches_sql(spark, odd):
    assert_same(P.latest_ratings_merge(spark, odd), odd, P.LATEST_RATINGS_MERGE_SQL)


def test_dedup_incremental_equals_single(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    table = tempfile.mkdtemp(prefix="dedup-") + "/t"
    cut = "2020-01-01"
    L.append_deduplicated(spark, ratings.where(F.col("load_date") < cut), table)
    L.append_deduplicated(spark, ratings.where(F.col("load_date") >= cut), table)
    got = spark.read.parquet(table).select("user_id", "item_id", "rating", "rated_at", "load_date")
    assert_same(got, odd, P.RATINGS_DEDUP_LOAD_SQL)


def test_merge_is_idempotent_and_batching_free(spark, odd):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    root = tempfile.mkdtemp(prefix="merge-")
    # Every load day arrives in two loads, and the first load is delivered again.
    halves = [ratings.where(F.pmod(F.xxhash64("user_id"), F.lit(2)) == h) for h in (0, 1)]
    a = L.merge_latest(spark, halves[0], "first", None, f"{root}/a")
    b = L.merge_latest(spark, halves[1], "second", a, f"{root}/b")
    assert L.merge_latest(spark, halves[0], "first", b, f"{root}/c") == b
    assert_same(spark.read.parquet(f"{b}/rows"), odd, P.LATEST_RATINGS_MERGE_SQL)


def test_daily_merges_equal_one_backfill(spark, odd):
    days = spark.read.parquet(f"{odd}/ratings.parquet").select("load_date").distinct().orderBy(F.desc("load_date"))
    third_last = str(days.limit(3).collect()[-1][0])
    assert_same(P.latest_ratings_merge(spark, odd, daily_from=third_last), odd, P.LATEST_RATINGS_MERGE_SQL)


def test_late_row_never_replaces_newer(spark):
    rows = [(1, 1, 4.0, "2020-01-05 00:00:00", "2020-01-05"), (1, 1, 2.0, "2020-01-01 00:00:00", "2020-03-01"),
            (1, 1, 5.0, "2020-01-05 00:00:00", "2020-01-06")]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, t string, d string").selectExpr(
        "user_id", "item_id", "rating", "CAST(t AS TIMESTAMP) AS rated_at", "CAST(d AS DATE) AS load_date"
    )
    root = tempfile.mkdtemp(prefix="merge-")
    L.merge_latest(spark, df.where("load_date < '2020-02-01'"), "january", None, f"{root}/a")
    L.merge_latest(spark, df.where("load_date >= '2020-02-01'"), "march", f"{root}/a", f"{root}/b")
    (row,) = spark.read.parquet(f"{root}/b/rows").collect()
    assert (row.rating, row.n_rows) == (5.0, 3)
