"""Jobs that load the ratings deliveries into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators import loads as L
from rowcraft.operators import refresh as R
from rowcraft.session import work_path
from rowcraft.sources.tables import read_table


def ratings_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ratings into a load-day partitioned table without re-delivered copies."""
    table = f"{work_path(spark, 'ratings_dedup_load')}/ratings"
    L.append_deduplicated(spark, read_table(spark, data_dir, "ratings"), table)
    return spark.read.parquet(table).select("user_id", "item_id", "rating", "rated_at", "load_date")


RATINGS_DEDUP_LOAD_SQL = """
SELECT user_id, item_id, rating, rated_at, min(load_date) AS load_date FROM ratings GROUP BY 1, 2, 3, 4
"""


def latest_ratings_merge(spark: SparkSession, data_dir: str, daily_from: str | None = None) -> DataFrame:
    """Build the table of each user's current rating per movie from the ratings loads.

    Load days before ``daily_from`` (default: the newest) are merged as one
    backfill, together with rows without a load day; every later day is a load
    of its own.
    """
    ratings, day = read_table(spark, data_dir, "ratings"), F.col("load_date")
    root = work_path(spark, "latest_ratings_merge")
    first = F.lit(daily_from or ratings.agg(F.max(day)).first()[0]).cast("date")
    daily = F.coalesce(day >= first, F.lit(False))
    newest = L.merge_latest(spark, ratings.where(~daily), "backfill", None, f"{root}/backfill")
    for (d,) in ratings.where(daily).select(day).distinct().orderBy(day).collect():
        newest = L.merge_latest(spark, ratings.where(day == F.lit(d)), str(d), newest, f"{root}/{d}")
    return spark.read.parquet(f"{newest}/rows")


LATEST_RATINGS_MERGE_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn,
                  count(*) OVER (PARTITION BY user_id, item_id) AS n_rows FROM r)
SELECT user_id, item_id, rating, rated_at, n_rows FROM ranked WHERE rn = 1
"""


def nightly_ratings_refresh(spark: SparkSession, data_dir: str, root: str | None = None, nights: int = 1) -> DataFrame:
    """[load_date, n_rows, n_rejected, n_duplicate, n_inserted, n_updated, n_stale, n_current]: what became of each load.

    Loads not yet applied to the tables at ``root`` are applied now: the last
    ``nights`` of them one by one, as on so many nights, and those before together.
    ``operators.refresh`` describes the tables.
    """
    ratings, root = read_table(spark, data_dir, "ratings"), root or work_path(spark, "nightly_ratings_refresh")
    last = ratings.select("load_date").distinct().orderBy(F.desc("load_date")).limit(nights).collect()
    days = sorted(d for (d,) in last)
    for low, high in zip([None, *days], [*days, None]):
        load = ratings if low is None else ratings.where(F.col("load_date") >= F.lit(low))
        R.apply_loads(spark, root, load if high is None else load.where(F.col("load_date") < F.lit(high)))
    return R.Published(spark, root).read("report", R.SCHEMAS["report"])


NIGHTLY_RATINGS_REFRESH_SQL = """
WITH r AS (SELECT *, rating IS NULL OR isnan(rating) AS bad FROM ratings),
once AS (SELECT *, NOT bad AND row_number() OVER (PARTITION BY user_id, item_id, rating, rated_at ORDER BY load_date) > 1 AS again
         FROM r),
best AS (SELECT user_id, item_id, load_date, max((rated_at, rating)) AS b FROM once WHERE NOT bad AND NOT again GROUP BY ALL),
ranked AS (SELECT *, max(b) OVER (PARTITION BY user_id, item_id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
           FROM best),
applied AS (SELECT load_date, count(*) FILTER (so_far IS NULL) AS n_inserted, count(*) FILTER (b > so_far) AS n_updated
            FROM ranked GROUP BY 1),
counted AS (SELECT load_date, count(*) AS n_rows, count(*) FILTER (bad) AS n_rejected, count(*) FILTER (again) AS n_duplicate
            FROM once GROUP BY 1)
SELECT load_date, n_rows, n_rejected, n_duplicate, coalesce(n_inserted, 0) AS n_inserted, coalesce(n_updated, 0) AS n_updated,
       n_rows - n_rejected - n_duplicate - coalesce(n_inserted, 0) - coalesce(n_updated, 0) AS n_stale,
       CAST(sum(coalesce(n_inserted, 0)) OVER (ORDER BY load_date) AS BIGINT) AS n_current
FROM counted LEFT JOIN applied USING (load_date)
"""
