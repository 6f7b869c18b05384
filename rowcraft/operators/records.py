"""Keyed statistics over people, purchase and hotel-review records."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def people_in_age_range(spark: SparkSession, people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """[id, name, age, num_friends] of people aged lo..hi, selected by SQL over a view named people.

    The bounds are bound parameters, never spliced into the statement text.
    """
    people.select("id", "name", "age", "num_friends").createOrReplaceTempView("people")
    return spark.sql(
        "SELECT id, name, age, num_friends FROM people WHERE age BETWEEN :lo AND :hi",
        args={"lo": lo, "hi": hi},
    )


def truncated_mean_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """[key, avg_<value>]: integer mean (sum div count, truncated) per key, in key order.

    Rows with a null key or value are ignored.  The sum and count are partial
    aggregates, so a hot key never collects its rows in one task.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    agg = kept.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("_s"), F.count(F.lit(1)).alias("_c"))
    return agg.select(key, F.expr("_s div _c").alias("avg_friends")).orderBy(key)


def spend_by_customer(purchases: DataFrame) -> DataFrame:
    """[customer_id, total]: exact decimal spend per customer, largest first, nulls last."""
    totals = purchases.groupBy("customer_id").agg(F.sum("amount").alias("total"))
    return totals.orderBy(F.col("total").desc_nulls_last(), F.asc("customer_id"))


def spend_by_customer_item(purchases: DataFrame) -> DataFrame:
    """[customer_id, item_id, n_lines, total] per customer and product."""
    return purchases.groupBy("customer_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("total")
    )


def revenue_by_item(purchases: DataFrame) -> DataFrame:
    """[item_id, revenue, n_lines, n_customers], highest revenue first, nulls last."""
    agg = purchases.groupBy("item_id").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("customer_id").alias("n_customers"),
    )
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.asc("item_id"))


# The five traveler types reported as columns, in report order.
TRAVELER_TYPES = ["Couples", "Families", "Friends", "Business", "Solo"]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def traveler_mix_by_hotel(reviews: DataFrame) -> DataFrame:
    """One row per trimmed hotel name with review counts per traveler type, unknown and total."""
    t = F.lower(_strip(F.col("traveler_type")))
    known = [F.count_if(t == name.lower()).alias(f"n_{name.lower()}") for name in TRAVELER_TYPES]
    unknown = F.count_if(t.isNull() | ~t.isin([n.lower() for n in TRAVELER_TYPES])).alias("n_unknown")
    return reviews.groupBy(_strip(F.col("hotel_name")).alias("hotel")).agg(
        *known, unknown, F.count(F.lit(1)).alias("n_total")
    )


def score_by_hotel_and_type(reviews: DataFrame) -> DataFrame:
    """[hotel_name, traveler_type, n_reviews, avg_score]; each review id counts once.

    Copies of a review are identical, so the first aggregate collapses them
    (combinable, also for a much-copied review) and the second one averages.
    """
    reviews_once = reviews.groupBy("review_id", "hotel_name", "traveler_type").agg(F.max("score").alias("score"))
    return reviews_once.groupBy("hotel_name", "traveler_type").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score")
    )


def count_by_pair(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """[col_a, col_b, count]: rows per observed pair of values."""
    return df.groupBy(col_a, col_b).agg(F.count(F.lit(1)).alias("count"))


def pair_correlations(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """[measure_a, measure_b, n, pearson, spearman] of each pair of numeric columns, named in alphabetical order.

    A row counts for a pair if both values are numbers.  Equal values share their
    mean rank.  Both coefficients are NULL if a measure has fewer than two
    different values.  Rows are first counted per pair of values, so ranking and
    all later steps grow with the different values, not with the rows.
    """
    pairs = list(combinations(sorted(measures), 2))
    key = ["measure_a", "measure_b"]
    sides = [F.struct(F.lit(a).alias(key[0]), F.lit(b).alias(key[1]), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    numbers = rows.select(*[F.nanvl(F.col(m).cast("double"), F.lit(None)).alias(m) for m in measures])
    both = numbers.select(F.inline(F.array(*sides))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counted = both.groupBy(*key, "a", "b").agg(F.count(F.lit(1)).alias("w"))
    for side in ("a", "b"):
        below = Window.partitionBy(*key).orderBy(side).rowsBetween(Window.unboundedPreceding, -1)
        ranks = counted.groupBy(*key, side).agg(F.sum("w").alias("_n"))
        rank = F.coalesce(F.sum("_n").over(below), F.lit(0)) + (F.col("_n") + 1) / 2
        counted = counted.join(ranks.select(*key, side, rank.alias(f"rank_{side}")), [*key, side])
    w = F.col("w")
    columns = ["a", "b", "rank_a", "rank_b"]
    means = counted.groupBy(*key).agg(F.sum(w).alias("n"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"mean_{c}") for c in columns])
    off = {c: F.col(c) - F.col(f"mean_{c}") for c in columns}

    def coefficient(a: str, b: str) -> Column:
        spread = F.sqrt(F.sum(w * off[a] * off[a])) * F.sqrt(F.sum(w * off[b] * off[b]))
        differ = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
        return F.when(differ, F.sum(w * off[a] * off[b]) / spread)

    found = counted.join(means, key).groupBy(*key).agg(
        F.max("n").alias("n"), coefficient("a", "b").alias("pearson"), coefficient("rank_a", "rank_b").alias("spearman")
    )
    named = rows.sparkSession.createDataFrame(pairs, "measure_a string, measure_b string")
    return named.join(found, key, "left").select(*key, F.coalesce("n", F.lit(0)).alias("n"), "pearson", "spearman")


# The numeric columns of a hotel review; the stars are text with a decimal comma.
REVIEW_MEASURES = ["helpful_votes", "hotel_stars", "member_years", "nr_hotel_reviews", "nr_reviews", "nr_rooms", "score"]


def review_correlations(reviews: DataFrame) -> DataFrame:
    """``pair_correlations`` of all review measures, each review id once."""
    stars = F.regexp_replace("hotel_stars", ",", ".").try_cast("double").alias("hotel_stars")
    values = reviews.select("review_id", *[stars if m == "hotel_stars" else m for m in REVIEW_MEASURES])
    return pair_correlations(values.groupBy("review_id").agg(*[F.max(m).alias(m) for m in REVIEW_MEASURES]), REVIEW_MEASURES)


def score_report(reviews: DataFrame) -> DataFrame:
    """[hotel, traveler_type, period_of_stay, n_reviews, avg_score] with every subtotal; a null stands for all values together.

    Copies of a review count once.  Types other than the five known ones, null
    included, are 'Unknown'.
    """
    kind = F.lower(_strip(F.col("traveler_type")))
    known = F.create_map(*[F.lit(x) for name in TRAVELER_TYPES for x in (name.lower(), name)])
    once = reviews.dropDuplicates(["review_id"]).select(
        _strip(F.col("hotel_name")).alias("hotel"),
        F.coalesce(F.try_element_at(known, F.coalesce(kind, F.lit(""))), F.lit("Unknown")).alias("traveler_type"),
        "period_of_stay",
        "score",
    )
    return once.cube("hotel", "traveler_type", "period_of_stay").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score")
    )
