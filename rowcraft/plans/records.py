"""Jobs over the people, purchases and hotel_reviews tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.operators import baskets
from rowcraft.operators import records as O
from rowcraft.session import work_path
from rowcraft.sources.csv import scan_csv_header, sink_csv_single
from rowcraft.sources.tables import read_table


def teenagers_sql(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged lo to hi inclusive, selected by SQL over a view named people."""
    return O.people_in_age_range(spark, read_table(spark, data_dir, "people"), lo, hi)


TEENAGERS_SQL = """
SELECT id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19
"""


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean friend count per age, in age order."""
    return O.truncated_mean_by(read_table(spark, data_dir, "people"), "age", "num_friends")


FRIENDS_BY_AGE_SQL = """
SELECT age, sum(num_friends) // count(*) AS avg_friends FROM people
WHERE age IS NOT NULL AND num_friends IS NOT NULL GROUP BY age ORDER BY age
"""


def friends_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean friend count per exact first name, in code-point order."""
    return O.truncated_mean_by(read_table(spark, data_dir, "people"), "name", "num_friends")


FRIENDS_BY_NAME_SQL = """
SELECT name, sum(num_friends) // count(*) AS avg_friends FROM people
WHERE name IS NOT NULL AND num_friends IS NOT NULL GROUP BY name ORDER BY name
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal spend per customer, largest first."""
    return O.spend_by_customer(read_table(spark, data_dir, "purchases"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS total FROM purchases
GROUP BY customer_id ORDER BY total DESC NULLS LAST, customer_id
"""


def customer_item_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and order lines per customer and product."""
    return O.spend_by_customer_item(read_table(spark, data_dir, "purchases"))


CUSTOMER_ITEM_SPEND_SQL = """
SELECT customer_id, item_id, count(*) AS n_lines, CAST(sum(amount) AS DECIMAL(22, 2)) AS total
FROM purchases GROUP BY customer_id, item_id
"""


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order lines and distinct buyers per product, highest revenue first."""
    return O.revenue_by_item(read_table(spark, data_dir, "purchases"))


ITEM_REVENUE_SQL = """
SELECT item_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS revenue, count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY item_id ORDER BY revenue DESC NULLS LAST, item_id
"""


def hotel_traveler_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per hotel split into the five traveler types plus unknown."""
    return O.traveler_mix_by_hotel(read_table(spark, data_dir, "hotel_reviews"))


HOTEL_TRAVELER_MIX_SQL = """
WITH r AS (SELECT regexp_replace(hotel_name, '^\\s+|\\s+$', '', 'g') AS hotel,
                  lower(regexp_replace(traveler_type, '^\\s+|\\s+$', '', 'g')) AS t FROM hotel_reviews)
SELECT hotel,
       count(*) FILTER (WHERE t = 'couples') AS n_couples,
       count(*) FILTER (WHERE t = 'families') AS n_families,
       count(*) FILTER (WHERE t = 'friends') AS n_friends,
       count(*) FILTER (WHERE t = 'business') AS n_business,
       count(*) FILTER (WHERE t = 'solo') AS n_solo,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN ('couples', 'families', 'friends', 'business', 'solo')) AS n_unknown,
       count(*) AS n_total
FROM r GROUP BY hotel
"""


def hotel_score_by_traveler_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and mean score per hotel and traveler type, exactly as stored."""
    return O.score_by_hotel_and_type(read_table(spark, data_dir, "hotel_reviews"))


HOTEL_SCORE_BY_TRAVELER_TYPE_SQL = """
WITH once AS (SELECT DISTINCT review_id, hotel_name, traveler_type, score FROM hotel_reviews)
SELECT hotel_name, traveler_type, count(*) AS n_reviews, avg(score) AS avg_score
FROM once GROUP BY hotel_name, traveler_type
"""


def hotel_traveler_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per (hotel, traveler type) saved as a one-file CSV report and read back.

    The report uses header names with spaces ('Hotel name', 'Traveler type');
    reading it back returns every column as a string.
    """
    reviews = read_table(spark, data_dir, "hotel_reviews").selectExpr(
        "hotel_name AS `Hotel name`", "traveler_type AS `Traveler type`"
    )
    counts = O.count_by_pair(reviews, "Hotel name", "Traveler type")
    out = work_path(spark, "hotel_traveler_pair_counts")
    sink_csv_single(counts, out)
    return scan_csv_header(spark, out, sep=",")


HOTEL_TRAVELER_PAIR_COUNTS_SQL = """
SELECT hotel_name AS "Hotel name", traveler_type AS "Traveler type", CAST(count(*) AS VARCHAR) AS "count"
FROM hotel_reviews GROUP BY 1, 2
"""


def hotel_review_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each two numeric measures of hotel reviews move together, by value and by rank."""
    return O.review_correlations(read_table(spark, data_dir, "hotel_reviews"))


HOTEL_REVIEW_CORRELATIONS_SQL = """
WITH once AS (SELECT DISTINCT review_id, helpful_votes::DOUBLE AS helpful_votes,
                     TRY_CAST(replace(hotel_stars, ',', '.') AS DOUBLE) AS hotel_stars, member_years::DOUBLE AS member_years,
                     nr_hotel_reviews::DOUBLE AS nr_hotel_reviews, nr_reviews::DOUBLE AS nr_reviews,
                     nr_rooms::DOUBLE AS nr_rooms, score::DOUBLE AS score FROM hotel_reviews),
long AS (UNPIVOT once ON helpful_votes, hotel_stars, member_years, nr_hotel_reviews, nr_reviews, nr_rooms, score
         INTO NAME measure VALUE v),
paired AS (SELECT a.measure AS measure_a, b.measure AS measure_b, a.v AS x, b.v AS y
         FROM long a JOIN long b ON a.review_id = b.review_id AND a.measure < b.measure),
ranked AS (SELECT *, rank() OVER (PARTITION BY measure_a, measure_b ORDER BY x)
                     + (count(*) OVER (PARTITION BY measure_a, measure_b, x) - 1) / 2 AS rx,
                  rank() OVER (PARTITION BY measure_a, measure_b ORDER BY y)
                     + (count(*) OVER (PARTITION BY measure_a, measure_b, y) - 1) / 2 AS ry FROM paired)
SELECT measure_a, measure_b, count(*) AS n, corr(x, y) AS pearson, corr(rx, ry) AS spearman FROM ranked GROUP BY 1, 2
"""


def hotel_score_report(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Review counts and mean scores by hotel, traveler type and season with all subtotals, saved as one CSV file in ``report``."""
    report = report or f"{work_path(spark, 'hotel_score_report')}/report"
    sink_csv_single(O.score_report(read_table(spark, data_dir, "hotel_reviews")), report)
    kinds = "hotel string, traveler_type string, period_of_stay string, n_reviews long, avg_score double"
    return spark.read.schema(kinds).option("header", True).csv(report)


HOTEL_SCORE_REPORT_SQL = """
WITH once AS (SELECT DISTINCT ON (review_id) trim(hotel_name) AS hotel, lower(trim(traveler_type)) AS t, period_of_stay, score
              FROM hotel_reviews),
typed AS (SELECT hotel, CASE WHEN t IN ('couples', 'families', 'friends', 'business', 'solo')
                             THEN upper(t[1]) || t[2:] ELSE 'Unknown' END AS traveler_type, period_of_stay, score FROM once)
SELECT hotel, traveler_type, period_of_stay, count(*) AS n_reviews, avg(score) AS avg_score
FROM typed GROUP BY CUBE (hotel, traveler_type, period_of_stay)
"""


def product_association_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.1, min_confidence: float = 0.5
) -> DataFrame:
    """Which products customers buy along with others, as rules of products bought and one more."""
    return baskets.association_rules(read_table(spark, data_dir, "purchases"), min_support, min_confidence)
