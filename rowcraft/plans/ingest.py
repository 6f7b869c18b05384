"""Jobs that parse delimited text exports: rating records and movie catalogs.

They read local paths or object-store URIs alike (whatever the Hadoop file
system of the cluster resolves) and never set a master: the launcher decides
where they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.operators.similarity import similar_items
from rowcraft.session import work_path
from rowcraft.sources.text import scan_delimited, scan_item_catalog

# Positional fields of a rating record: user, movie, rating (a timestamp may follow).
RATING_FIELDS = {"user_id": (0, "bigint"), "item_id": (1, "bigint"), "rating": (2, "double")}


def ratings_from_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """[user_id, item_id, rating] from headerless lines; a short record or bad number fails the job."""
    return scan_delimited(spark, path, sep, RATING_FIELDS)


def catalog_from_text(spark: SparkSession, path: str, sep: str = "|", with_genres: bool = True) -> DataFrame:
    """[item_id, title, genres] from catalog lines with possibly damaged UTF-8."""
    return scan_item_catalog(spark, path, sep, with_genres)


def similar_movies_from_text(
    spark: SparkSession,
    ratings_uri: str,
    catalog_uri: str,
    anchor: int,
    k: int = 50,
    score_above: float = 0.97,
    strength_above: int = 1000,
    sep: str = "::",
) -> DataFrame:
    """Anchor similarity over '::'-separated rating and catalog text files: the cluster preset
    keeps the top 50 with stricter support (more than 1000 co-rating rows)."""
    # The text is parsed once, as the ratings are read several times.
    parsed = f"{work_path(spark, 'similar_movies_from_text')}/ratings"
    ratings_from_text(spark, ratings_uri, sep).write.parquet(parsed)
    ratings = spark.read.parquet(parsed)
    titles = scan_item_catalog(spark, catalog_uri, sep, with_genres=False)
    return similar_items(ratings, titles, anchor, k, score_above, strength_above)
