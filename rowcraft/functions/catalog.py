"""The movie catalog: the current line of each id, its title and genres.

An id may appear on several catalog lines; the line with the highest line number
is current.  ``max_by`` is an ordinary combinable aggregate, so a much-repeated
id is merged map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 19 genre names in the order of the catalog's genre flags.
GENRE_NAMES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci-Fi", "Thriller", "War", "Western",
]


def flagged_positions(flags) -> F.Column:
    """Zero-based positions of the flags above 0, ascending."""
    idx = F.filter(
        F.transform(flags, lambda f, i: F.when(f > 0, i)),
        lambda i: i.isNotNull(),
    )
    return idx.cast("array<int>")


def current_titles(movies: DataFrame) -> DataFrame:
    """[item_id, title]: the title on each id's highest line number, as stored."""
    return movies.groupBy("item_id").agg(F.max_by("title", "line_no").alias("title"))


def current_genres(movies: DataFrame) -> DataFrame:
    """[item_id, genres]: flagged genre positions of each id's highest line."""
    latest = movies.groupBy("item_id").agg(F.max_by("genre_flags", "line_no").alias("flags"))
    return latest.select("item_id", flagged_positions(F.col("flags")).alias("genres"))


def with_titles(df: DataFrame, titles: DataFrame, key: str = "item_id", name: str = "title") -> DataFrame:
    """Left join of titles onto ``df``; ids missing from the catalog get a NULL title.

    The catalog is a dimension that does not grow with the facts; adaptive
    execution turns this into a broadcast join once it has measured its size.
    """
    t = titles.select(F.col("item_id").alias(key), F.col("title").alias(name))
    return df.join(t, on=key, how="left")
