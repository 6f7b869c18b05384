"""Catalog titles that differ by a few letters.

Comparing all titles takes the square of their number.  Instead a title is cut into
one part more than the edits allowed.  Edits can change all parts but one, so a
similar title holds at least one part unchanged, moved by no more places than there
are edits.  Titles meet in a join on such parts, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.functions.catalog import current_titles
from rowcraft.operators.strong_pairs import scored_pairs


def part_bounds(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a part; the last parts take what does not divide evenly."""
    size, longer = F.floor(length / parts), length % parts
    extra = F.greatest(part - (parts - longer), F.lit(0))
    return part * size + extra, size + (part >= parts - longer).cast("int")


def near_texts(texts: DataFrame, max_edits: int = 2) -> DataFrame:
    """[a, b, edits]: pairs of different ``texts`` [text] with at most ``max_edits`` edits between them, a no longer than b."""
    parts, n = max_edits + 1, F.length("text")
    each = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    start, size = part_bounds(F.col("length"), F.col("part"), parts)
    own = texts.select(F.col("text").alias("a"), n.alias("length"), each.alias("part"))
    own = own.select("a", "length", "part", F.substring("a", start.cast("int") + 1, size.cast("int")).alias("held"))
    other = texts.select("text", F.explode(F.sequence(F.greatest(n - max_edits, F.lit(0)), n)).alias("length"))
    other = other.select("text", "length", each.alias("part"))
    places = F.sequence(F.greatest(start - max_edits, F.lit(0)).cast("int"), (start + max_edits).cast("int"))
    other = other.select("text", "length", "part", size.cast("int").alias("_size"), F.explode(places).alias("_at"))
    other = other.where(F.col("_at") + F.col("_size") <= n)
    held = F.substring("text", F.col("_at") + 1, F.col("_size")).alias("held")
    other = other.select(F.col("text").alias("b"), "length", "part", held).distinct()
    apart = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = own.join(other, ["length", "part", "held"]).where(apart).select("a", "b").distinct()
    edits = F.levenshtein("a", "b", max_edits)
    return met.withColumn("edits", edits).where(F.col("edits") >= 0)


def near_duplicate_movies(movies: DataFrame, ratings: DataFrame, max_edits: int = 2) -> DataFrame:
    """[item_a, item_b, title_a, title_b, edits, n_users_a, n_users_b, n_users_both]: movies with nearly equal titles.

    Titles are compared in lower case without surrounding white space.  The counts are
    of different users with a row for either movie and for both.
    """
    titles = current_titles(movies)
    text = F.lower(F.regexp_replace("title", r"(?U)^\s+|\s+$", ""))
    named = titles.select("item_id", "title", text.alias("text"))
    texts = named.select("text").distinct()
    near = near_texts(texts, max_edits).unionByName(texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("edits")))
    side = lambda s: named.select(F.col("text").alias(s), F.struct("item_id", "title").alias(f"_{s}"))
    both = near.join(side("a"), "a").join(side("b"), "b").where((F.col("a") != F.col("b")) | (F.col("_a.item_id") < F.col("_b.item_id")))
    low, high = F.least("_a", "_b"), F.greatest("_a", "_b")
    pairs = both.select(
        low["item_id"].alias("item_a"), high["item_id"].alias("item_b"), low["title"].alias("title_a"), high["title"].alias("title_b"), "edits"
    )
    asked = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item_id")).distinct()
    users = ratings.select("user_id", "item_id").where("user_id is not null").join(asked, "item_id", "left_semi").distinct()
    one, none = F.lit(1).cast("long"), F.lit(0.0)
    terms = users.select("user_id", "item_id", one.alias("n"), none.alias("x"), none.alias("xx"))
    common = scored_pairs(terms, pairs.select("item_a", "item_b")).select("item_a", "item_b", F.col("strength").alias("n_users_both"))
    counts = users.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    for s in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("item_id").alias(f"item_{s}"), F.col("_n").alias(f"n_users_{s}")), f"item_{s}", "left")
    columns = ["n_users_a", "n_users_b", "n_users_both"]
    counted = pairs.join(common, ["item_a", "item_b"], "left").na.fill(0, columns)
    return counted.select("item_a", "item_b", "title_a", "title_b", "edits", *columns)
