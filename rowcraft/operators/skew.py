"""Splitting hot join keys.

A key holding a large share of the rows (a user with a huge history, a hub
vertex) would put all of its join work in one task.  ``hot_key_parts`` finds
keys with more than ``block_rows`` rows with one combinable count and gives
each ceil(rows / block_rows) parts.  ``salted`` and ``repeated`` then prepare the
two sides of a join on (key, _part): one side puts each row in one part (a hash
of another column), the other repeats each row in every part of its key.  Every
pair of rows that met on the key still meets exactly once, and a hot key's
work is spread over its parts.  ``blocks_for_join`` does so for a table joined
to itself: both sides are cut into blocks and each pair of blocks is a join key
of its own, so no key has more than about ``block_rows`` rows on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest hot-key list that is broadcast; a longer list is joined by shuffle.
MAX_BROADCAST_HOT_KEYS = 1_000_000


def hot_key_parts(
    rows: DataFrame, key: str, block_rows: int, path: str | None = None, distinct: bool = False
) -> DataFrame | None:
    """[key, _parts] for keys with more than ``block_rows`` rows, or None if there are none.

    With ``distinct`` equal rows count once; only the rows of keys that are hot
    with their copies are compared.  With ``path`` the list is written there
    once, for jobs that reuse it many times.
    """
    if distinct:
        with_copies = hot_key_parts(rows.select(key), key, block_rows)
        if with_copies is None:
            return None
        rows = rows.join(with_copies, key, "left_semi").distinct()
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = per_key.where(F.col("_n") > block_rows).select(
        key, F.ceil(F.col("_n") / F.lit(block_rows)).cast("int").alias("_parts")
    )
    if path is not None:
        hot.write.parquet(path)
        hot = rows.sparkSession.read.parquet(path)
    n_hot = hot.count()
    if n_hot == 0:
        return None
    return F.broadcast(hot) if n_hot <= MAX_BROADCAST_HOT_KEYS else hot


def salted(rows: DataFrame, parts: DataFrame | None, key: str, salt_of: Column) -> DataFrame:
    """``rows`` with ``_part``: a hash of ``salt_of`` among its key's parts (0 for ordinary keys)."""
    if parts is None:
        return rows.withColumn("_part", F.lit(0))
    withp = rows.join(parts, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    return withp.withColumn("_part", F.pmod(F.xxhash64(salt_of), F.col("_parts")).cast("int")).drop("_parts")


def repeated(rows: DataFrame, parts: DataFrame | None, key: str) -> DataFrame:
    """``rows`` with ``_part``, each row repeated once per part of its key (once for ordinary keys)."""
    if parts is None:
        return rows.withColumn("_part", F.lit(0))
    withp = rows.join(parts, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    return withp.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")


def blocks_for_join(rows: DataFrame, parts: DataFrame | None, key: str, block_of: Column) -> tuple[DataFrame, DataFrame]:
    """(left, right) copies of ``rows`` for a self-join on (key, _part), cut into blocks on both sides.

    A key with p parts has p blocks (by a hash of ``block_of``) and p * p values
    of ``_part``, one for each pair of a left and a right block.
    """
    if parts is None:
        one = rows.withColumn("_part", F.lit(0))
        return one, one
    cut = rows.join(parts, key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)).cast("long"))
    cut = cut.withColumn("_block", F.pmod(F.xxhash64(block_of), F.col("_parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    crossed = cut.withColumn("_other", other)
    left = crossed.withColumn("_part", F.col("_block") * F.col("_parts") + F.col("_other"))
    right = crossed.withColumn("_part", F.col("_other") * F.col("_parts") + F.col("_block"))
    return left.drop("_parts", "_block", "_other"), right.drop("_parts", "_block", "_other")


def look_up(
    rows: DataFrame, table: DataFrame, key: str, salt_of: Column, block_rows: int, at_most: int, how: str = "left"
) -> DataFrame:
    """``rows`` joined to ``table``, which has each ``key`` once, with hot keys spread over several tasks.

    ``at_most`` bounds the number of rows; if it is no larger than
    ``block_rows``, no key can be hot and the keys are not counted.
    """
    parts = hot_key_parts(rows.select(key), key, block_rows) if at_most > block_rows else None
    if parts is None:
        return rows.join(table, key, how)
    return salted(rows, parts, key, salt_of).join(repeated(table, parts, key), [key, "_part"], how).drop("_part")
