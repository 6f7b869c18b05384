"""Ordering helpers: global top-k with rank numbers, and exact top-k per group.

``top_k`` sorts with ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so no full sort or shuffle of the input happens.

``top_k_per_group`` must stay exact when one group holds a large share of the
rows.  It ranks in two rounds: first within (group, salt) where the salt is a
hash of the row's tie-break key, keeping k rows per salt; then within the group
over at most ``k * salts`` survivors.  A row in a group's overall top k is in
its salt's top k, so the result equals a single ranking over the whole group,
while no task ever sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be a total order), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_of: Column,
    salts: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group; ``order`` must be a total order per group."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked.drop("_salt", "_r")


def number_rows(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Dense 1-based numbers of all rows under ``order`` (a total order), without one-task windows.

    The rows are range-sorted across partitions and checkpointed, so the
    partition layout is fixed.  Each partition's row count gives its offset;
    the offsets table has one row per partition, a bound that does not grow
    with the data, so it is broadcast.  A row's number is its partition offset
    plus its position inside the partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    inner = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(col, F.col("_off") + inner + 1)
    return numbered.drop("_pid", "_mid", "_off")
