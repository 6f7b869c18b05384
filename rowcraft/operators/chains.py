"""Strongest chains in the co-appearance graph: least-cost paths over weighted links.

A link costs less the more often its two vertices appear together.  The search is a
delta-stepping: vertices whose cost has changed wait until it is their turn, and a
round follows the links of all those that cost at most ``delta`` more than the
cheapest of them.  Few vertices are thus followed with a cost that is not yet final,
without going one vertex at a time.
Every round is written to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.graph import HOT_VERTEX_LINKS, materialize, stored_links
from rowcraft.operators.skew import repeated
from rowcraft.session import work_path


def strongest_chains(
    spark: SparkSession, edges: DataFrame, source: int, delta: float = 0.5, hub_links: int = HOT_VERTEX_LINKS
) -> DataFrame:
    """[vertex, cost, via]: the least cost of a directed chain from ``source`` to every vertex that one reaches.

    A link that occurs n times costs 1/n.  ``via`` is the vertex before the last link
    of such a chain, null for the source itself, which costs 0.
    """
    root, rnd = work_path(spark, "chains"), 0
    seed = spark.createDataFrame([(int(source), 0.0, None, True)], "vertex long, cost double, via long, waits boolean")
    state = materialize(seed, f"{root}/round=0")
    with stored_links(spark, edges, f"{root}/links", hub_links) as (links, hubs):
        hub_parts = None if hubs is None else hubs.withColumnRenamed("src", "vertex")
        while (lowest := state.where("waits").agg(F.min("cost")).first()[0]) is not None:
            rnd += 1
            now = F.col("waits") & (F.col("cost") <= lowest + delta)
            followed = repeated(state.where(now).select("vertex", F.col("cost").alias("_so_far")), hub_parts, "vertex")
            reached = links.join(followed.withColumnRenamed("vertex", "src"), ["src", "_part"]).select(
                F.col("dst").alias("vertex"), (F.col("_so_far") + F.lit(1.0) / F.col("n")).alias("cost"), F.col("src").alias("via"), F.lit(True).alias("waits")
            )
            # Of equal costs the one whose links were followed already stays, so no vertex waits in vain.
            known = state.withColumn("waits", F.col("waits") & ~now)
            best = F.min(F.struct("cost", "waits", "via")).alias("_b")
            state = materialize(
                known.unionByName(reached).groupBy("vertex").agg(best).select("vertex", "_b.cost", "_b.via", "_b.waits"), f"{root}/round={rnd}"
            )
    return state.select("vertex", "cost", "via")
