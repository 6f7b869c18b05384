"""Connected components by randomised contraction.

Each round orders the vertices by a new random hash, lets every vertex choose
the least vertex among itself and its neighbours, and merges it into that one.
The links between merged vertices form a smaller graph for the next round.  A
constant share of the vertices goes each round whatever the graph looks like
(long chains included), so rounds grow with the logarithm of the vertex count
and all rounds together cost a small multiple of the first.  Every round is
written to the session's checkpoint folder, so a lost executor costs no
finished round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.skew import look_up
from rowcraft.session import work_path

# Keys with more rows than this are spread over several join keys.
HOT_ROWS = 100_000


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _chosen(links: DataFrame, rnd: int) -> DataFrame:
    """[vertex, rep]: each vertex's least closed neighbour in this round's random order."""
    order = lambda c: F.struct(F.xxhash64(c, F.lit(rnd)).alias("h"), F.col(c).alias("v"))
    both = links.select(F.col("src").alias("vertex"), order("dst").alias("_o")).unionByName(
        links.select(F.col("dst").alias("vertex"), order("src").alias("_o"))
    )
    least = both.groupBy("vertex").agg(F.min("_o").alias("_o"))
    return least.select("vertex", F.least("_o", order("vertex")).getField("v").alias("rep"))


def component_labels(spark: SparkSession, links: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """[vertex, component]: the smallest vertex id reachable over undirected ``links`` [src, dst].

    One row for each vertex that has a link to another vertex; self-links and
    repeated links change nothing, and links with a null end are ignored.
    """
    root = work_path(spark, "components")
    ends = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    proper = links.where(F.col("src") != F.col("dst")).select(*ends).distinct()
    rounds: list[tuple[DataFrame, int]] = []
    rest = _stored(proper, f"{root}/links=0")
    while n_links := rest.count():
        rnd = len(rounds)
        reps = _stored(_chosen(rest, rnd), f"{root}/reps={rnd}")
        moved = rest
        for end in ("src", "dst"):
            table = reps.select(F.col("vertex").alias(end), F.col("rep").alias("_rep"))
            other = "dst" if end == "src" else "src"
            moved = look_up(moved, table, end, F.col(other), hot_rows, n_links, "inner")
            moved = moved.select(F.col("_rep").alias(end), other)
        moved = moved.where(F.col("src") != F.col("dst")).select(*ends).distinct()
        rounds.append((reps, n_links))
        rest = _stored(moved, f"{root}/links={rnd + 1}")
    if not rounds:
        return rest.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    # Follow the merges back: the last round's representatives are final.
    final, n_links = rounds[-1]
    for reps, n_links in reversed(rounds[:-1]):
        table = final.select(F.col("vertex").alias("rep"), F.col("rep").alias("_final"))
        found = look_up(reps, table, "rep", F.col("vertex"), hot_rows, 2 * n_links, "left")
        final = found.select("vertex", F.coalesce("_final", "rep").alias("rep"))
    final = _stored(final, f"{root}/merged")
    least = final.groupBy("rep").agg(F.min("vertex").alias("component"))
    return look_up(final, least, "rep", F.col("vertex"), hot_rows, 2 * n_links, "inner").select("vertex", "component")
