"""Graph operators over an edge table [src, dst] of directed edge occurrences.

Searches are driver-controlled loops of DataFrame steps, one small action per
level.  The distinct links are stored once, bucketed by source vertex, so a
level's join shuffles only its frontier.  Each level's result is written to the session's checkpoint folder and
read back, which cuts the lineage (plans stay flat however deep the search)
and keeps finished levels safe if executors are lost.  The frontier is joined
to the edge table; adaptive execution broadcasts the frontier while it is small
and falls back to a shuffle join when it is not, so the edge table is never
shipped to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.components import component_labels
from rowcraft.operators.skew import blocks_for_join, hot_key_parts, look_up, repeated, salted
from rowcraft.session import work_path

# Vertices with more links than this have their links split over several join keys.
HOT_VERTEX_LINKS = 100_000


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as parquet and return a scan of it (a lineage cut)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_links(edges: DataFrame) -> DataFrame:
    """[src, dst, n] with each directed link once and its number of occurrences."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


@contextmanager
def stored_links(
    spark: SparkSession, edges: DataFrame, path: str, block_rows: int = HOT_VERTEX_LINKS
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """The distinct links, written once as a table bucketed by (``src``, ``_part``), and the hub list (None without hubs).

    Every search level joins its frontier to the links on ``src``; with the
    links bucketed, a shuffle join moves only the frontier, never the edge
    table again.  Rows are shuffled to their buckets first, so each bucket is one
    file.  A hub with more than ``block_rows`` links has them spread over several
    parts (by target), so no single task holds all of a hub's links.  The table's
    catalog name lasts as long as the block; its files stay.
    """
    parts = hot_key_parts(edges.select("src", "dst"), "src", block_rows, f"{path}_hubs", distinct=True)
    name = f"rowcraft_links_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = salted(distinct_links(edges), parts, "src", F.col("dst")).repartition(buckets, "src", "_part")
    try:
        links.write.bucketBy(buckets, "src", "_part").sortBy("src").option("path", path).saveAsTable(name)
        yield spark.table(name), parts
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _expand(frontier: DataFrame, links: DataFrame, visited: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Vertices one link beyond the frontier [source, vertex] that are not yet visited.

    A hub in the frontier is repeated once per part of its links.
    """
    hub_parts = None if hubs is None else hubs.withColumnRenamed("src", "vertex")
    fr = repeated(frontier, hub_parts, "vertex").withColumnRenamed("_part", "_fp")
    step = fr.join(links, (F.col("vertex") == F.col("src")) & (F.col("_fp") == F.col("_part")))
    step = step.select("source", F.col("dst").alias("vertex"))
    return step.distinct().join(visited.select("source", "vertex"), ["source", "vertex"], "left_anti")


def bfs(
    spark: SparkSession, edges: DataFrame, sources: Iterable[int], max_depth: int = 10, hub_links: int = HOT_VERTEX_LINKS
) -> DataFrame:
    """[source, vertex, distance]: least hop distance from each source, up to ``max_depth``.

    Unreached vertices have no row; each source has distance 0 to itself.
    """
    root = work_path(spark, "bfs")
    seeds = spark.createDataFrame([(int(s), int(s)) for s in sources], "source long, vertex long")
    frontier = materialize(seeds, f"{root}/level=0")
    levels = [frontier.withColumn("distance", F.lit(0))]
    visited = frontier
    with stored_links(spark, edges, f"{root}/links", hub_links) as (links, hubs):
        for depth in range(1, max_depth + 1):
            nxt = materialize(_expand(frontier, links, visited, hubs), f"{root}/level={depth}")
            if nxt.isEmpty():
                break
            levels.append(nxt.withColumn("distance", F.lit(depth)))
            visited = visited.unionByName(nxt)
            frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("source", "vertex", F.col("distance").cast("int").alias("distance"))


def shortest_path_counts(
    spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10, hub_links: int = HOT_VERTEX_LINKS
) -> DataFrame:
    """[vertex, distance, n_paths]: least hop distance from ``source`` and the number of different paths that short.

    A vertex first reached at some level gets the sum of the counts of the
    vertices before it that link to it; repeated links add no paths.
    """
    root = work_path(spark, "paths")
    seed = spark.createDataFrame([(int(source),)], "vertex long")
    count = "decimal(38,0)"
    level = materialize(seed.select("vertex", F.lit(0).alias("distance"), F.lit(1).cast(count).alias("n_paths")), f"{root}/level=0")
    reached = level
    with stored_links(spark, edges, f"{root}/links", hub_links) as (links, hubs):
        hub_parts = None if hubs is None else hubs.withColumnRenamed("src", "vertex")
        for depth in range(1, max_depth + 1):
            before = repeated(level.select("vertex", "n_paths"), hub_parts, "vertex").withColumnRenamed("vertex", "src")
            sums = links.join(before, ["src", "_part"]).groupBy(F.col("dst").alias("vertex")).agg(
                F.lit(depth).alias("distance"), F.sum("n_paths").cast(count).alias("n_paths")
            )
            level = materialize(sums.join(reached.select("vertex"), "vertex", "left_anti"), f"{root}/level={depth}")
            if level.isEmpty():
                break
            reached = reached.unionByName(level)
    return reached


def bfs_distances(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """[vertex, distance] from one source."""
    return bfs(spark, edges, [source], max_depth).select("vertex", "distance")


def bfs_level_stats(spark: SparkSession, edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """[distance, n_vertices, n_out_edges]: vertices first reached at each level and their out-edge occurrences."""
    dist = bfs_distances(spark, edges, source, max_depth)
    out_deg = edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("_deg"))
    joined = dist.join(out_deg, "vertex", "left")
    return joined.groupBy("distance").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum("_deg"), F.lit(0)).cast("long").alias("n_out_edges"),
    )


def degrees_of_separation(
    spark: SparkSession,
    edges: DataFrame,
    pairs: Iterable[tuple[int, int]],
    max_depth: int = 10,
    hub_links: int = HOT_VERTEX_LINKS,
) -> DataFrame:
    """[source, target, degrees, directions] for each distinct (source, target) pair.

    All pairs are searched together, one level at a time, with the frontier
    keyed by source.  A pair stops at the first level that reaches its target;
    a source leaves the search when all its targets are found.  ``directions``
    counts edge occurrences into the target from vertices one level short of it.
    ``degrees`` is 0 when source equals target and NULL when the target is not
    reached within ``max_depth``; ``directions`` is 0 in both cases.

    The pair list is a job parameter held by the driver; only the frontier and
    the visited set, which grow with the graph, stay distributed.
    """
    root = work_path(spark, "separation")
    pair_set = {(int(s), int(t)) for s, t in pairs}
    result = {(s, t): (0, 0) for s, t in pair_set if s == t}
    open_pairs = {p for p in pair_set if p[0] != p[1]}
    seeds = sorted({s for s, _ in open_pairs})
    frontier = materialize(
        spark.createDataFrame([(s, s) for s in seeds], "source long, vertex long"), f"{root}/level=0"
    )
    visited = frontier
    with stored_links(spark, edges, f"{root}/links", hub_links) as (links, hubs):
        for depth in range(1, max_depth + 1):
            if not open_pairs:
                break
            nxt = materialize(_expand(frontier, links, visited, hubs), f"{root}/level={depth}")
            wanted = spark.createDataFrame(sorted(open_pairs), "source long, vertex long")
            hits = {(r[0], r[1]) for r in nxt.join(wanted, ["source", "vertex"], "left_semi").collect()}
            if hits:
                result |= {p: (depth, 0) for p in hits} | _directions(links, frontier, hits, depth)
                open_pairs -= hits
                still = sorted({s for s, _ in open_pairs})
                if not still:
                    break
                nxt = nxt.where(F.col("source").isin(still))
            if nxt.isEmpty():
                break
            visited = visited.unionByName(nxt)
            frontier = nxt
    rows = [(s, t, *result.get((s, t), (None, 0))) for s, t in sorted(pair_set)]
    return spark.createDataFrame(rows, "source long, target long, degrees int, directions long")


def _directions(
    links: DataFrame, frontier: DataFrame, hits: set[tuple[int, int]], depth: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """{(source, target): (depth, edge occurrences into the target from its source's frontier)} of the pairs in ``hits``.

    Only links into these targets meet the frontier.
    """
    found = frontier.sparkSession.createDataFrame(sorted(hits), "source long, target long")
    into = links.where(F.col("dst").isin(sorted({t for _, t in hits})))
    into = into.select(F.col("src").alias("vertex"), F.col("dst").alias("target"), "n")
    reached = frontier.join(into, "vertex").groupBy("source", "target").agg(F.sum("n"))
    return {(s, t): (depth, n) for s, t, n in reached.join(found, ["source", "target"], "left_semi").collect()}


def vertex_degrees(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """[vertex, n_lines, n_links, n_neighbors] for every vertex heading a line.

    ``rows`` is [vertex, neighbors] per adjacency line, ``edges`` the exploded
    [src, dst] occurrences.
    """
    per_line = rows.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("neighbors")).cast("long").alias("n_links")
    )
    distinct_nb = edges.groupBy(F.col("src").alias("vertex")).agg(F.countDistinct("dst").alias("n_neighbors"))
    joined = per_line.join(distinct_nb, "vertex", "left")
    return joined.select("vertex", "n_lines", "n_links", F.coalesce("n_neighbors", F.lit(0)).alias("n_neighbors"))


def all_vertices(edges: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """[vertex]: the ends of all edges and the ``vertex`` column of ``heads``, each once."""
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    if heads is not None:
        vertices = vertices.unionByName(heads.select("vertex"))
    return vertices.distinct()


def connected_components(
    spark: SparkSession, edges: DataFrame, heads: DataFrame | None = None, hub_links: int = HOT_VERTEX_LINKS
) -> DataFrame:
    """[vertex, component]: the smallest vertex id of each vertex's undirected component.

    Vertices are the ends of ``edges`` plus the ``vertex`` column of ``heads``
    (such as vertices heading an adjacency line without links); an isolated
    vertex is its own component.  Vertices with more than ``hub_links`` links have
    them spread over several join keys.
    """
    labels = component_labels(spark, edges.select("src", "dst"), hub_links)
    found = all_vertices(edges, heads).join(labels, "vertex", "left")
    return found.select("vertex", F.coalesce("component", "vertex").alias("component"))


def vertex_triangles(
    spark: SparkSession, edges: DataFrame, heads: DataFrame, hub_links: int = HOT_VERTEX_LINKS, block_rows: int = 5000
) -> DataFrame:
    """[vertex, n_neighbors, n_triangles, clustering] of each vertex, links taken as undirected and once.

    Vertices are the ends of ``edges`` plus the ``vertex`` column of ``heads``;
    ``clustering`` is the share of a vertex's neighbour pairs that are linked.
    Each link is aimed from its end with fewer neighbours at the one with more
    (ties: the greater id), so even a hub aims at no more vertices than the
    square root of twice the number of links.  Pairs of links leaving one vertex
    are then closed by a third link, which finds each triangle once; vertices
    aiming at more than ``block_rows`` others have their pairs cut into blocks.
    """
    at_most, ends = edges.count(), F.array_sort(F.array("src", "dst"))
    links = edges.where(F.col("src") != F.col("dst")).select(ends[0].alias("a"), ends[1].alias("b")).distinct()
    sizes = links.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.count(F.lit(1)).alias("n"))
    low = sizes.select(F.col("vertex").alias("a"), F.struct("n", "vertex").alias("_a"))
    high = sizes.select(F.col("vertex").alias("b"), F.struct("n", "vertex").alias("_b"))
    sized = look_up(links, low, "a", F.col("b"), hub_links, at_most, "inner")
    sized = look_up(sized, high, "b", F.col("a"), hub_links, at_most, "inner")
    aimed = materialize(
        sized.select(F.least("_a", "_b")["vertex"].alias("src"), F.greatest("_a", "_b").alias("aim")),
        f"{work_path(spark, 'triangles')}/aimed",
    )
    parts = hot_key_parts(aimed.select("src"), "src", block_rows)
    left, right = blocks_for_join(aimed, parts, "src", F.col("aim.vertex"))
    pairs = left.withColumnRenamed("aim", "_v").join(right.withColumnRenamed("aim", "_w"), ["src", "_part"])
    pairs = pairs.where(F.col("_v") < F.col("_w")).select("src", F.col("_v.vertex").alias("v"), F.col("_w.vertex").alias("w"))
    closing = aimed.select(F.col("src").alias("v"), F.col("aim.vertex").alias("w"))
    corners = pairs.join(closing, ["v", "w"]).select(F.explode(F.array("src", "v", "w")).alias("vertex"))
    triangles = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("n_triangles"))
    found = all_vertices(edges, heads).join(sizes, "vertex", "left").join(triangles, "vertex", "left")
    found = found.select("vertex", F.coalesce("n", F.lit(0)).alias("n_neighbors"), F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
    possible = F.col("n_neighbors") * (F.col("n_neighbors") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("n_neighbors") > 1, F.col("n_triangles") / possible))


def page_rank(
    spark: SparkSession, edges: DataFrame, heads: DataFrame, damping: float = 0.85, tolerance: float = 5e-4,
    hub_links: int = HOT_VERTEX_LINKS,
) -> DataFrame:
    """[vertex, page_rank]: the vertices' ranks, each within ``tolerance`` of the exact solution, relatively.

    A vertex's rank flows along its edge occurrences in equal shares, that of
    vertices without edges to all vertices; ranks add up to 1.  Steps end once no
    rank moves by more than ``tolerance`` times the rank that every vertex gets
    unconditionally.  As the ranks are what that base sums up to over all walks,
    the rest of the steps could then change none by more than ``tolerance``.
    """
    root = work_path(spark, "page_rank")
    with stored_links(spark, edges, f"{root}/links", hub_links) as (links, hubs):
        out = links.groupBy(F.col("src").alias("vertex")).agg(F.sum("n").alias("_out"))
        vertices = materialize(all_vertices(links, heads).join(out, "vertex", "left"), f"{root}/vertices")
        total, n_idle = vertices.agg(F.count(F.lit(1)), F.count_if(F.col("_out").isNull())).first()
        if total == 0:
            return vertices.select("vertex", F.lit(0.0).alias("page_rank"))
        base = (1 - damping) / total
        ranks, idle, moved, step = vertices.withColumn("page_rank", F.lit(1.0 / total)), n_idle / total, 1.0, 0
        hub_parts = None if hubs is None else hubs.withColumnRenamed("src", "vertex")
        while moved > tolerance * base:
            step += 1
            share = ranks.where(F.col("_out").isNotNull()).select("vertex", (F.col("page_rank") / F.col("_out")).alias("_share"))
            sent = links.join(repeated(share, hub_parts, "vertex").withColumnRenamed("vertex", "src"), ["src", "_part"])
            got = sent.groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("n") * F.col("_share")).alias("_got"))
            new = F.lit(base + damping * idle / total) + damping * F.coalesce("_got", F.lit(0.0))
            after = ranks.join(got, "vertex", "left").select(
                "vertex", "_out", new.alias("page_rank"), F.abs(new - F.col("page_rank")).alias("_moved")
            )
            after = materialize(after, f"{root}/step={step}")
            of_idle = F.when(F.col("_out").isNull(), F.col("page_rank")).otherwise(0.0)
            moved, idle = after.agg(F.max("_moved"), F.sum(of_idle)).first()
            ranks = after.drop("_moved")
    return ranks.select("vertex", "page_rank")
